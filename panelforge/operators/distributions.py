"""Tail probabilities of the normal, Student t, F and chi-squared distributions.

Applied on the driver to a handful of final test statistics, never per row.
The t and F tails use the regularised incomplete beta function and the
chi-squared tail the regularised incomplete gamma function, both evaluated by
their standard series and continued fractions (Lentz's method).
"""

from __future__ import annotations

import math

_EPS = 1e-15
_TINY = 1e-300


def _steps(scale: float):
    """Step numbers from 1 for a series that needs about sqrt(scale) steps; raises if it has not converged by far."""
    yield from range(1, 10_000 + 100 * math.isqrt(math.ceil(scale)))
    raise ArithmeticError(f"a distribution tail did not converge at parameters near {scale:g}")


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in _steps(a + b):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        step = d * c
        h *= step
        if abs(step - 1.0) < _EPS:
            break
    return h


def regularized_beta(x: float, a: float, b: float) -> float:
    """I_x(a, b) for 0 <= x <= 1 and a, b > 0."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_continued_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_continued_fraction(b, a, 1.0 - x) / b


def regularized_gamma_upper(a: float, x: float) -> float:
    """Q(a, x) = 1 - P(a, x) for a > 0, x >= 0."""
    if x <= 0.0:
        return 1.0
    log_front = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in _steps(a):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * _EPS:
                break
        return max(0.0, 1.0 - total * math.exp(log_front))
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in _steps(a + x):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = b + an / c
        c = c if abs(c) > _TINY else _TINY
        step = d * c
        h *= step
        if abs(step - 1.0) < _EPS:
            break
    return math.exp(log_front) * h


def _finite(*values: float | None) -> bool:
    return all(v is not None and math.isfinite(v) for v in values)


def normal_cdf(z: float | None) -> float | None:
    """P(Z <= z) for a standard normal Z."""
    if z is None or math.isnan(z):
        return None
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


def t_two_sided(t: float | None, df: float | None) -> float | None:
    """P(|T| >= |t|) for Student's t on ``df`` degrees of freedom."""
    if not _finite(t, df) or df <= 0:
        return None
    return regularized_beta(df / (df + t * t), df / 2.0, 0.5)


def f_upper(f: float | None, df1: float | None, df2: float | None) -> float | None:
    """P(F >= f) for the F distribution on (df1, df2) degrees of freedom."""
    if not _finite(f, df1, df2) or df1 <= 0 or df2 <= 0:
        return None
    if f <= 0:
        return 1.0
    return regularized_beta(df2 / (df2 + df1 * f), df2 / 2.0, df1 / 2.0)


def chi2_upper(x: float | None, df: float | None) -> float | None:
    """P(X >= x) for chi-squared on ``df`` degrees of freedom."""
    if not _finite(x, df) or df <= 0:
        return None
    return regularized_gamma_upper(df / 2.0, x / 2.0)
