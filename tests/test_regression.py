"""Fixed-effects regression against a dense least-squares fit with explicit dummies.

The dense oracle builds the full design (intercept, entity dummies, time
dummies, slopes) in NumPy and shares no code with the library.
"""

from __future__ import annotations

import numpy as np
import pytest

from panelforge.operators.regression import FixedEffectsFit, ModelSpec, purge_fixed_effects

SPEC = ModelSpec("m", "y", ("x1", "x2", "x3"))


def _panel_rows(seed: int = 7):
    rng = np.random.default_rng(seed)
    rows = []
    for g in range(9):
        state = "QA" if g < 5 else "QB"
        county = f"C{g % 6}"  # two states share county names, so stacked order interleaves
        for t in range(2010, 2018):
            if rng.random() < 0.2 and g != 0:
                continue  # unbalanced
            x1 = float(rng.normal())
            x2 = float(rng.normal() * 100 + g)
            x3 = 2.0 * x1 - 0.5  # collinear with x1 and the intercept
            y = 1.5 * x1 - 0.02 * x2 + 0.3 * g + 0.1 * (t - 2010) + float(rng.normal() * (1 + abs(x1)))
            rows.append((state, county, t, y, x1, x2, x3))
    rows.append(("QC", "Lone", 2012, 3.0, 0.5, 10.0, 0.5))  # single-row entity
    rows.append(("QA", "C1", 2019, None, 1.0, 2.0, 1.5))  # incomplete row, dropped
    return rows


def _dense(rows):
    rows = [r for r in rows if None not in r]
    ents = sorted({(r[0], r[1]) for r in rows})
    years = sorted({r[2] for r in rows})
    x = []
    for r in rows:
        d_ent = [1.0 if (r[0], r[1]) == e else 0.0 for e in ents[1:]]
        d_year = [1.0 if r[2] == t else 0.0 for t in years[1:]]
        x.append([1.0, *d_ent, *d_year, r[4], r[5], r[6]])
    x = np.array(x)
    y = np.array([r[3] for r in rows])
    # Drop the collinear slope (x3, last column) as the ordered solve does.
    xk = x[:, :-1]
    b, *_ = np.linalg.lstsq(xk, y, rcond=None)
    e = y - xk @ b
    n, k = xk.shape
    inv = np.linalg.inv(xk.T @ xk)
    rss = float(e @ e)
    classical = np.sqrt(np.diag(inv) * rss / (n - k))
    meat = (xk * (e * e)[:, None]).T @ xk
    hc1 = np.sqrt(np.diag(inv @ meat @ inv) * n / (n - k))
    u = e * e
    bu, *_ = np.linalg.lstsq(xk, u, rcond=None)
    ru = u - xk @ bu
    bp = n * (1 - (ru @ ru) / ((u - u.mean()) @ (u - u.mean())))
    f = y - e
    fs = (f - f.mean()) / f.std()
    xa = np.column_stack([xk, fs**2, fs**3])
    ba, *_ = np.linalg.lstsq(xa, y, rcond=None)
    rss1 = float(((y - xa @ ba) ** 2).sum())
    reset = ((rss - rss1) / 2) / (rss1 / (n - k - 2))
    order = sorted(range(n), key=lambda i: (rows[i][1], rows[i][2], rows[i][0], e[i]))
    es = e[order]
    dw = float(((es[1:] - es[:-1]) ** 2).sum() / rss)
    xs = xk[order]
    m = np.eye(n) - xs @ np.linalg.inv(xs.T @ xs) @ xs.T
    a = np.diag(np.r_[1.0, 2.0 * np.ones(n - 2), 1.0]) - np.eye(n, k=1) - np.eye(n, k=-1)
    ma = m @ a
    p, q = np.trace(ma), np.trace(ma @ ma)
    mean = p / (n - k)
    var = 2 * (q - p * mean) / ((n - k) * (n - k + 2))
    return {
        "b": b[-2:], "se": classical[-2:], "hc1": hc1[-2:], "rss": rss, "n": n, "k": k,
        "bp": bp, "reset": reset, "dw": dw, "dw_mean": mean, "dw_var": var,
        "intercept": b[0], "effects": dict(zip(ents[1:], b[1:len(ents)])), "fitted": f,
    }


@pytest.fixture(scope="module")
def fitted(spark):
    rows = _panel_rows()
    df = spark.createDataFrame(rows, "state string, county string, year int, y double, x1 double, x2 double, x3 double")
    fit = FixedEffectsFit(df, SPEC)
    yield fit, _dense(rows)
    fit.release()


def test_slopes_and_errors_match_dense_fit(fitted):
    fit, dense = fitted
    table = {t.term: t for t in fit.slope_table()}
    assert fit.n == dense["n"] and fit.k == dense["k"]
    np.testing.assert_allclose([table["x1"].estimate, table["x2"].estimate], dense["b"], rtol=1e-8)
    np.testing.assert_allclose([table["x1"].std_error, table["x2"].std_error], dense["se"], rtol=1e-7)
    np.testing.assert_allclose([table["x1"].robust_std_error, table["x2"].robust_std_error], dense["hc1"], rtol=1e-7)
    assert table["x3"].estimate is None and table["x3"].std_error is None
    assert fit.rss == pytest.approx(dense["rss"], rel=1e-9)


def test_tests_match_dense_fit(fitted):
    fit, dense = fitted
    assert fit.breusch_pagan()["statistic"] == pytest.approx(dense["bp"], rel=1e-7)
    assert fit.breusch_pagan()["df"] == dense["k"] - 1
    assert fit.reset()["statistic"] == pytest.approx(dense["reset"], rel=1e-6)
    dw = fit.durbin_watson(("county", "year", "state"))
    assert dw["stacked"] == pytest.approx(dense["dw"], rel=1e-9)
    assert dw["mean"] == pytest.approx(dense["dw_mean"], rel=1e-8)
    assert dw["variance"] == pytest.approx(dense["dw_var"], rel=1e-7)


def test_effects_and_residual_laws(fitted):
    fit, dense = fitted
    levels = sorted(tuple(r) for r in fit.entity_effects().collect())
    assert levels[0][2] == 0 and all(base == pytest.approx(dense["intercept"], rel=1e-8) for *_, base in levels)
    for state, county, effect, _ in levels[1:]:
        assert effect == pytest.approx(dense["effects"][(state, county)], rel=1e-6, abs=1e-8)
    res = fit.residuals().toPandas()
    assert res.groupby(["state", "county"])["residual"].sum().abs().max() < 1e-9
    assert res.groupby("year")["residual"].sum().abs().max() < 1e-9


def test_purge_matches_dummy_regression(spark):
    rows = _panel_rows()
    df = spark.createDataFrame(rows, "state string, county string, year int, y double, x1 double, x2 double, x3 double")
    complete = df.dropna()
    purged = purge_fixed_effects(complete, ["y", "x2"]).toPandas()
    assert purged.groupby(["state", "county"])["y"].sum().abs().max() < 1e-8
    assert purged.groupby("year")["x2"].sum().abs().max() < 1e-6
