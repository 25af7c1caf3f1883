"""Small dense algebra on moment matrices, on the driver.

The matrices here are q x q where q counts model terms (slopes plus the
expanded time dummies), never rows.  Terms are taken in order; a term whose
part not explained by the earlier kept terms is negligible is declared
collinear and dropped, so the later of two collinear terms gets the null.  The
matrix is scaled to a unit diagonal first, because a 0/1 flag can sit next to
measures in the millions and normal equations square the condition number.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# A term is collinear when less than this share of its (scaled) sum of squares
# is left after projecting on the earlier kept terms.
COLLINEARITY_TOLERANCE = 1e-10


@dataclass
class OrderedSolve:
    kept: list[int]
    inverse: np.ndarray  # inverse of the kept block, len(kept) x len(kept)
    coefficients: np.ndarray  # for the kept terms
    least_left: float = 1.0  # smallest share of a term's sum of squares that earlier terms leave


def ordered_solve(xtx: np.ndarray, xty: np.ndarray, tol: float = COLLINEARITY_TOLERANCE) -> OrderedSolve:
    """Least squares from moments, dropping terms collinear with earlier ones."""
    q = xtx.shape[0]
    diag = np.diag(xtx).astype(float)
    kept: list[int] = []
    least_left = 1.0
    for j in range(q):
        if not np.isfinite(diag[j]) or diag[j] <= 0.0:
            continue
        if not kept:
            kept.append(j)
            continue
        scale = np.sqrt(diag[kept])
        block = xtx[np.ix_(kept, kept)] / np.outer(scale, scale)
        cross = xtx[kept, j] / (scale * np.sqrt(diag[j]))
        try:
            chol = np.linalg.cholesky(block)
            w = np.linalg.solve(chol, cross)
            left = 1.0 - float(w @ w)
        except np.linalg.LinAlgError:
            left = 0.0
        least_left = min(least_left, left)
        if left > tol:
            kept.append(j)
    if not kept:
        return OrderedSolve([], np.zeros((0, 0)), np.zeros(0))
    scale = np.sqrt(diag[kept])
    scaled = xtx[np.ix_(kept, kept)] / np.outer(scale, scale)
    inv_scaled = np.linalg.inv(scaled)
    inverse = inv_scaled / np.outer(scale, scale)
    inverse = (inverse + inverse.T) / 2.0
    coefficients = inverse @ xty[kept]
    return OrderedSolve(kept, inverse, coefficients, least_left)
