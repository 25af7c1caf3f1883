"""Two large factors against a dense fit with a dummy for every level."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelforge.operators.two_factors import absorb_few_levels, absorb_two_factors, count_parts, fit_two_factors


def panel(levels_1: int, levels_2: int, rows: int, seed: int = 1):
    """An unbalanced panel of two parts that share no level of either factor."""
    random = np.random.default_rng(seed)
    i = random.integers(0, levels_1, rows)
    j = random.integers(0, levels_2, rows) % (levels_2 // 2) + np.where(i % 2, levels_2 // 2, 0)
    x1 = random.standard_normal(rows) + 0.01 * i
    x2 = random.standard_normal(rows) * 1e4 + j
    constant = (i % 3).astype(float)
    y = 3 * x1 - 0.002 * x2 + random.standard_normal(levels_1)[i] * 5 + random.standard_normal(levels_2)[j] * 5 + random.standard_normal(rows)
    return i, j, i // 10, x1, constant, x2, y


def dense(i, j, cluster, x1, constant, x2, y):
    dummies = np.hstack([i[:, None] == np.unique(i), j[:, None] == np.unique(j)]).astype(float)
    basis, sizes, _ = np.linalg.svd(dummies, full_matrices=False)
    basis = basis[:, sizes > 1e-9 * sizes[0]]
    x, y = (v - basis @ (basis.T @ v) for v in (np.column_stack([x1, x2]), y))
    inverse = np.linalg.inv(x.T @ x)
    slopes = inverse @ x.T @ y
    scores = x * (y - x @ slopes)[:, None]
    sums = np.array([scores[cluster == c].sum(axis=0) for c in np.unique(cluster)])
    n, k, g = len(y), basis.shape[1] + 2, len(sums)
    return k, slopes, np.sqrt(np.diag(inverse @ sums.T @ sums @ inverse) * g / (g - 1) * (n - 1) / (n - k)), y


def frame(spark, data):
    rows = [tuple(v.item() for v in r) for r in zip(*data)]
    return spark.createDataFrame(rows, "i long, j long, c long, x1 double, constant double, x2 double, y double")


@pytest.mark.parametrize("levels", [(400, 300, 2500), (300, 20, 1500)])
def test_fit_equals_dummies(spark, levels):
    data = panel(*levels)
    df = frame(spark, data).unionByName(spark.createDataFrame([(1, None, 1, 1.0, 1.0, 1.0, 1.0)], "i long, j long, c long, x1 double, constant double, x2 double, y double"))
    fit = fit_two_factors(df, "y", ["x1", "constant", "x2"], ["i"], ["j"], ["c"])
    k, slopes, errors, _ = dense(*data)
    assert (fit.n, fit.k) == (levels[2], k)
    first, constant, second = fit.slopes
    assert constant.estimate is None and constant.std_error is None and constant.p_value is None
    np.testing.assert_allclose([first.estimate, second.estimate], slopes, rtol=1e-8)
    np.testing.assert_allclose([first.std_error, second.std_error], errors, rtol=1e-7)


def test_thousands_of_levels_in_both_factors(spark):
    """Residuals of a panel too wide for dummies are orthogonal to every level of either factor."""
    i, j, *_, y = data = panel(4000, 3000, 20000, seed=3)
    rows = absorb_two_factors(frame(spark, data), ["y"], ["i"], ["j"])
    for factor in ("i", "j"):
        assert rows.groupBy(factor).agg(F.abs(F.sum("y")).alias("s")).agg(F.max("s")).first()[0] < 1e-6
    assert rows.count() == 20000 and rows.agg(F.sum(F.col("y") ** 2)).first()[0] < (y**2).sum()


def test_raises_when_it_does_not_converge(spark):
    with pytest.raises(ArithmeticError):
        absorb_two_factors(frame(spark, panel(60, 50, 300)), ["y"], ["i"], ["j"], most_rounds=2)


def test_connected_parts(spark):
    chain = [(n, n) for n in range(300)] + [(n + 1, n) for n in range(299)]
    edges = spark.createDataFrame(chain + [(1000, 1000), (1001, 1000), (2000, 2000)], "a long, b long")
    assert count_parts(edges, "a", "b") == 3
    assert count_parts(edges.limit(0), "a", "b") == 0


def test_few_levels_take_two_passes_over_the_rows(spark):
    """Residuals equal those found in rounds, from a plan that shuffles the rows once."""
    data = panel(400, 60, 2500, seed=5)
    rows = frame(spark, data)
    within, parts = absorb_few_levels(rows, ["y", "x2"], ["i"], ["j"])
    assert parts == 2 and within._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    found, expected = (sorted(map(tuple, df.select("i", "j", "x1", "y", "x2").collect())) for df in (within, absorb_two_factors(rows, ["y", "x2"], ["i"], ["j"])))
    np.testing.assert_allclose(found, expected, atol=1e-5)
