"""Nearly collinear terms, against a dense QR factorisation."""

from __future__ import annotations

import numpy as np
import pytest

from panelforge.operators import triangular
from panelforge.operators.regression import FixedEffectsFit, ModelSpec
from panelforge.operators.triangular import triangular_factor


def test_factor_of_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(triangular, "MERGED", 3)
    values = np.random.default_rng(1).standard_normal((500, 4)) * [1, 1e3, 1e-3, 1]
    df = spark.createDataFrame(values.tolist(), "a double, b double, c double, d double")
    exact = np.abs(np.linalg.qr(values, mode="r"))
    for partitions in (1, 40):
        np.testing.assert_allclose(np.abs(triangular_factor(df.repartition(partitions), df.columns)), exact, rtol=1e-9, atol=1e-12)
    assert not triangular_factor(df.limit(0), df.columns).any()


def test_nearly_equal_terms_are_told_apart(spark):
    random = np.random.default_rng(2)
    n = 400
    county, year = np.arange(n) // 8, 2010 + np.arange(n) % 8
    x1 = random.standard_normal(n)
    x2 = x1 + 1e-6 * random.standard_normal(n)
    y = 2 * x1 + 1e6 * (x2 - x1) + county + random.standard_normal(n)
    rows = [("QA", f"c{c:02}", int(t), *map(float, v)) for c, t, *v in zip(county, year, x1, x2, 3 * x1 - x2, y)]
    panel = spark.createDataFrame(rows, "state string, county string, year int, x1 double, x2 double, x3 double, y double")
    fit = FixedEffectsFit(panel, ModelSpec("m", "y", ("x1", "x2", "x3")))
    first, second, third = fit.slope_table()
    dummies = np.hstack([county[:, None] == np.unique(county), year[:, None] == np.unique(year)[1:]]).astype(float)
    exact = np.linalg.lstsq(np.column_stack([x1, x2, dummies]), y, rcond=None)[0]
    np.testing.assert_allclose([first.estimate, second.estimate], exact[:2], rtol=1e-8)
    assert third.estimate is None and second.std_error == pytest.approx(1e6 / np.sqrt(n), rel=0.2)
