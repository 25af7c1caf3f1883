"""Quantiles by rank equal those that sort the whole column."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelforge.operators import quantiles
from panelforge.operators.quantiles import exact_quantiles

PROBABILITIES = [0.0, 0.013, 0.25, 0.5, 0.75, 0.999, 1.0]


@pytest.mark.parametrize("few", [3, 40, 10_000])
def test_equal_to_percentile(spark, monkeypatch, few):
    monkeypatch.setattr(quantiles, "FEW_VALUES", few)
    monkeypatch.setattr(quantiles, "ACCURACY", 50)
    random = np.random.default_rng(few)
    plain, ties = random.standard_normal(3000) ** 3 * 1e5, np.floor(random.exponential(1, 3000))
    rows = [(float(a), int(b), None if i % 3 else float(a), None, 0.0) for i, (a, b) in enumerate(zip(plain, ties))]
    df = spark.createDataFrame(rows, "plain double, ties int, gaps double, nothing double, constant double").repartition(4)
    columns = df.columns
    exact = df.agg(*[F.percentile(c, PROBABILITIES) for c in columns]).first()
    for found, expected in zip(exact_quantiles(df, columns, PROBABILITIES), exact, strict=True):
        if expected is None:
            assert found == [None] * len(PROBABILITIES)
        else:
            np.testing.assert_allclose(found, expected, rtol=1e-12)


def test_odd_values(spark):
    df = spark.createDataFrame([(float("nan"),), (float("-inf"),), (2.0,), (None,), (-0.0,)], "v double")
    low, middle, high = exact_quantiles(df, ["v"], [0.0, 0.5, 1.0])[0]
    assert low == float("-inf") and middle == 1.0 and math.isnan(high)
    assert exact_quantiles(df.limit(0), ["v"], [0.5]) == [[None]]
