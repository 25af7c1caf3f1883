"""The randomisation test against refits of the whole model for every possible deal."""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pytest

from panelforge.operators.permutation import permutation_test
from panelforge.operators.regression import FixedEffectsFit, ModelSpec

YEARS = range(2010, 2015)


@pytest.fixture(scope="module")
def rows():
    """Six counties, two of them with a tariff; one county-year is missing and one repeated."""
    random = np.random.default_rng(7)
    out = [("QA", f"c{c}", y, int((c == 1 and y > 2011) or (c == 4 and y > 2012)), float(random.normal())) for c in range(6) for y in YEARS]
    out = [(*r, 1.5 * r[3] + r[4] + float(random.normal())) for r in out]
    return [r for r in out if r[1:3] != ("c2", 2013)] + out[:1]


def slope(rows, flags):
    dummies = [[c == f"c{i}" for i in range(6)] + [y == t for t in YEARS[1:]] for _, c, y, *_ in rows]
    x = np.hstack([[[flags.get((r[1], r[2]), 0), r[4]] for r in rows], np.array(dummies, float)])
    return np.linalg.lstsq(x, np.array([r[5] for r in rows]), rcond=None)[0][0]


def test_p_value_is_close_to_that_of_all_deals(spark, rows):
    panel = spark.createDataFrame(rows, "state string, county string, year int, tariff int, x double, y double")
    fit = FixedEffectsFit(panel, ModelSpec("m", "y", ("tariff", "x")))
    estimate, deals, p_value = permutation_test(fit, panel, "tariff", deals=999)
    actual = {(r[1], r[2]): r[3] for r in rows}
    assert estimate == pytest.approx(slope(rows, actual), rel=1e-9) and deals == 999
    slopes = [slope(rows, {(f"c{a}", y): 1 for y in YEARS if y > 2011} | {(f"c{b}", y): 1 for y in YEARS if y > 2012}) for a, b in permutations(range(6), 2)]
    share = np.mean(np.abs(slopes) >= abs(estimate) * (1 - 1e-9))
    assert abs(p_value - share) < 0.05
    assert permutation_test(fit, panel.repartition(7), "tariff", deals=999) == (estimate, deals, p_value)


def test_flag_explained_by_effects_has_no_result(spark, rows):
    panel = spark.createDataFrame([(*r[:3], int(r[2] > 2012), *r[4:]) for r in rows], "state string, county string, year int, tariff int, x double, y double")
    fit = FixedEffectsFit(panel, ModelSpec("m", "y", ("tariff", "x")))
    assert permutation_test(fit, panel, "tariff", deals=99) == (None, 99, None)
