"""Both models on a panel aggregated from the order tables, against figures from a dense fit.

The panel's columns carry the study's names but not their meaning; the expected
figures come from a least-squares fit with explicit dummies.
"""

from __future__ import annotations

import pytest

from panelforge.operators.regression import FixedEffectsFit
from panelforge.plans.analysis import EQ1, EQ2

PANEL_SQL = """
SELECT n_name AS county, 'all' AS state,
       CAST(year(l_shipdate) AS INT) AS year,
       CAST(sum(CAST(l_extendedprice AS DECIMAL(18, 2))) AS DOUBLE) / 1e6 AS emissions,
       sum(l_quantity) / 1e3 AS capacity,
       max(CASE WHEN n_nationkey < 5 AND year(l_shipdate) >= 1997 THEN 1
                WHEN n_nationkey IN (5, 6) AND year(l_shipdate) BETWEEN 1998 AND 2000 THEN 1
                ELSE 0 END) AS tariff,
       avg(l_extendedprice) / 1e3 AS gdp,
       CAST(count(*) AS DOUBLE) AS consumption,
       avg(l_discount) * 100 AS white,
       avg(l_tax) * 100 AS dem,
       avg(l_quantity) AS max_tm
FROM lineitem JOIN supplier ON l_suppkey = s_suppkey JOIN nation ON s_nationkey = n_nationkey
GROUP BY 1, 2, 3
"""

EXPECTED = {
    "eq1": dict(n=175, k=38, tariff=0.133080, se=0.104323, hc1=0.093603, rss=11.618326, r2=0.999311, bp=77.629470, dw=2.209571, reset=6.555226),
    "eq2": dict(n=175, k=37, tariff=0.031406, se=0.048494, hc1=0.041037, rss=2.536458, r2=0.999333, bp=85.790527, dw=2.220982, reset=22.613311),
}


@pytest.fixture(scope="module")
def panel(spark, data_dir):
    for t in ("lineitem", "supplier", "nation"):
        spark.read.parquet(str(data_dir / "sf0.01" / f"{t}.parquet")).createOrReplaceTempView(t)
    return spark.sql(PANEL_SQL).cache()


@pytest.mark.parametrize("spec", [EQ1, EQ2], ids=lambda s: s.name)
def test_models_match_dense_figures(panel, spec):
    want = EXPECTED[spec.name]
    fit = FixedEffectsFit(panel, spec, ("state", "county"), "year")
    try:
        tariff = next(t for t in fit.slope_table() if t.term == "tariff")
        stats = fit.fit_statistics()
        assert (fit.n, fit.k) == (want["n"], want["k"])
        assert tariff.estimate == pytest.approx(want["tariff"], abs=1e-6)
        assert tariff.std_error == pytest.approx(want["se"], abs=1e-6)
        assert tariff.robust_std_error == pytest.approx(want["hc1"], abs=1e-6)
        assert stats["rss"] == pytest.approx(want["rss"], abs=1e-6)
        assert stats["r_squared"] == pytest.approx(want["r2"], abs=1e-6)
        assert fit.breusch_pagan()["statistic"] == pytest.approx(want["bp"], abs=1e-5)
        assert fit.reset()["statistic"] == pytest.approx(want["reset"], abs=1e-5)
        dw = fit.durbin_watson(("county", "year", "state"))
        assert dw["stacked"] == pytest.approx(want["dw"], abs=1e-6)
        if spec.name == "eq1":
            assert dw["mean"] == pytest.approx(2.277226, abs=1e-6)
            assert dw["variance"] == pytest.approx(0.022119, abs=1e-6)
            assert dw["p_value"] == pytest.approx(0.324593, abs=1e-6)
    finally:
        fit.release()
