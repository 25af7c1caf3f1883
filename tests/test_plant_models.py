"""Plant-level models on a small made-up panel, with results worked out by a dense fit."""

from __future__ import annotations

import numpy as np
import pytest

from panelforge.plans.cleaning import plant_counties, plant_year_emissions
from panelforge.plans.plant_models import plant_panel, plant_tariff_effect, with_size


@pytest.fixture(scope="module")
def parts(spark):
    random = np.random.default_rng(4)
    counties = spark.createDataFrame([("QA", f"C{i} County") for i in range(8)] + [("QB", "C1 County")], "state string, county_name string")
    # Plant 0 is listed in two counties, plant 98 in none that is known, and names are written in several ways.
    registry = [(y, p, f" c{p % 8} " if p % 3 else f"C{p % 8}", "QA") for p in range(60) for y in range(2010, 2016) if (p + y) % 5]
    registry += [(2011, 0, "C7", "QA"), (2011, 98, "Elsewhere", "QA"), (2011, 0, "C7", "QA")]
    panel = [("QA", f"C{c}", y, int(c < 3 and y > 2011 + c), float(random.normal())) for c in range(8) for y in range(2010, 2016)]
    plants = [(p, y, float(random.normal() * 2 + p)) for y, p in sorted({(r[0], r[1]) for r in registry})]
    return (
        spark.createDataFrame(plants, "plant_code long, report_year int, emissions double"),
        plant_counties(counties, spark.createDataFrame(registry, "report_year int, plant_code long, county string, state string")),
        spark.createDataFrame(panel, "state string, county string, year int, tariff int, gdp double"),
        {(p, y): e for p, y, e in plants}, {(c, y): (t, g) for _, c, y, t, g in panel},
    )


def test_plant_effect_equals_dummies(parts):
    emissions, counties, panel, by_plant, by_county = parts
    found = {r.term: r for r in plant_tariff_effect(plant_panel(emissions, counties, panel, ["tariff", "gdp"]), measures=["tariff", "gdp"]).collect()}
    keys = [(p, y) for p, y in by_plant if p != 98]
    county = [f"C{p % 8}" for p, _ in keys]  # of plant 0, C0 comes before C7
    x = np.array([by_county[c, y] for c, (_, y) in zip(county, keys)], float)
    if (0, 2011) in keys and (0 + 2011) % 5 == 0:
        x[keys.index((0, 2011))] = by_county["C7", 2011]
    dummies = np.array([[p == q for q in range(60)] + [y == t for t in range(2010, 2015)] for p, y in keys], float)
    estimates = np.linalg.lstsq(np.hstack([x, dummies]), np.array([by_plant[k] for k in keys]), rcond=None)[0]
    np.testing.assert_allclose([found["tariff"].estimate, found["gdp"].estimate], estimates[:2], rtol=1e-8)
    assert found["tariff"].n == len(keys) and found["tariff"].plants == 60 and 0 < found["gdp"].p_value < 1


def test_sizes_come_from_the_first_year(spark):
    rows = [(1, 2010, 9.0), (1, 2011, 900.0), (2, 2010, None), (2, 2011, 0.5), (3, 2012, 1.0)]
    found = with_size(spark.createDataFrame(rows, "plant_code long, year int, emissions double")).collect()
    assert {r.plant_code: r.size for r in found} == {1: 3, 2: -1, 3: 0} and len(found) == 5


def test_counties_join_emissions_without_another_shuffle(spark):
    registry = spark.createDataFrame([(2010, 1, "C1", "QA")], "report_year int, plant_code long, county string, state string")
    counties = plant_counties(spark.createDataFrame([("QA", "C1 County")], "state string, county_name string"), registry)
    crosswalk = spark.createDataFrame([(2010, "P", 1)], "report_year int, plant_name string, plant_code long")
    filings = spark.createDataFrame([(2010, "P", "5")], "report_year int, plant_name string, co2_emissions_metric_tons string")
    emissions = plant_year_emissions(registry, crosswalk, filings).withColumnRenamed("report_year", "year")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffles = [df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") for df in (emissions, counties, emissions.join(counties, ["plant_code", "year"]))]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert shuffles[2] == shuffles[0] + shuffles[1]
