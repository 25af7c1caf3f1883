"""Cleaning jobs on small hand-built sources, including odd rows.

All names and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelforge.plans import cleaning as c

COUNTIES = [
    (1, "QA", "Statea", "01", "01", "001", "Alder County"),
    (2, "QA", "Statea", "01", "01", "003", "Birch County"),
    (3, "QA", "Statea", "01", "01", "005", "Cedar Falls County"),
    (4, "QA", "Statea", "01", "01", "007", "Dogwood County"),
]
COUNTY_SCHEMA = "county_id long, state string, state_name string, census_state string, climate_state string, county_code string, county_name string"


@pytest.fixture()
def counties(spark):
    return spark.createDataFrame(COUNTIES, COUNTY_SCHEMA)


def test_grid(counties):
    grid = c.county_year_grid(counties)
    assert grid.count() == 4 * 11
    assert {r.county for r in grid.collect()} == {"Alder", "Birch", "Cedar Falls", "Dogwood"}


def test_plant_rollup_hand_case(spark, counties):
    registry = spark.createDataFrame(
        [(2012, 1, "ALDER PLANT", " alder ", "QA"), (2012, 2, "alder two", "ALDER", "QA"),
         (2012, 3, "BIRCH", "Birch", "QA"), (2012, 4, "CEDAR FALLS", "cedar falls", "QA"),
         (2012, 5, "ELM", "Elm", "NV"), (2012, 5, "ELM", "Elm", "NV")],
        "report_year int, plant_code long, plant_name string, county string, state string",
    )
    crosswalk = spark.createDataFrame(
        [(2012, "A", 1), (2012, "B", 2), (2012, "B", 2), (2012, "C", 3), (2012, "E", 5)],
        "report_year int, plant_name string, plant_code long",
    )
    ts = dt.datetime(2013, 1, 1)
    reports = spark.createDataFrame(
        [(2012, "A", "QA", "100", ts), (2012, "B", "QA", " 5,0 ", ts), (2012, "C", "QA", "W", ts),
         (2012, None, "QA", "7", ts), (2012, "E", "NV", "999", ts), (2011, "A", "QA", "1000", ts)],
        "report_year int, plant_name string, state string, co2_emissions_metric_tons string, received_at timestamp",
    )
    out = {r.county: r.emissions for r in c.plant_emissions_rollup(counties, registry, crosswalk, reports).where("year = 2012").collect()}
    # Alder: 100 from A plus 50 from B counted twice (repeated crosswalk row).
    assert out == {"Alder": 200.0, "Birch": 0.0, "Cedar Falls": 7.0, "Dogwood": None}
    plants = {r.plant_code: (r.emissions, r.filings) for r in c.plant_year_emissions(registry, crosswalk, reports).collect()}
    assert plants[2] == (100.0, 2) and plants[3] == (0.0, 1) and plants[4] == (7.0, 1) and plants[5] == (1998.0, 2)


def test_treatment_flags_overlap_and_open(spark, counties):
    windows = spark.createDataFrame(
        [("Alder ", "QA", 2011, 2013, "fit"), ("alder", "QA", 2012, 2014, "FIT "), ("Birch", "QA", 2019, None, "x"),
         ("Nowhere", "QA", 2010, None, "x"), ("Cedar Falls", "QA", 2005, 2009, "x")],
        "county string, state string, start_year int, end_year int, program string",
    )
    flags = c.treatment_flags(windows, counties)
    got = {(r.county, r.year): r.tariff for r in flags.collect()}
    assert flags.count() == 44
    assert [y for y in range(2010, 2021) if got[("Alder", y)]] == [2011, 2012, 2013, 2014]
    assert [y for y in range(2010, 2021) if got[("Birch", y)]] == [2019, 2020]
    assert not any(got[("Cedar Falls", y)] or got[("Dogwood", y)] for y in range(2010, 2021))


def test_democrat_share(spark):
    df = spark.createDataFrame(
        [(2012, "Alder", 120.0, 30.0, 50.0), (2012, None, None, None, None), (2012, "Percent", 1.0, 0.5, 0.5),
         (2012, "State Total", 9.0, 3.0, 3.0), (2012, "Birch", 0.0, 5.0, 1.0), (2012, "Alder", 120.0, 30.0, 50.0)],
        "report_year int, county string, total_registered double, democratic double, republican double",
    )
    got = sorted((r.county, r.percent_dem) for r in c.democrat_share_by_year(df).collect())
    assert got == [("Alder", 25.0), ("Alder", 25.0), ("Birch", None)]


def test_climate_means(spark, counties):
    def line(code, element, year, months):
        return f"01{code}{element}{year}" + "".join(m.rjust(7) for m in months)

    lines = [
        line("001", "25", 2012, [f"{v}." for v in range(120, 0, -10)]),
        line("001", "27", 2012, ["50.00"] * 11 + [""]),
        line("003", "28", 2013, ["-99.99"] + ["40.00"] * 11),
        line("003", "28", 2014, ["40.00"] * 12),
        line("999", "25", 2012, ["1."] * 12),
    ]
    df = spark.createDataFrame([("f.txt", i + 1, s) for i, s in enumerate(lines)], "source_file string, line_number long, line string")
    dd = {(r.county, r.year): (r.hdd, r.cdd) for r in c.degree_day_means(df, counties).collect()}
    assert dd == {("Alder", 2012): (65.0, None)}
    tm = {(r.county, r.year): (r.max_tm, r.min_tm) for r in c.temperature_means(df, counties).collect()}
    assert tm == {("Alder", 2012): (None, None), ("Birch", 2013): (None, None), ("Birch", 2014): (None, 40.0)}


def test_consumption_pivot(spark):
    cols = ", ".join(f"y{y} double" for y in range(2010, 2021))
    rows = [("ALDER", "QA", "Non-Residential", *([7.0] * 11), 1.0), ("ALDER", "QA", "Residential", *([3.0] * 11), 1.0),
            ("ALDER", "QA", "Total", *([10.0] * 11), 1.0)]
    df = spark.createDataFrame(rows, f"county string, state string, sector string, {cols}, total_usage double")
    out = c.consumption_by_sector(df).where("year = 2010").collect()
    assert [(r.county, r.non_residential, r.residential, r.total) for r in out] == [("Alder", 7.0, 3.0, 10.0)]


def test_econ_and_white_share(spark, counties):
    cols = ", ".join(f"y{y} string" for y in range(2001, 2021))
    cells = ["1"] * 8 + ["5", "6"] + ["(NA)"] + ["7"] * 9
    econ = spark.createDataFrame(
        [("gdp", "01001", "Alder, QA", c.REAL_GDP, *cells), ("gdp", "01000", "Statea", c.REAL_GDP, *cells),
         ("gdp", None, "Footnote", None, *([None] * 20))],
        f"source string, geo_fips string, geo_name string, description string, {cols}",
    )
    got = {(r.county, r.year): r.value for r in c.econ_indicator_series(econ).collect()}
    assert got[("Alder", 2010)] == 6.0 and got[("Alder", 2011)] is None and len(got) == 11
    survey = spark.createDataFrame(
        [(2012, 62, "    White", "Alder County, Statea!!Percent", "61.5%"),
         (2012, 62, "    White", "Alder County, Statea!!Percent Margin of Error", "±0.4"),
         (2012, 61, "Other", "Birch County, Statea!!Percent", "10%"),
         (2018, 67, "White", "Birch County, Statea!!Percent", "(X)")],
        "survey_year int, line_number int, label string, column_name string, value string",
    )
    out = sorted((r.state, r.county, r.year, r.white) for r in c.white_share_by_year(survey, counties).collect())
    assert out == [("QA", "Alder", 2012, 61.5), ("QA", "Birch", 2018, None)]


def test_rollup_shuffles_each_large_table_once(spark):
    counties = spark.createDataFrame([(1, "QA", "Elm County")], "county_id int, state string, county_name string")
    registry = spark.createDataFrame([(2012, 1, "QA", "Elm"), (2012, 1, "QA", "ELM "), (2012, 2, "QA", "Elm")], "report_year int, plant_code int, state string, county string")
    crosswalk = spark.createDataFrame([(2012, 1, "A"), (2012, 1, "B"), (2012, 1, "A")], "report_year int, plant_code int, plant_name string")
    filings = spark.createDataFrame([(2012, "A", "1"), (2012, "A", "2"), (2012, None, "5")], "report_year int, plant_name string, co2_emissions_metric_tons string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rollup = c.plant_emissions_rollup(counties, registry, crosswalk, filings)
        plan = rollup._jdf.queryExecution().executedPlan().toString()
        found = {r.year: r.emissions for r in rollup.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert found[2012] == 2 * (3 + 3) + 5 and found[2013] is None
    by_code = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and "plant_code" in line.split("hashpartitioning(")[1]]
    assert len(by_code) == 2  # the registry, and the sums over the crosswalk
