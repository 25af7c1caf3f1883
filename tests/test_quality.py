"""Data-quality reports on a few rows with every kind of defect."""

from __future__ import annotations

import pytest

from panelforge.plans import describe, quality
from panelforge.session import new_work_folder

FILINGS = "report_year int, plant_name string, state string, co2_emissions_metric_tons string, received_at timestamp"


def test_amounts_are_classified_and_split(spark):
    texts = {" 1,234.5 ": ("ok", 1234.5), "-3": ("ok", -3.0), " w ": ("withheld", None), "NA": ("missing", None), "": ("missing", None), "  ": ("missing", None), None: ("missing", None), "1e3": ("invalid", None), "12x": ("invalid", None)}
    filings = spark.createDataFrame([(2010, "p", "QA", t, None) for t in texts] * 2, FILINGS)
    folder = new_work_folder(spark, "quality-test")
    found = quality.quarantine_amounts(spark, filings, folder).collect()
    assert len(found) == 18 and all((r.status, r.amount) == texts[r.co2_emissions_metric_tons] for r in found)


def test_plant_name_variants(spark):
    rows = [(2010, 1, "Elm "), (2011, 1, "ELM"), (2012, 1, "Oak"), (2010, 2, "Fir"), (2013, 2, "fir ")]
    found = quality.plant_name_variants(spark.createDataFrame(rows, "report_year int, plant_code long, plant_name string"))
    assert [tuple(r) for r in found.collect()] == [(1, ["elm", "oak"], 3, 2010, 2012)]


def test_econ_cells_that_are_no_whole_numbers(spark):
    years = [f"y{y}" for y in range(2001, 2021)]
    cells = dict.fromkeys(years, "5") | {"y2003": "(NA)", "y2004": None, "y2005": " -7 ", "y2006": "1.5"}
    frame = spark.createDataFrame([("gdp", "1", "Ash, QA", "Real", *cells.values())], "source string, geo_fips string, geo_name string, description string, " + ", ".join(f"{y} string" for y in years))
    found = {(r.year, r.cell) for r in quality.econ_cell_rejects(frame).collect()}
    assert found == {(2003, "(NA)"), (2004, None), (2006, "1.5")}


def test_missing_climate_months(spark):
    line = lambda months: "01001" + "27" + "2010" + "".join(f"{m:>7}" for m in months)
    lines = [line(["1.50"] * 12), line(["-99.99", "", "-9999."] + ["2.00"] * 9)]
    frame = spark.createDataFrame([("f", i, t) for i, t in enumerate(lines)], "source_file string, line_number long, line string")
    assert [tuple(r) for r in quality.climate_missing_months(frame).collect()] == [("27", 2010, 2, 1, 2, 1)]


def test_distinct_facilities(spark):
    filings = spark.createDataFrame([(2010, f"p{i % 50}", "QA", "1", None) for i in range(200)] + [(2010, None, "QB", "1", None)], FILINGS)
    found = {r.state: (r.facilities, r.filings) for r in describe.distinct_facilities_approx(filings).collect()}
    assert abs(found["QA"][0] - 50) <= 2 and found["QA"][1] == 200 and found["QB"] == (0, 1)


def test_filing_quantiles(spark):
    filings = spark.createDataFrame([(2010, "p", "QA", str(i), None) for i in range(1, 101)] + [(2011, "p", "QA", "W", None)], FILINGS)
    (row,) = describe.filing_amount_quantiles_approx(filings).collect()
    assert (row.amounts, row.p50, row.p90, row.p99) == (100, 50.0, 90.0, 99.0)


def test_facility_matrix_rejects_cells_with_several_filings(spark):
    rows = [(2010, "a", "5"), (2011, "a", "x"), (2012, "a", "1"), (2012, "a", "1"), (2012, None, "1,000"), (2013, None, None), (2013, None, None), (2009, "b", "1")]
    filings = spark.createDataFrame([(y, n, "QA", t, None) for y, n, t in rows], FILINGS)
    folder = new_work_folder(spark, "matrix-test")
    found = {r.plant_name: r for r in quality.facility_year_matrix(filings, folder).collect()}
    assert set(found) == {"a", None} and (found["a"].y2010, found["a"].y2011, found["a"].y2012, found["a"].rejected_cells) == (5.0, None, None, 1)
    assert (found[None].y2012, found[None].y2013, found[None].rejected_cells) == (1000.0, None, 1)
    assert spark.read.parquet(folder).count() == 4
    with pytest.raises(ValueError, match="several filings"):
        quality.facility_year_matrix(filings, new_work_folder(spark, "matrix-test"), fail=True)


def test_crosswalk_rows_are_dealt_out_before_they_are_counted(spark):
    rows = [(2010, "A", 1), (2010, "A", 1), (2010, "A", 2), (2010, "B", 3), (2011, "A", 1), (2011, None, 4), (2011, None, 5)]
    crosswalk = spark.createDataFrame(rows, "report_year int, plant_name string, plant_code long")
    found = quality.crosswalk_name_conflicts(crosswalk)
    assert {tuple(r) for r in found.collect()} == {(2010, "A", 3, 2), (2011, None, 2, 2)}
    # The plan lists its steps from the last to the first.
    plan = found._jdf.queryExecution().sparkPlan().toString() + found._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange") > plan.rindex("HashAggregate")
