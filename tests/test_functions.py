"""Column helpers: number parsing, title case, header cleaning, distribution tails."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from panelforge.functions import clean_name, clean_name_column, clean_names, parse_decimal, parse_whole_number, title_case
from panelforge.operators import distributions as dist


def test_parse_decimal(spark):
    cases = [(" 1,234.5 ", 1234.5), ("12", 12.0), (".5", 0.5), ("-3.", -3.0), ("W", None), ("NA", None),
             ("", None), (None, None), ("1e5", None), ("0x1A", None), ("1d", None), ("12 3", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_decimal("s")).collect()]
    assert got == [v for _, v in cases]


def test_parse_whole_number(spark):
    cases = [("  42 ", 42.0), ("-7", -7.0), ("(NA)", None), ("(D)", None), ("4.5", None), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    assert [r[0] for r in df.select(parse_whole_number("s")).collect()] == [v for _, v in cases]


def test_title_case(spark):
    cases = [("MIAMI-DADE", "Miami-Dade"), ("  SAN ALALALAL ", "San Alalalal"), ("contra costa", "Contra Costa")]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    assert [r[0] for r in df.select(title_case("s")).collect()] == [v for _, v in cases]


HEADERS = ["Plant Name", "CO2 Emissions (metric tons)", "Net MWh", "2010", "%White", "", "Total Usage",
           "netMWh", "a b", "__x__", "Plant Name"]


def test_clean_names_rules():
    assert clean_names(HEADERS) == [
        "plant_name", "co2_emissions_metric_tons", "net_mwh", "x2010", "percent_white", "x",
        "total_usage", "net_mwh_2", "a_b", "x_2", "plant_name_2",
    ]
    assert clean_name("netMWh") == "net_mwh"
    assert clean_name("2010") == "x2010"
    assert clean_name("%White") == "percent_white"
    assert clean_name("") == "x"
    assert clean_names(["A", "a", "A"]) == ["a", "a_2", "a_3"]


def test_spark_and_python_cleaning_agree(spark):
    df = spark.createDataFrame([(h,) for h in HEADERS], "h string")
    got = [r[0] for r in df.select(clean_name_column("h")).collect()]
    assert got == [clean_name(h) for h in HEADERS]


def test_distribution_tails():
    assert dist.normal_cdf(0.0) == pytest.approx(0.5)
    assert dist.t_two_sided(2.0, 10) == pytest.approx(0.07338803477074, rel=1e-9)
    # Closed forms: F(2, d) tail (1 + 2f/d)^(-d/2); chi-squared(2) tail exp(-x/2), (4) exp(-x/2)(1 + x/2).
    assert dist.f_upper(3.0, 2, 20) == pytest.approx(1.3**-10, rel=1e-10)
    assert dist.chi2_upper(3.84145882, 1) == pytest.approx(0.05, rel=1e-6)
    assert dist.chi2_upper(3.0, 2) == pytest.approx(math.exp(-1.5), rel=1e-10)
    assert dist.chi2_upper(50.0, 4) == pytest.approx(math.exp(-25) * 26, rel=1e-8)
    assert dist.t_two_sided(1.0, 1) == pytest.approx(0.5, rel=1e-10)
    assert dist.t_two_sided(None, 5) is None and dist.f_upper(math.nan, 1, 2) is None
