"""Jobs against their reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from panelforge.plans import cleaning, quality
from panelforge.plans.reference_sql import reference_sql
from panelforge.sources.tables import PANEL_SOURCE_NAMES

JOBS = {
    "county_year_grid": cleaning.run_county_year_grid,
    "treatment_flags": cleaning.run_treatment_flags,
    "plant_emissions_rollup": cleaning.run_plant_emissions_rollup,
    "democrat_share_by_year": cleaning.run_democrat_share_by_year,
    "solar_complete_series": cleaning.run_solar_complete_series,
    "population_by_year": cleaning.run_population_by_year,
    "registration_anomalies": quality.run_registration_anomalies,
    "crosswalk_name_conflicts": quality.run_crosswalk_name_conflicts,
    "unmatched_emission_filings": quality.run_unmatched_emission_filings,
    "survey_layout_check": quality.run_survey_layout_check,
    "plant_county_unmatched": quality.run_plant_county_unmatched,
    "duplicate_filings": quality.run_duplicate_filings,
}


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return repr(tuple(f"{v:.3g}" if isinstance(v, float) else v for v in row))


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(got, expected):
    got = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    expected = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert len(g) == len(e) and all(_same(x, y) for x, y in zip(g, e)), (g, e)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return str(data_dir / request.param)


def test_every_reference_has_a_job():
    assert set(reference_sql()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, folder, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in PANEL_SOURCE_NAMES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    expected = con.execute(reference_sql()[name]).fetchall()
    got = [tuple(r) for r in JOBS[name](spark, folder).collect()]
    assert_same_rows(got, expected)
