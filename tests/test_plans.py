"""Plan shape of the main jobs: pushed filters, partial aggregation, no pairwise joins or row UDFs."""

from __future__ import annotations

import pytest

from panelforge.plans import cleaning, describe, quality
from panelforge.sources.tables import SourceTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return SourceTables(spark, str(data_dir / "sf0.01"))


def _jobs(t):
    return {
        "plant_emissions_rollup": cleaning.plant_emissions_rollup(t.county_list, t.plant_registry, t.plant_crosswalk, t.emission_reports),
        "plant_year_emissions": cleaning.plant_year_emissions(t.plant_registry, t.plant_crosswalk, t.emission_reports),
        "treatment_flags": cleaning.treatment_flags(t.tariff_windows, t.county_list),
        "degree_day_means": cleaning.degree_day_means(t.climate_lines, t.county_list),
        "top_emitting_plants": describe.top_emitting_plants(
            cleaning.plant_year_emissions(t.plant_registry, t.plant_crosswalk, t.emission_reports), t.plant_registry
        ),
        "duplicate_filings": quality.duplicate_filings(t.emission_reports),
    }


@pytest.mark.parametrize("name", ["plant_emissions_rollup", "plant_year_emissions", "treatment_flags", "degree_day_means", "top_emitting_plants", "duplicate_filings"])
def test_no_pairwise_joins_or_row_udfs(tables, name):
    plan = _plan(_jobs(tables)[name])
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_filing_scan_is_pruned_and_filtered(tables):
    job = cleaning.plant_emissions_rollup(tables.county_list, tables.plant_registry, tables.plant_crosswalk, tables.emission_reports)
    plan = _plan(job)
    assert "PushedFilters: [IsNotNull(report_year), GreaterThanOrEqual(report_year,2010)" in plan
    assert "received_at" not in plan  # the filing timestamp is never read
    assert "partial_sum" in plan and "partial_count" in plan  # map-side aggregation before shuffles


def test_top_plants_cut_before_shuffle(tables):
    plan = _plan(_jobs(tables)["top_emitting_plants"])
    assert "WindowGroupLimit" in plan
