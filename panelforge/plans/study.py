"""The whole study in one run, from the files as their sources deliver them to estimates and tests.

``run_study`` reads the files, builds and stores the panel, and writes each report as a table of its own beside it:

* ``panel`` and ``sources/...``: the panel by year, and every cleaned source;
* ``panel_summary_stats``, ``yearly_totals``, ``panel_correlation_matrix``: the panel described;
* ``twfe_coefficients``, ``robust_coefficients``: both models with classical and with robust errors;
* ``breusch_pagan_test``, ``durbin_watson_test``, ``ramsey_reset_test``: tests of both models.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from types import SimpleNamespace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.plans import analysis, describe, ingest
from panelforge.plans.panel import cleaned_sources, store_panel
from panelforge.sources.tables import SourceTables


@dataclass(frozen=True)
class StudyFiles:
    """Folders of the raw files, laid out as ``panelforge.plans.ingest`` describes."""

    emissions: str
    solar: str
    voters: str
    survey: str
    climate: str


def sources_from_files(spark: SparkSession, files: StudyFiles, tables: SourceTables) -> dict[str, DataFrame]:
    """Every cleaned source of the panel, from ``files`` and, for what they don't hold, from ``tables``."""
    kept = ("county_list", "plant_registry", "plant_crosswalk", "econ_series", "population_estimates", "power_consumption", "tariff_windows")
    read = SimpleNamespace(
        emission_reports=ingest.read_yearly_emission_csvs(spark, files.emissions),
        solar_output=ingest.read_solar_workbooks(spark, files.solar),
        voter_registration=ingest.read_voter_workbooks(spark, files.voters),
        climate_lines=ingest.read_climate_text(spark, files.climate),
        **{name: tables[name] for name in kept},
    )
    return cleaned_sources(read, white=ingest.read_survey_white_shares(spark, files.survey, tables.county_list))


def run_study(spark: SparkSession, files: StudyFiles, tables: SourceTables, folder: str) -> DataFrame:
    """Write the panel and all reports under ``folder``; return (model, item, value, std_error, p_value).

    Items are the slopes of each model with robust errors, and the statistics of its three tests.
    """
    panel = store_panel(spark, tables, folder, sources=sources_from_files(spark, files, tables))
    fits = analysis.ModelFits(panel)
    try:
        reports = {
            "panel_summary_stats": describe.panel_summary_stats(panel),
            "yearly_totals": describe.yearly_totals(panel),
            "panel_correlation_matrix": describe.panel_correlation_matrix(panel),
        } | {name: analysis.report(fits, name) for name in analysis.REPORTS}
        for name, report in reports.items():
            report.write.parquet(f"{folder}/{name}")
    finally:
        fits.release()
    stored = {name: spark.read.parquet(f"{folder}/{name}") for name in analysis.REPORTS}

    def items(name: str, item: Column, value: str, error: Column) -> DataFrame:
        return stored[name].select("model", item.alias("item"), F.col(value).alias("value"), error.cast("double").alias("std_error"), "p_value")

    stored["durbin_watson_test"] = stored["durbin_watson_test"].where("scope = 'stacked'")
    tests = [items(f"{test}_test", F.lit(test), "statistic", F.lit(None)) for test in ("breusch_pagan", "durbin_watson", "ramsey_reset")]
    return reduce(DataFrame.unionByName, tests, items("robust_coefficients", F.col("term"), "estimate", F.col("std_error")))
