"""Keep a stored panel current as late emission filings arrive.

The panel is first built from the filings received up to a cutoff and stored,
partitioned by year.  Later filings only change the emissions of their report
years, so a merge recomputes emissions for those years from all filings,
updates the stored rows of those years by (state, county, year) -- inserting
and deleting none -- and replaces just those year partitions.

Every version of the panel has a folder of its own under the store, numbered in
order.  Spark marks a folder once all of its files are in place, and readers take
the newest marked one, so a stop at any point leaves the version before it in use
and a rerun writes the next.  Recomputing from all filings makes a rerun with the
same cutoff change nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions.text import name_key
from panelforge.plans import cleaning as c
from panelforge.plans.panel import PANEL_COLUMNS, build_panel, read_panel, write_panel
from panelforge.session import child_names, new_work_folder, path_exists
from panelforge.sources.tables import SourceTables

DEFAULT_CUTOFF = "2016-01-01 00:00:00"


class _Filtered(SourceTables):
    """Source tables with emission filings limited by a received-at condition."""

    def __init__(self, base: SourceTables, condition):
        super().__init__(base.spark, base.folder)
        self._condition = condition

    def __getattr__(self, name: str) -> DataFrame:
        df = super().__getattr__(name)
        return df.where(self._condition) if name == "emission_reports" else df


def _cutoff(t: SourceTables, cutoff: str):
    dtype = t.emission_reports.schema["received_at"].dataType.simpleString()
    return F.lit(cutoff).cast(dtype)


def newest_version(spark: SparkSession, store: str) -> str | None:
    """Folder of the newest complete version of the panel in ``store``, if there is one."""
    for name in sorted(child_names(spark, store), reverse=True):
        if name.startswith("version-") and path_exists(spark, f"{store}/{name}/_SUCCESS"):
            return f"{store}/{name}"
    return None


def write_version(spark: SparkSession, panel: DataFrame, store: str) -> DataFrame:
    """Write ``panel`` as the next version in ``store``; leftovers of a stopped write stay unused."""
    numbers = [int(name.split("-")[1]) for name in child_names(spark, store) if name.startswith("version-")]
    path = f"{store}/version-{max(numbers, default=0) + 1:08d}-{uuid.uuid4().hex[:12]}"
    write_panel(panel, path)
    return read_panel(spark, path)


def initial_panel(spark: SparkSession, t: SourceTables, cutoff: str, store: str) -> None:
    """Store the panel built from filings received up to ``cutoff`` (once; kept if present)."""
    if newest_version(spark, store) is None:
        write_version(spark, build_panel(_Filtered(t, F.col("received_at") <= _cutoff(t, cutoff))), store)


def merge_late_filings(spark: SparkSession, t: SourceTables, cutoff: str, store: str) -> DataFrame:
    """Apply filings received after ``cutoff`` to the stored panel; return the stored table."""
    late = t.emission_reports.where(F.col("received_at") > _cutoff(t, cutoff))
    late = late.where(F.col("report_year").between(c.FIRST_YEAR, c.LAST_YEAR))
    years = [r[0] for r in late.select("report_year").distinct().collect()]
    stored = read_panel(spark, newest_version(spark, store))
    if not years:
        return stored
    current = c.plant_emissions_rollup(
        t.county_list, *[df.where(F.col("report_year").isin(years)) for df in (t.plant_registry, t.plant_crosswalk, t.emission_reports)]
    )
    fresh = current.where(F.col("year").isin(years)).select("state", name_key("county").alias("ckey"), "year", F.col("emissions").alias("_new"))
    emissions = F.when(F.col("year").isin(years), F.coalesce(F.col("_new"), F.lit(0.0))).otherwise(F.col("emissions"))
    updated = (
        stored.withColumn("ckey", name_key("county"))
        .join(fresh, ["state", "ckey", "year"], "left")
        .withColumn("emissions", emissions)
        .select(*PANEL_COLUMNS)
    )
    return write_version(spark, updated, store)


def refresh_panel(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF, store: str | None = None) -> DataFrame:
    """Build the panel as of ``cutoff`` in ``store``, then merge later filings into it."""
    t = SourceTables(spark, folder)
    store = store or new_work_folder(spark, "panel-refresh")
    initial_panel(spark, t, cutoff, store)
    return merge_late_filings(spark, t, cutoff, store)


def run_panel_refresh_merge(spark: SparkSession, folder: str) -> DataFrame:
    return refresh_panel(spark, folder)
