"""County emissions kept up as filings arrive."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelforge.plans import cleaning
from panelforge.plans.panel import PANEL_SCHEMA
from panelforge.sources.tables import SourceTables
from panelforge.streaming import refresh


def test_late_filings_only_need_the_plants_of_their_years(spark, data_dir, tmp_path, monkeypatch):
    seen = []

    def rollup(counties, *tables):
        seen.extend({r[0] for r in df.select("report_year").distinct().collect()} for df in tables)
        return cleaning.county_year_grid(counties).withColumn("emissions", F.lit(1.0))

    monkeypatch.setattr(refresh.c, "plant_emissions_rollup", rollup)
    refresh.write_version(spark, spark.createDataFrame([], PANEL_SCHEMA), str(tmp_path))
    refresh.merge_late_filings(spark, SourceTables(spark, str(data_dir / "sf0.001")), "2021-01-01 00:00:00", str(tmp_path))
    assert len(seen) == 3 and seen[0] == seen[1] == seen[2] and 0 < len(seen[0]) < 11
