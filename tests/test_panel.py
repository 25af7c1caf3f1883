"""Building, storing, exporting and refreshing the panel on the small tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelforge.plans import panel as P
from panelforge.sources import sinks
from panelforge.session import new_work_folder
from panelforge.sources.tables import SourceTables
from panelforge.streaming import refresh


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return SourceTables(spark, str(data_dir / "sf0.01"))


@pytest.fixture(scope="module")
def stored(spark, tables):
    folder = new_work_folder(spark, "panel-test")
    return folder, P.store_panel(spark, tables, folder)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_panel_covers_grid_and_is_filled(tables, stored):
    _, panel = stored
    assert panel.columns == P.PANEL_COLUMNS
    assert panel.count() == tables.county_list.count() * 11
    nulls = panel.select([F.count_if(F.col(c).isNull()).alias(c) for c in P.MEASURES]).first().asDict()
    assert all(v == 0 for k, v in nulls.items() if k != "gdp")


def test_store_refuses_overwrite_and_keeps_sources(spark, tables, stored):
    folder, _ = stored
    with pytest.raises(FileExistsError):
        P.store_panel(spark, tables, folder)
    assert spark.read.parquet(f"{folder}/sources/plant_emissions_rollup").count() > 0


def test_rows_ordered_by_county_within_files(spark, stored):
    folder, _ = stored
    files = spark.read.parquet(f"{folder}/panel").select(F.input_file_name().alias("f"), "county", "state")
    for f in [r.f for r in files.select("f").distinct().collect()]:
        counties = [(r.county, r.state) for r in spark.read.parquet(f).select("county", "state").collect()]
        assert counties == sorted(counties)


def test_export_round_trip(spark, stored):
    _, panel = stored
    out = new_work_folder(spark, "export-test")
    back = P.export_panel(spark, panel, out)
    assert _same(back, panel)
    csv = P.read_panel(spark, f"{out}/csv", fmt="csv")
    assert _same(csv, panel)
    with pytest.raises(Exception):
        P.export_panel(spark, panel, out)


def _rounded(panel):
    """Emissions are sums of doubles, whose last digits depend on the order in which tasks add them up."""
    return panel.withColumn("emissions", F.round("emissions", 3))


def test_refresh_equals_full_build_and_reruns_clean(spark, data_dir, stored):
    _, panel = stored
    folder = str(data_dir / "sf0.01")
    store = new_work_folder(spark, "refresh-test")
    first = refresh.refresh_panel(spark, folder, "2015-06-30 00:00:00", store)
    assert _same(_rounded(first), _rounded(panel))
    again = refresh.refresh_panel(spark, folder, "2015-06-30 00:00:00", store)
    assert _same(_rounded(again), _rounded(panel))


def test_refresh_survives_a_stop_at_any_point(spark, data_dir, stored):
    _, panel = stored
    folder, store = str(data_dir / "sf0.01"), new_work_folder(spark, "refresh-stop-test")
    # What a stopped first write leaves behind: some files and no mark.
    panel.where("year = 2012").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{store}/version-00000001-stopped/year=2012")
    assert refresh.newest_version(spark, store) is None
    first = refresh.refresh_panel(spark, folder, "2015-06-30 00:00:00", store)
    assert _same(_rounded(first), _rounded(panel))
    # The same during a later merge: the version before stays in use, and a rerun completes.
    newest = refresh.newest_version(spark, store)
    panel.limit(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{store}/version-00000009-stopped")
    assert refresh.newest_version(spark, store) == newest
    assert _same(_rounded(refresh.refresh_panel(spark, folder, "2015-06-30 00:00:00", store)), _rounded(panel))


def test_csv_keeps_outer_blanks(spark):
    out = new_work_folder(spark, "csv-test")
    rows = spark.createDataFrame([("Alder ", 1), (" Birch", 1)], "county string, year int")
    sinks.write_partitioned(rows, out, ["year"], fmt="csv")
    assert {r.county for r in spark.read.option("header", True).csv(out).collect()} == {"Alder ", " Birch"}


def test_built_panel_is_stored_and_used_again(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    built = P.run_build_panel(spark, folder)
    assert built.columns == P.PANEL_COLUMNS and built.count() > 0
    assert P.panel_from_folder(spark, folder).inputFiles() == built.inputFiles()
