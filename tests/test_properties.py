"""Results do not depend on how the input rows are partitioned or ordered."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelforge.plans import cleaning
from panelforge.sources.tables import SourceTables


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return SourceTables(spark, str(data_dir / "odd"))


def _sorted(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("parts", [1, 7, 23])
def test_plant_rollup_ignores_partitioning(tables, parts):
    base = cleaning.plant_emissions_rollup(tables.county_list, tables.plant_registry, tables.plant_crosswalk, tables.emission_reports)
    shuffled = cleaning.plant_emissions_rollup(
        tables.county_list,
        tables.plant_registry.repartition(parts, "plant_code"),
        tables.plant_crosswalk.orderBy(F.rand(parts)),
        tables.emission_reports.repartition(parts),
    )
    assert _sorted(base) == _sorted(shuffled)


def test_grid_size_and_flags_law(tables):
    grid = cleaning.county_year_grid(tables.county_list)
    assert grid.count() == tables.county_list.count() * 11
    flags = cleaning.treatment_flags(tables.tariff_windows, tables.county_list)
    assert flags.count() == grid.count()
    keyed = tables.tariff_windows.select("state", F.lower(F.trim("county")).alias("k")).distinct()
    never = flags.withColumn("k", F.lower(F.trim("county"))).join(keyed, ["state", "k"], "left_anti")
    assert never.where(F.col("tariff") != 0).count() == 0
