"""Loading the raw source tables of a panel study from one folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PANEL_SOURCE_NAMES = (
    "county_list",
    "plant_registry",
    "plant_crosswalk",
    "emission_reports",
    "econ_series",
    "population_estimates",
    "solar_output",
    "power_consumption",
    "race_survey",
    "voter_registration",
    "climate_lines",
    "tariff_windows",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame (columns are pruned by later selects)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class SourceTables:
    """Lazy access to the raw tables in ``folder``: ``tables.plant_registry`` etc.

    Each table is read on first use; nothing is scanned until an action runs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in PANEL_SOURCE_NAMES:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)
