"""Building, storing and exporting the county-by-year analysis panel.

``attach_sources`` left-joins every cleaned source onto the county-year grid by
(state, county key, year) -- registrations match on county key and year only,
as they carry no state.  ``fill_panel`` then sets missing measures to 0 and
derives GDP per person.  ``store_panel`` writes the cleaned sources and the
panel as Parquet in a fresh folder, so later jobs read a short lineage instead
of recomputing every cleaning step, and so a lost executor only costs a re-read.

All sources are county-year tables (bounded by counties x years), so each join
is small on the right side; Spark broadcasts or shuffles it by its estimated
size, and adaptive execution re-plans with the real sizes.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.functions.text import name_key
from panelforge.plans import cleaning as c
from panelforge.session import new_work_folder, path_exists
from panelforge.sources.sinks import write_partitioned
from panelforge.sources.tables import SourceTables

MEASURES = ["emissions", "capacity", "tariff", "gdp", "consumption", "white", "dem", "hdd", "cdd", "min_tm", "max_tm"]
PANEL_COLUMNS = ["state", "county", "year", *MEASURES]
PANEL_SCHEMA = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("emissions", T.DoubleType()),
        T.StructField("capacity", T.DoubleType()),
        T.StructField("tariff", T.IntegerType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURES[3:]],
    ]
)
# Measures attached before filling, in the order they are reported.
ATTACHED_MEASURES = ["emissions", "pop", "real_gdp", "capacity", "consumption", "white", "dem", "hdd", "cdd", "min_tm", "max_tm"]

SOURCES_AT_A_TIME = 5


def cleaned_sources(t: SourceTables, white: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every cleaned source the panel needs, keyed by job name; ``white`` takes the place of the table ``race_survey``."""
    return {
        "plant_emissions_rollup": c.plant_emissions_rollup(t.county_list, t.plant_registry, t.plant_crosswalk, t.emission_reports),
        "population_by_year": c.population_by_year(t.population_estimates, t.county_list),
        "econ_indicator_series": c.econ_indicator_series(t.econ_series),
        "solar_complete_series": c.solar_complete_series(t.solar_output, t.county_list),
        "consumption_by_sector": c.consumption_by_sector(t.power_consumption),
        "white_share_by_year": white if white is not None else c.white_share_by_year(t.race_survey, t.county_list),
        "democrat_share_by_year": c.democrat_share_by_year(t.voter_registration),
        "degree_day_means": c.degree_day_means(t.climate_lines, t.county_list),
        "temperature_means": c.temperature_means(t.climate_lines, t.county_list),
        "treatment_flags": c.treatment_flags(t.tariff_windows, t.county_list),
    }


def _keyed(df: DataFrame, *measures) -> DataFrame:
    return df.select("state", name_key("county").alias("ckey"), "year", *measures)


def attach_sources(grid: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """The grid with every source measure attached, before any filling."""
    s = sources
    keys = ["state", "ckey", "year"]
    panel = grid.select("state", "county", "year", name_key("county").alias("ckey"))
    attachments = [
        _keyed(s["plant_emissions_rollup"], "emissions"),
        _keyed(s["population_by_year"], "pop"),
        _keyed(s["econ_indicator_series"].where(F.col("description") == c.REAL_GDP), F.col("value").alias("real_gdp")),
        _keyed(s["solar_complete_series"], F.col("net_mwh").alias("capacity")),
        _keyed(s["consumption_by_sector"], F.col("total").alias("consumption")),
        _keyed(s["white_share_by_year"], "white"),
        _keyed(s["degree_day_means"], "hdd", "cdd"),
        _keyed(s["temperature_means"], "max_tm", "min_tm"),
        _keyed(s["treatment_flags"], "tariff"),
    ]
    for right in attachments:
        panel = panel.join(right, keys, "left")
    dem = s["democrat_share_by_year"].select(name_key("county").alias("ckey"), "year", F.col("percent_dem").alias("dem"))
    return panel.join(dem, ["ckey", "year"], "left")


def fill_panel(attached: DataFrame) -> DataFrame:
    """Missing measures (pop and real GDP included) become 0; GDP per person is derived."""
    filled = attached.fillna(0, subset=[*ATTACHED_MEASURES, "tariff"])
    return filled.select(
        "state",
        "county",
        F.col("year").cast("int").alias("year"),
        F.col("emissions").cast("double").alias("emissions"),
        F.col("capacity").cast("double").alias("capacity"),
        F.col("tariff").cast("int").alias("tariff"),
        F.try_divide(F.col("real_gdp").cast("double"), F.col("pop").cast("double")).alias("gdp"),
        *[F.col(m).cast("double").alias(m) for m in MEASURES[4:]],
    )


def build_panel(t: SourceTables, sources: dict[str, DataFrame] | None = None) -> DataFrame:
    """The analysis panel as a lazy DataFrame."""
    sources = sources or cleaned_sources(t)
    return fill_panel(attach_sources(c.county_year_grid(t.county_list), sources))


def write_panel(panel: DataFrame, path: str, overwrite: bool = False, fmt: str = "parquet") -> None:
    """Write the panel partitioned by year, rows ordered by county within each file."""
    ordered = panel.sortWithinPartitions("year", "county", "state")
    write_partitioned(ordered, path, ["year"], overwrite=overwrite, fmt=fmt)


def read_panel(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A written panel, with the panel's columns in order and types."""
    reader = spark.read.schema(PANEL_SCHEMA)
    df = reader.parquet(path) if fmt == "parquet" else reader.option("header", True).csv(path)
    return df.select(*PANEL_COLUMNS)


def store_panel(
    spark: SparkSession, t: SourceTables, folder: str, overwrite: bool = False, sources: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Write the cleaned sources and the panel under ``folder``; return the stored panel.

    ``folder/sources/<job>`` holds each cleaned source and ``folder/panel`` the
    panel partitioned by year.  The panel is built from the stored sources, which are
    cleaned from ``t`` unless given.
    """
    if path_exists(spark, f"{folder}/panel") and not overwrite:
        raise FileExistsError(f"{folder}/panel exists; pass overwrite=True to replace it")
    sources = sources or cleaned_sources(t)
    mode = "overwrite" if overwrite else "errorifexists"
    # The sources don't depend on each other: written at the same time, small ones don't wait for large ones.
    with ThreadPoolExecutor(SOURCES_AT_A_TIME) as pool:
        written = [pool.submit(df.write.mode(mode).parquet, f"{folder}/sources/{name}") for name, df in sources.items()]
    for source in written:
        source.result()
    stored = {name: spark.read.parquet(f"{folder}/sources/{name}") for name in sources}
    write_panel(build_panel(t, stored), f"{folder}/panel", overwrite=overwrite)
    return read_panel(spark, f"{folder}/panel")


#: Stored panels of each session by their input; an entry goes with its session.
_STORED: WeakKeyDictionary[SparkSession, dict[tuple, str]] = WeakKeyDictionary()


def _input_signature(spark: SparkSession, folder: str) -> tuple:
    """File names, sizes and modification times of the panel's raw tables."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for name in ("county_list", "plant_registry", "plant_crosswalk", "emission_reports", "econ_series",
                 "population_estimates", "solar_output", "power_consumption", "race_survey",
                 "voter_registration", "climate_lines", "tariff_windows"):
        p = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}.parquet")
        fs = p.getFileSystem(conf)
        for st in fs.listStatus(p):
            entries.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return (folder, tuple(sorted(entries)))


def stored_panel_path(spark: SparkSession, folder: str) -> str:
    """Folder of the stored panel for the raw tables in ``folder``, built once per session.

    The panel is stored in a fresh work folder on first use and reused while
    the raw files keep the same names, sizes and modification times.
    """
    stored, key = _STORED.setdefault(spark, {}), _input_signature(spark, folder)
    path = stored.get(key)
    if path is None or not path_exists(spark, f"{path}/panel"):
        path = new_work_folder(spark, "panel")
        store_panel(spark, SourceTables(spark, folder), path)
        stored[key] = path
    return f"{path}/panel"


def panel_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The stored panel for the raw tables in ``folder`` (see ``stored_panel_path``)."""
    return read_panel(spark, stored_panel_path(spark, folder))


# ------------------------------------------------------------------ reports


def panel_source_gaps(attached: DataFrame) -> DataFrame:
    """Per measure and year: panel rows before filling, and those missing the measure."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).isNull().alias("missing")) for m in ATTACHED_MEASURES])
    )
    long = attached.select("year", stacked.alias("m")).select("m.measure", "year", "m.missing")
    return long.groupBy("measure", "year").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("missing")).alias("missing")
    )


def single_state_panel(panel: DataFrame, state: str = "QA") -> DataFrame:
    """The panel rows of one state, without the state column."""
    return panel.where(F.col("state") == state).drop("state")


# ------------------------------------------------------- (spark, folder) jobs


def run_build_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Build the panel, store it with its cleaned sources, and return the stored rows.

    The stored panel is then reused by later jobs of this session on the same
    raw files (see ``panel_from_folder``).
    """
    out = new_work_folder(spark, "build-panel")
    stored = store_panel(spark, SourceTables(spark, folder), out)
    _STORED.setdefault(spark, {})[_input_signature(spark, folder)] = out
    return stored


def run_panel_source_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return panel_source_gaps(attach_sources(c.county_year_grid(t.county_list), cleaned_sources(t)))


def run_single_state_panel(spark: SparkSession, folder: str, state: str = "QA") -> DataFrame:
    return single_state_panel(panel_from_folder(spark, folder), state)


def export_panel(spark: SparkSession, panel: DataFrame, folder: str, overwrite: bool = False) -> DataFrame:
    """Write ``panel`` as Parquet and as CSV with a header, both partitioned by year.

    Returns the rows read back from the Parquet copy.
    """
    write_panel(panel, f"{folder}/parquet", overwrite=overwrite, fmt="parquet")
    write_panel(panel, f"{folder}/csv", overwrite=overwrite, fmt="csv")
    return read_panel(spark, f"{folder}/parquet")


def run_panel_export(spark: SparkSession, folder: str) -> DataFrame:
    return export_panel(spark, panel_from_folder(spark, folder), new_work_folder(spark, "panel-export"))
