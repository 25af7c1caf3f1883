"""Data-quality checks on the raw sources: what the cleaning jobs drop, merge or multiply.

Each check is a filter, an anti-join or a grouped count over one source, so it
scans the source once and shuffles only the grouping keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.functions.names import clean_name_column
from panelforge.functions.numbers import is_whole_number, parse_decimal
from panelforge.functions.text import name_key, strip_suffix
from panelforge.operators.reshape import unpivot_years, year_columns
from panelforge.plans import cleaning as c
from panelforge.session import new_work_folder
from panelforge.sources.tables import SourceTables

# Filed amounts that mean "missing" (after trimming; empty text too).
MISSING_AMOUNTS = ("", "NA")
# Climate month fields that mean "missing" (after trimming).
CLIMATE_SENTINELS = ("-99.99", "-9999.")
SURVEY_LABEL_HEADER = "Label (Grouping)"


def classify_amounts(emission_reports: DataFrame) -> DataFrame:
    """Every filing with its parsed ``amount`` and a ``status``: ok, withheld, missing or invalid."""
    text = F.trim(F.col("co2_emissions_metric_tons"))
    amount = parse_decimal("co2_emissions_metric_tons")
    status = (
        F.when(amount.isNotNull(), "ok")
        .when(F.upper(text) == "W", "withheld")
        .when(text.isNull() | text.isin(*MISSING_AMOUNTS), "missing")
        .otherwise("invalid")
    )
    return emission_reports.select(
        "report_year", "plant_name", "state", "co2_emissions_metric_tons",
        F.col("received_at").cast("timestamp").alias("received_at"),
        amount.alias("amount"), status.alias("status"),
    )


def quarantine_amounts(spark: SparkSession, emission_reports: DataFrame, folder: str) -> DataFrame:
    """Write ok filings to ``folder/clean`` and the rest to ``folder/quarantine``; return both, read back."""
    classified = classify_amounts(emission_reports)
    classified.where(F.col("status") == "ok").write.mode("errorifexists").parquet(f"{folder}/clean")
    classified.where(F.col("status") != "ok").write.mode("errorifexists").parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/clean").unionByName(spark.read.parquet(f"{folder}/quarantine"))


def unmatched_emission_filings(emission_reports: DataFrame, plant_crosswalk: DataFrame) -> DataFrame:
    """Named filings whose exact name is in no crosswalk row of the same year."""
    known = plant_crosswalk.select("report_year", "plant_name").where(F.col("plant_name").isNotNull()).distinct()
    named = emission_reports.where(F.col("plant_name").isNotNull())
    return named.join(known, ["report_year", "plant_name"], "left_anti").select(
        "report_year", "plant_name", "state", parse_decimal("co2_emissions_metric_tons").alias("amount")
    )


def crosswalk_name_conflicts(plant_crosswalk: DataFrame) -> DataFrame:
    """Crosswalk (year, name) groups with more than one row, with their distinct codes."""
    group = ["report_year", "plant_name"]
    # Few rows repeat: summed up before they are dealt out, a task would hold nearly all rows of its input at once.
    dealt = plant_crosswalk.select(*group, "plant_code").repartition(*group, "plant_code")
    return (
        dealt.groupBy(*group, "plant_code")
        .agg(F.count(F.lit(1)).alias("rows"))
        .groupBy(*group)
        .agg(F.sum("rows").alias("rows"), F.count("plant_code").alias("codes"))
        .where(F.col("rows") > 1)
    )


def plant_name_variants(plant_registry: DataFrame) -> DataFrame:
    """Plant codes listed under more than one name once case and outer blanks are ignored."""
    return (
        plant_registry.groupBy("plant_code")
        .agg(
            F.sort_array(F.collect_set(F.lower(F.trim("plant_name")))).alias("names"),
            F.count_distinct("plant_name").alias("spellings"),
            F.min("report_year").alias("first_year"),
            F.max("report_year").alias("last_year"),
        )
        .where(F.size("names") > 1)
        .select(F.col("plant_code").cast("bigint"), "names", "spellings", "first_year", "last_year")
    )


def duplicate_filings(emission_reports: DataFrame) -> DataFrame:
    """Filings identical in all five columns (null equal to null), with their copy count."""
    cols = ["report_year", "plant_name", "state", "co2_emissions_metric_tons"]
    received = F.col("received_at").cast("timestamp").alias("received_at")
    return emission_reports.groupBy(*cols, received).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def econ_cell_rejects(econ_series: DataFrame) -> DataFrame:
    """Economic-series cells (years 2001-2020) that are not whole numbers, null cells included."""
    long = unpivot_years(econ_series, ["source", "geo_name", "description"], year_columns(econ_series, "y", 2001, 2020), "cell")
    return long.where(~is_whole_number("cell")).select("source", "geo_name", "description", "year", "cell")


def climate_missing_months(climate_lines: DataFrame) -> DataFrame:
    """Per element and year: lines, blank months, sentinel months and incomplete lines."""
    decoded = c.decode_climate_lines(climate_lines)
    months = [F.trim(F.col(f"m{m}")) for m in range(1, 13)]
    blank = sum((F.when(t == "", 1).otherwise(0) for t in months), F.lit(0))
    sentinel = sum((F.when(t.isin(*CLIMATE_SENTINELS), 1).otherwise(0) for t in months), F.lit(0))
    per_line = decoded.select("element", "year", blank.alias("blank"), sentinel.alias("sentinel"))
    return per_line.groupBy("element", "year").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("blank").cast("bigint").alias("blank_months"),
        F.sum("sentinel").cast("bigint").alias("sentinel_months"),
        F.count_if((F.col("blank") + F.col("sentinel")) > 0).alias("incomplete_lines"),
    )


def survey_layout_check(race_survey: DataFrame, fail: bool = False) -> DataFrame:
    """Per survey year: the expected and the found line of the White row.

    With ``fail=True`` the job raises when any year's line differs, so a layout
    change stops the run before the share job slices the wrong row.
    """
    found = race_survey.groupBy("survey_year").agg(
        F.min(F.when(F.trim("label") == "White", F.col("line_number"))).cast("int").alias("found_line")
    )
    checked = found.select(
        F.col("survey_year").cast("int").alias("survey_year"),
        c.survey_white_line(F.col("survey_year")).cast("int").alias("expected_line"),
        "found_line",
    ).withColumn("ok", F.coalesce(F.col("found_line") == F.col("expected_line"), F.lit(False)))
    if fail:
        bad = checked.where(~F.col("ok")).select("survey_year").collect()
        if bad:
            raise ValueError(f"survey layout changed in years {sorted(r[0] for r in bad)}")
    return checked


def registration_anomalies(voter_registration: DataFrame) -> DataFrame:
    """Registration rows the share job drops or cannot divide, with the first issue that applies."""
    county = F.col("county")
    total = F.col("total_registered")
    counts_null = total.isNull() & F.col("democratic").isNull() & F.col("republican").isNull()
    issue = (
        F.when(county.isNull() & counts_null, "blank")
        .when(county.isin(*c.REGISTRATION_SUMMARY_ROWS), "summary")
        .when(county.isNull(), "no_county")
        .when(total.isNull() | (total == 0), "no_total")
    )
    return voter_registration.select("report_year", "county", issue.alias("issue")).where(F.col("issue").isNotNull())


def listed_counties(county_list: DataFrame) -> DataFrame:
    """(state, ckey) of every listed county, ``ckey`` the name without " County", normalised."""
    return county_list.select("state", name_key(strip_suffix("county_name", " County")).alias("ckey")).distinct()


def plant_county_unmatched(plant_registry: DataFrame, county_list: DataFrame) -> DataFrame:
    """Registry rows whose county text matches no listed county of their state."""
    keyed = plant_registry.withColumn("ckey", name_key("county"))
    return keyed.join(listed_counties(county_list), ["state", "ckey"], "left_anti").select(
        "report_year", F.col("plant_code").cast("bigint"), "state", "county"
    )


def panel_key_check(t: SourceTables, first: int = c.FIRST_YEAR, last: int = c.LAST_YEAR) -> DataFrame:
    """Per cleaned source: county-year keys it repeats, and rows matching no listed county."""
    sources = {
        "population_by_year": c.population_by_year(t.population_estimates, t.county_list),
        "econ_indicator_series": c.econ_indicator_series(t.econ_series).where(F.col("description") == c.REAL_GDP),
        "solar_output": t.solar_output,
        "consumption_by_sector": c.consumption_by_sector(t.power_consumption),
        "white_share_by_year": c.white_share_by_year(t.race_survey, t.county_list),
        "democrat_share_by_year": c.democrat_share_by_year(t.voter_registration).withColumn("state", F.lit(None).cast("string")),
        "tariff_windows": t.tariff_windows.withColumn("year", F.col("start_year")),
    }
    listed = listed_counties(t.county_list)
    names_only = listed.select("ckey").distinct()
    frames = []
    for source, df in sources.items():
        rows = df.select("state", "county", F.col("year").cast("int").alias("year")).where(F.col("year").between(first, last))
        repeated = (
            rows.groupBy("state", "county", "year")
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(source).alias("source"), F.lit("repeated").alias("issue"), "state", "county", "year", "rows")
        )
        keyed = rows.withColumn("ckey", name_key("county"))
        if source == "democrat_share_by_year":
            lost = keyed.join(names_only, "ckey", "left_anti")
        else:
            lost = keyed.join(listed, ["state", "ckey"], "left_anti")
        unmatched = (
            lost.groupBy("state", "county", "year")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(source).alias("source"), F.lit("unmatched").alias("issue"), "state", "county", "year", "rows")
        )
        frames += [repeated, unmatched]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def header_rows(t: SourceTables) -> DataFrame:
    """Raw headers as rows (source, position, raw_name): three table headers and each survey year's."""
    spark = t.spark
    rows = []
    for name in ("econ_series", "power_consumption", "population_estimates"):
        rows += [(name, i + 1, col) for i, col in enumerate(t[name].columns)]
    tables = spark.createDataFrame(rows, "source string, position int, raw_name string")
    survey = t.race_survey.select("survey_year", "column_name").distinct()
    w = Window.partitionBy("survey_year").orderBy("column_name")
    survey_cols = survey.select(
        F.concat(F.lit("race_survey_"), F.col("survey_year").cast("string")).alias("source"),
        (F.row_number().over(w) + 1).cast("int").alias("position"),
        F.col("column_name").alias("raw_name"),
    )
    label = t.race_survey.select("survey_year").distinct().select(
        F.concat(F.lit("race_survey_"), F.col("survey_year").cast("string")).alias("source"),
        F.lit(1).alias("position"),
        F.lit(SURVEY_LABEL_HEADER).alias("raw_name"),
    )
    return tables.unionByName(label).unionByName(survey_cols)


def clean_header_names(headers: DataFrame) -> DataFrame:
    """Each header's unique lower snake-case name within its source."""
    cleaned = headers.withColumn("clean_name", clean_name_column("raw_name"))
    w = Window.partitionBy("source", "clean_name").orderBy("position")
    nth = F.row_number().over(w)
    return cleaned.withColumn(
        "clean_name",
        F.when(nth == 1, F.col("clean_name")).otherwise(F.concat(F.col("clean_name"), F.lit("_"), nth.cast("string"))),
    ).select("source", "position", "raw_name", "clean_name")


# ------------------------------------------------------- (spark, folder) jobs


def facility_year_matrix(emission_reports: DataFrame, rejects: str, fail: bool = False, first: int = c.FIRST_YEAR, last: int = c.LAST_YEAR) -> DataFrame:
    """One row per state and facility name, one column per year; a year with several filings is rejected.

    All filings of rejected cells are written to the new folder ``rejects``; with ``fail`` they stop the run.
    """
    filings = emission_reports.where(F.col("report_year").between(first, last))
    amount = parse_decimal("co2_emissions_metric_tons")
    cells = filings.groupBy("state", "plant_name", "report_year").agg(F.count("*").alias("filings"), F.max(amount).alias("amount"))
    several = cells.where("filings > 1").select("state", "plant_name", "report_year")
    same = lambda name: F.col(f"f.{name}").eqNullSafe(F.col(f"s.{name}"))
    filings.alias("f").join(several.alias("s"), same("report_year") & same("state") & same("plant_name"), "left_semi").write.parquet(rejects)
    if fail and not emission_reports.sparkSession.read.parquet(rejects).isEmpty():
        raise ValueError(f"some facilities have several filings for one year; see {rejects}")
    by_year = [F.max(F.when((F.col("report_year") == y) & (F.col("filings") == 1), F.col("amount"))).alias(f"y{y}") for y in range(first, last + 1)]
    return cells.groupBy("state", "plant_name").agg(*by_year, F.count_if(F.col("filings") > 1).cast("int").alias("rejected_cells"))


def run_facility_year_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return facility_year_matrix(SourceTables(spark, folder).emission_reports, new_work_folder(spark, "facility-rejects"))


def run_emission_amount_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    out = new_work_folder(spark, "emission-amounts")
    return quarantine_amounts(spark, SourceTables(spark, folder).emission_reports, out)


def run_unmatched_emission_filings(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return unmatched_emission_filings(t.emission_reports, t.plant_crosswalk)


def run_crosswalk_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return crosswalk_name_conflicts(SourceTables(spark, folder).plant_crosswalk)


def run_plant_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return plant_name_variants(SourceTables(spark, folder).plant_registry)


def run_duplicate_filings(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_filings(SourceTables(spark, folder).emission_reports)


def run_econ_cell_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return econ_cell_rejects(SourceTables(spark, folder).econ_series)


def run_climate_missing_months(spark: SparkSession, folder: str) -> DataFrame:
    return climate_missing_months(SourceTables(spark, folder).climate_lines)


def run_survey_layout_check(spark: SparkSession, folder: str) -> DataFrame:
    return survey_layout_check(SourceTables(spark, folder).race_survey)


def run_registration_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return registration_anomalies(SourceTables(spark, folder).voter_registration)


def run_plant_county_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return plant_county_unmatched(t.plant_registry, t.county_list)


def run_panel_key_check(spark: SparkSession, folder: str) -> DataFrame:
    return panel_key_check(SourceTables(spark, folder))


def run_clean_header_names(spark: SparkSession, folder: str) -> DataFrame:
    return clean_header_names(header_rows(SourceTables(spark, folder)))
