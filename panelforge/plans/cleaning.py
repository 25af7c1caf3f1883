"""Cleaning jobs: each raw source becomes a county-by-year table.

Every job is a function of DataFrames returning a lazy DataFrame, plus a
``run_*`` wrapper taking ``(spark, folder)`` that reads the raw tables from a
folder of Parquet files.  Counties are matched across sources by state and a
normalised name key (outer blanks removed, case ignored).

Scale notes
-----------
* Emission filings are the largest input.  The plant rollup never expands
  (registry row x crosswalk name x filing) combinations: filings are first
  summed per (year, facility name), then per (year, code) over the crosswalk,
  so that every registry row meets one sum.  Each table is shuffled once, and
  repeated rows cost one row each instead of a quadratic blow-up.
* Climate means are row-wise expressions over the twelve month fields of one
  record; no group-by is needed.
* Lookups by county (state names, climate codes) are joins on the county list,
  which Spark broadcasts when its size estimate is small and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions.numbers import parse_decimal, parse_whole_number, safe_ratio
from panelforge.functions.text import name_key, remove_first, strip_suffix, title_case
from panelforge.operators.panel import flag_periods, period_grid, window_periods
from panelforge.operators.reshape import fixed_width_fields, pivot_cells, unpivot_years, year_columns
from panelforge.sources.tables import SourceTables

FIRST_YEAR = 2010
LAST_YEAR = 2020
REAL_GDP = "Real GDP (thousands of chained 2012 dollars)"
# Climate record element codes.
HEATING_DEGREE_DAYS = "25"
COOLING_DEGREE_DAYS = "26"
MAX_TEMPERATURE = "27"
MIN_TEMPERATURE = "28"
# Missing-value sentinels of the climate records, as written in the files.
DEGREE_DAY_SENTINELS = ("-9999", "-99.99")
TEMPERATURE_SENTINELS = ("-99.99",)
# Data row of the white share in each yearly survey table, by layout.
SURVEY_WHITE_LINE_TO_2016 = 62
SURVEY_WHITE_LINE_FROM_2017 = 67
# Registration rows that are summaries, not counties.
REGISTRATION_SUMMARY_ROWS = ("Percent", "State Total")


# --------------------------------------------------------------------------- grid


def county_year_grid(county_list: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Every listed county in every year ``first..last``: the panel spine."""
    counties = county_list.select(
        F.col("county_id").cast("bigint").alias("county_id"),
        "state",
        strip_suffix("county_name", " County").alias("county"),
    )
    return period_grid(counties, "year", first, last).select("county_id", "state", "county", "year")


def keyed_grid(county_list: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """The grid with the county match key ``ckey``."""
    return county_year_grid(county_list, first, last).withColumn("ckey", name_key("county"))


# ----------------------------------------------------------------- plant emissions


def filing_totals(emission_reports: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Per (report_year, plant_name): sum and count of parsed amounts, and filings.

    Null names form one group, so null matches null in later joins.
    """
    return (
        emission_reports.where(F.col("report_year").between(first, last))
        .select("report_year", "plant_name", parse_decimal("co2_emissions_metric_tons").alias("amount"))
        .groupBy("report_year", "plant_name")
        .agg(
            F.sum("amount").alias("amount_sum"),
            F.count(F.lit(1)).alias("filings"),
        )
    )


def with_filings(plants: DataFrame, plant_crosswalk: DataFrame, totals: DataFrame) -> DataFrame:
    """``plants`` with the ``emissions`` and matched ``filings`` of each row's report_year and plant_code.

    Each code takes the name of every crosswalk row of its year (repeats count
    again), or one null name when it has none; each name matches the filings of
    that year with exactly the same name, null equal to null.
    """
    keys, sums = ["report_year", "plant_code"], ["amount_sum", "filings"]
    # One total a year has no name: too few rows to shuffle the many plants without a name for.
    unnamed = F.broadcast(totals.where("plant_name is null").select("report_year", *sums))
    named_codes = plant_crosswalk.where("plant_name is not null").join(totals, ["report_year", "plant_name"], "left")
    unnamed_codes = plant_crosswalk.where("plant_name is null").join(unnamed, "report_year", "left")
    matched = named_codes.select(*keys, *sums).unionByName(unnamed_codes.select(*keys, *sums))
    per_code = matched.groupBy(*keys).agg(F.sum("amount_sum").alias("_emissions"), F.sum("filings").alias("_filings"), F.lit(True).alias("_coded"))

    def of_code(found: str, otherwise: str) -> Column:
        return F.when(F.col("_coded"), F.col(found)).when(F.col("plant_code").isNotNull(), F.col(otherwise))

    joined = plants.join(per_code, keys, "left").join(unnamed, "report_year", "left")
    return joined.select(
        *[plants[c] if c not in keys else F.col(c) for c in plants.columns],
        of_code("_emissions", "amount_sum").alias("emissions"),
        of_code("_filings", "filings").alias("filings"),
    )


def plant_year_emissions(
    plant_registry: DataFrame,
    plant_crosswalk: DataFrame,
    emission_reports: DataFrame,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
) -> DataFrame:
    """CO2 and matched filings per listed (plant_code, report_year)."""
    registry = (
        plant_registry.where(F.col("report_year").between(first, last))
        .groupBy("report_year", "plant_code")
        .agg(F.count(F.lit(1)).alias("registry_rows"))
    )
    return with_filings(registry, plant_crosswalk, filing_totals(emission_reports, first, last)).select(
        F.col("plant_code").cast("bigint").alias("plant_code"),
        F.col("report_year").cast("int").alias("report_year"),
        F.coalesce(F.col("registry_rows") * F.col("emissions"), F.lit(0.0)).alias("emissions"),
        F.coalesce(F.col("registry_rows") * F.col("filings"), F.lit(0)).cast("bigint").alias("filings"),
    )


def plant_emissions_rollup(
    county_list: DataFrame,
    plant_registry: DataFrame,
    plant_crosswalk: DataFrame,
    emission_reports: DataFrame,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
) -> DataFrame:
    """Yearly CO2 per listed county from its plants' matched filings (see ``county_emissions``)."""
    return county_emissions(county_list, plant_registry, plant_crosswalk, filing_totals(emission_reports, first, last), first, last)


def registry_counties(plant_registry: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """(report_year, plant_code, state, ckey) of every registry row in the year range."""
    rows = plant_registry.where(F.col("report_year").between(first, last))
    return rows.select("report_year", "plant_code", "state", name_key("county").alias("ckey"))


def county_emissions(
    county_list: DataFrame,
    plant_registry: DataFrame,
    plant_crosswalk: DataFrame,
    totals: DataFrame,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
) -> DataFrame:
    """Yearly CO2 per listed county from ``filing_totals``.

    Null when the county has no registry rows that year, 0 when it has some but
    no non-null amount matches.
    """
    registry = registry_counties(plant_registry, first, last)
    per_county = (
        with_filings(registry, plant_crosswalk, totals)
        .groupBy("state", "ckey", F.col("report_year").alias("year"))
        .agg(F.sum("emissions").alias("emissions"), F.count(F.lit(1)).alias("listed"))
    )
    return (
        keyed_grid(county_list, first, last)
        .join(per_county, ["state", "ckey", "year"], "left")
        .select(
            "state",
            "county",
            "year",
            F.when(F.col("listed") > 0, F.coalesce(F.col("emissions"), F.lit(0.0))).alias("emissions"),
        )
    )


def plant_counties(county_list: DataFrame, plant_registry: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """(plant_code, year, state, county) for plant-years listed in a known county, the first by name if in several."""
    listed = county_list.select("state", strip_suffix("county_name", " County").alias("county"))
    listed = listed.withColumn("ckey", name_key("county")).distinct()
    rows = plant_registry.where(F.col("report_year").between(first, last)).select("plant_code", "report_year", "state", name_key("county").alias("ckey"))
    # Keys in the order of ``plant_year_emissions``: joined with it, the groups aren't shuffled again.
    found = rows.join(listed, ["state", "ckey"]).groupBy(F.col("report_year").cast("int").alias("year"), "plant_code")
    return found.agg(F.min(F.struct("state", "county")).alias("at")).select("plant_code", "year", "at.*")


# ------------------------------------------------------------------ other sources


def state_names(county_list: DataFrame) -> DataFrame:
    """Distinct (state, state_name) pairs of the county list."""
    return county_list.select("state", "state_name").distinct()


def population_by_year(
    population_estimates: DataFrame, county_list: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR
) -> DataFrame:
    """County population per year: the census count for the first year, then estimates."""
    counties = population_estimates.where(~F.col("ctyname").eqNullSafe(F.col("stname")))
    value_columns = ["census2010pop"] + [f"popestimate{y}" for y in range(2011, 2021)]
    long = counties.unpivot(["stname", "ctyname"], value_columns, "_column", "pop")
    year = F.when(F.col("_column") == "census2010pop", F.lit(2010)).otherwise(
        F.regexp_extract("_column", r"([0-9]{4})$", 1).cast("int")
    )
    long = long.select(
        "stname",
        strip_suffix("ctyname", " County").alias("county"),
        year.alias("year"),
        F.col("pop").cast("double").alias("pop"),
    ).where(F.col("year").between(first, last))
    names = state_names(county_list)
    return long.join(names, long["stname"] == names["state_name"], "left").select(
        "state", "county", "year", "pop"
    )


COUNTY_GEO_NAME = r"^(.*), ([A-Za-z]{2})$"


def econ_indicator_series(econ_series: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """County rows of the economic series, one row per county, series and year."""
    counties = econ_series.where(F.col("geo_name").rlike(COUNTY_GEO_NAME))
    columns = year_columns(econ_series, "y", first, last)
    long = unpivot_years(counties, ["source", "geo_name", "description"], columns, "cell")
    return long.select(
        "source",
        "description",
        F.regexp_extract("geo_name", COUNTY_GEO_NAME, 2).alias("state"),
        F.trim(F.regexp_extract("geo_name", COUNTY_GEO_NAME, 1)).alias("county"),
        "year",
        parse_whole_number("cell").alias("value"),
    )


def solar_complete_series(
    solar_output: DataFrame, county_list: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR
) -> DataFrame:
    """Solar capacity and net generation on the full grid; omitted county-years are null."""
    solar = solar_output.select(
        "state", name_key("county").alias("ckey"), "year", "capacity_mw", "net_mwh"
    )
    return (
        keyed_grid(county_list, first, last)
        .join(solar, ["state", "ckey", "year"], "left")
        .select("state", "county", "year", "capacity_mw", "net_mwh")
    )


CONSUMPTION_SECTORS = {"Non-Residential": "non_residential", "Residential": "residential", "Total": "total"}


def consumption_by_sector(power_consumption: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Electricity use per county and year with the sectors as columns."""
    titled = power_consumption.withColumn("county", title_case("county"))
    columns = year_columns(power_consumption, "y", first, last)
    long = unpivot_years(titled, ["state", "county", "sector"], columns, "usage")
    return pivot_cells(long, ["state", "county", "year"], "sector", "usage", CONSUMPTION_SECTORS)


SURVEY_COLUMN = r"^(.*?) County, (.*)!!Percent$"


def survey_white_line(year: Column) -> Column:
    """Data row holding the white share in the survey table of ``year``."""
    return F.when(year <= 2016, F.lit(SURVEY_WHITE_LINE_TO_2016)).otherwise(F.lit(SURVEY_WHITE_LINE_FROM_2017))


def percent_cells_to_shares(cells: DataFrame, county_list: DataFrame, value: str = "white") -> DataFrame:
    """Survey cells ``(year, column_name, value_text)`` to ``(state, county, year, value)``.

    Keeps ``...!!Percent`` columns (margins of error end differently), takes the
    county from the text before `` County,`` and the state from the state name.
    """
    kept = cells.where(F.col("column_name").endswith("!!Percent"))
    shares = kept.select(
        F.regexp_extract("column_name", SURVEY_COLUMN, 1).alias("county"),
        F.regexp_extract("column_name", SURVEY_COLUMN, 2).alias("state_name"),
        F.col("year").cast("int").alias("year"),
        parse_decimal(remove_first(F.col("value_text"), "%"), grouping=False).alias(value),
    )
    names = state_names(county_list)
    return shares.join(names, "state_name", "left").select("state", "county", "year", value)


def white_share_by_year(race_survey: DataFrame, county_list: DataFrame) -> DataFrame:
    """Percent white per county and year, from one fixed row of each year's table."""
    row = race_survey.where(F.col("line_number") == survey_white_line(F.col("survey_year")))
    cells = row.select(F.col("survey_year").alias("year"), "column_name", F.col("value").alias("value_text"))
    return percent_cells_to_shares(cells, county_list)


def registration_rows(voter_registration: DataFrame) -> Column:
    """True for registration rows that name a county (not blank, not a summary)."""
    county = F.col("county")
    return county.isNotNull() & ~county.isin(*REGISTRATION_SUMMARY_ROWS)


def democrat_share_by_year(voter_registration: DataFrame) -> DataFrame:
    """Percent of registered voters who are Democrats, per county row and year."""
    return voter_registration.where(registration_rows(voter_registration)).select(
        "county",
        F.col("report_year").cast("int").alias("year"),
        safe_ratio("democratic", "total_registered", 100.0).alias("percent_dem"),
    )


# -------------------------------------------------------------------------- climate


def decode_climate_lines(climate_lines: DataFrame) -> DataFrame:
    """Fixed-width climate records: state (1-2), county (3-5), element (6-7), year (8-11), 12 months of 7."""
    line = F.col("line")
    year_text = F.substring(line, 8, 4)
    months = fixed_width_fields(line, [(f"m{m}", 7) for m in range(1, 13)], start=12)
    return climate_lines.select(
        "source_file",
        "line_number",
        F.substring(line, 1, 2).alias("climate_state"),
        F.substring(line, 3, 3).alias("county_code"),
        F.substring(line, 6, 2).alias("element"),
        F.when(year_text.rlike("^[0-9]{4}$"), year_text.cast("int")).alias("year"),
        *months,
    )


def degree_day_value(month: Column) -> Column:
    """A degree-day month: trimmed text without its final dot, as a number; sentinels are missing."""
    text = F.regexp_replace(F.trim(month), r"\.$", "")
    return F.when(~text.isin(*DEGREE_DAY_SENTINELS), parse_decimal(text, grouping=False))


def temperature_value(month: Column) -> Column:
    """A temperature month: trimmed text as a number; blank and sentinels are missing."""
    text = F.trim(month)
    return F.when(~text.isin(*TEMPERATURE_SENTINELS), parse_decimal(text, grouping=False))


def twelve_month_mean(values: list[Column]) -> Column:
    """Unweighted mean of twelve months; null if any month is missing."""
    total = values[0]
    for v in values[1:]:
        total = total + v
    return total / F.lit(float(len(values)))


def climate_element_means(
    decoded: DataFrame, element: str, value: str, parse, first: int = FIRST_YEAR, last: int = LAST_YEAR
) -> DataFrame:
    """One row per record of ``element`` in the year range: its twelve-month mean."""
    rows = decoded.where((F.col("element") == element) & F.col("year").between(first, last))
    return rows.select(
        "climate_state",
        "county_code",
        "year",
        twelve_month_mean([parse(F.col(f"m{m}")) for m in range(1, 13)]).alias(value),
    )


def _pair_of_elements(
    climate_lines: DataFrame,
    county_list: DataFrame,
    elements: tuple[tuple[str, str], tuple[str, str]],
    parse,
    first: int,
    last: int,
) -> DataFrame:
    decoded = decode_climate_lines(climate_lines)
    (code_a, name_a), (code_b, name_b) = elements
    a = climate_element_means(decoded, code_a, name_a, parse, first, last)
    b = climate_element_means(decoded, code_b, name_b, parse, first, last)
    both = a.join(b, ["climate_state", "county_code", "year"], "full_outer")
    counties = county_list.select(
        "climate_state", "county_code", "state", strip_suffix("county_name", " County").alias("county")
    )
    return both.join(counties, ["climate_state", "county_code"], "inner").select(
        "state", "county", "year", name_a, name_b
    )


def degree_day_means(
    climate_lines: DataFrame, county_list: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR
) -> DataFrame:
    """Mean monthly heating and cooling degree days per county and year."""
    return _pair_of_elements(
        climate_lines,
        county_list,
        ((HEATING_DEGREE_DAYS, "hdd"), (COOLING_DEGREE_DAYS, "cdd")),
        degree_day_value,
        first,
        last,
    )


def temperature_means(
    climate_lines: DataFrame, county_list: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR
) -> DataFrame:
    """Mean of the twelve monthly maximum and minimum temperatures per county and year."""
    return _pair_of_elements(
        climate_lines,
        county_list,
        ((MAX_TEMPERATURE, "max_tm"), (MIN_TEMPERATURE, "min_tm")),
        temperature_value,
        first,
        last,
    )


# -------------------------------------------------------------------------- tariffs


def treatment_flags(
    tariff_windows: DataFrame, county_list: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR
) -> DataFrame:
    """1 for each county-year inside any of the county's policy windows, else 0."""
    windows = tariff_windows.select(
        "state", name_key("county").alias("ckey"), "start_year", "end_year"
    )
    covered = window_periods(windows, ["state", "ckey"], "start_year", "end_year", "year", first, last)
    return flag_periods(keyed_grid(county_list, first, last), covered, ["state", "ckey", "year"], "tariff").select(
        "state", "county", "year", "tariff"
    )


# ------------------------------------------------------------ (spark, folder) jobs


def run_county_year_grid(spark: SparkSession, folder: str) -> DataFrame:
    return county_year_grid(SourceTables(spark, folder).county_list)


def run_plant_emissions_rollup(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return plant_emissions_rollup(t.county_list, t.plant_registry, t.plant_crosswalk, t.emission_reports)


def run_plant_year_emissions(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return plant_year_emissions(t.plant_registry, t.plant_crosswalk, t.emission_reports)


def run_population_by_year(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return population_by_year(t.population_estimates, t.county_list)


def run_econ_indicator_series(spark: SparkSession, folder: str) -> DataFrame:
    return econ_indicator_series(SourceTables(spark, folder).econ_series)


def run_solar_complete_series(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return solar_complete_series(t.solar_output, t.county_list)


def run_consumption_by_sector(spark: SparkSession, folder: str) -> DataFrame:
    return consumption_by_sector(SourceTables(spark, folder).power_consumption)


def run_white_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return white_share_by_year(t.race_survey, t.county_list)


def run_democrat_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return democrat_share_by_year(SourceTables(spark, folder).voter_registration)


def run_degree_day_means(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return degree_day_means(t.climate_lines, t.county_list)


def run_temperature_means(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return temperature_means(t.climate_lines, t.county_list)


def run_treatment_flags(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return treatment_flags(t.tariff_windows, t.county_list)
