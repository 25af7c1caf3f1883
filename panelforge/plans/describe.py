"""Descriptive reports on the panel and on the plant emissions behind it.

All are single aggregations or windows over county-year or plant-year rows.
Where a report promises order statistics, ``exact_quantiles`` finds them by rank
without gathering a column.  ``*_approx`` reports use ``percentile_approx`` and
``approx_count_distinct`` sketches, which need a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.functions.numbers import parse_decimal
from panelforge.functions.text import name_key
from panelforge.operators import distributions as dist
from panelforge.operators.quantiles import exact_quantiles
from panelforge.operators.regression import purge_fixed_effects
from panelforge.plans import cleaning as c
from panelforge.plans.panel import MEASURES, panel_from_folder
from panelforge.sources.tables import SourceTables

PROFILE_COLUMNS = ["year", *MEASURES]
CORRELATION_VARIABLES = ["emissions", "capacity", "tariff", "gdp", "consumption", "white", "dem", "max_tm"]
PANEL_YEARS = 11
QUANTILE_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
COMPLETE_COLUMNS = CORRELATION_VARIABLES


def panel_column_profile(panel: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    """Min, quartiles, mean, max and null count of each column, one row per column."""
    aggs = []
    for i, col in enumerate(columns):
        v = F.col(col).cast("double")
        aggs += [
            F.min(v).alias(f"min{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.max(v).alias(f"max{i}"),
            F.count_if(v.isNull()).alias(f"nulls{i}"),
        ]
    row = panel.agg(*aggs).first()
    quartiles = exact_quantiles(panel, columns, [0.25, 0.5, 0.75])
    rows = []
    for i, (col, q) in enumerate(zip(columns, quartiles, strict=True)):
        rows.append((col, row[f"min{i}"], q[0], q[1], row[f"mean{i}"], q[2], row[f"max{i}"], row[f"nulls{i}"]))
    return panel.sparkSession.createDataFrame(
        rows,
        "column_name string, min double, q1 double, median double, mean double, q3 double, max double, nulls bigint",
    )


def panel_summary_stats(panel: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """n, max, min, mean, median and sample standard deviation of each measure."""
    aggs = []
    for i, col in enumerate(columns):
        v = F.col(col).cast("double")
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.max(v).alias(f"max{i}"),
            F.min(v).alias(f"min{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"sd{i}"),
        ]
    row = panel.agg(*aggs).first()
    medians = exact_quantiles(panel, columns, [0.5])
    rows = [
        (col, row[f"n{i}"], row[f"max{i}"], row[f"min{i}"], row[f"mean{i}"], median,
         row[f"sd{i}"] if row[f"n{i}"] >= 2 else None)
        for i, (col, (median,)) in enumerate(zip(columns, medians, strict=True))
    ]
    return panel.sparkSession.createDataFrame(
        rows, "column_name string, n bigint, max double, min double, mean double, median double, sd double"
    )


def correlation_p_value(r: float | None, n: int) -> float | None:
    """Two-sided p-value of Pearson's r on n - 2 degrees of freedom."""
    if r is None or n < 3:
        return None
    if abs(r) >= 1.0:
        return 0.0
    t = r * ((n - 2) / (1.0 - r * r)) ** 0.5
    return dist.t_two_sided(t, n - 2)


def panel_correlation_matrix(panel: DataFrame, variables: Sequence[str] = CORRELATION_VARIABLES) -> DataFrame:
    """Pearson r with pairwise deletion, pairwise n and p-value, for every ordered pair."""
    aggs = []
    m = len(variables)
    for a in range(m):
        for b in range(a, m):
            y, x = F.col(variables[a]).cast("double"), F.col(variables[b]).cast("double")
            aggs += [
                F.regr_count(y, x).alias(f"n_{a}_{b}"),
                F.regr_sxy(y, x).alias(f"sxy_{a}_{b}"),
                F.regr_sxx(y, x).alias(f"sxx_{a}_{b}"),
                F.regr_syy(y, x).alias(f"syy_{a}_{b}"),
            ]
    row = panel.agg(*aggs).first()
    rows = []
    for a in range(m):
        for b in range(m):
            i, j = min(a, b), max(a, b)
            n = int(row[f"n_{i}_{j}"] or 0)
            sxy, sxx, syy = row[f"sxy_{i}_{j}"], row[f"sxx_{i}_{j}"], row[f"syy_{i}_{j}"]
            r = None
            if n >= 2 and sxx is not None and syy is not None and sxx > 0 and syy > 0:
                r = 1.0 if a == b else max(-1.0, min(1.0, sxy / (sxx * syy) ** 0.5))
            rows.append((variables[a], variables[b], n, r, correlation_p_value(r, n)))
    return panel.sparkSession.createDataFrame(rows, "term_a string, term_b string, n bigint, r double, p_value double")


def strict_sum(col: str):
    """Sum that is null as soon as one value is null (no skipping)."""
    return F.when(F.count(col) == F.count(F.lit(1)), F.sum(col))


def yearly_totals(panel: DataFrame) -> DataFrame:
    """Per year: total emissions and solar generation over all counties, and row count."""
    return panel.groupBy("year").agg(
        strict_sum("emissions").alias("emissions"),
        strict_sum("capacity").alias("capacity"),
        F.count(F.lit(1)).alias("rows"),
    )


def treated_untreated_means(panel: DataFrame) -> DataFrame:
    """Per year and tariff value: rows, mean emissions and mean solar generation."""
    return panel.groupBy("year", "tariff").agg(
        F.count(F.lit(1)).alias("counties"),
        F.avg("emissions").alias("emissions_mean"),
        F.avg("capacity").alias("capacity_mean"),
    )


def tariff_event_time_means(panel: DataFrame) -> DataFrame:
    """Means by years since a county's first tariff year; never-treated counties left out."""
    first = panel.where(F.col("tariff") == 1).groupBy("state", "county").agg(F.min("year").alias("first_year"))
    timed = panel.join(first, ["state", "county"]).withColumn(
        "event_time", (F.col("year") - F.col("first_year")).cast("int")
    )
    return timed.groupBy("event_time").agg(
        F.count_distinct("state", "county").alias("counties"),
        F.avg("emissions").alias("emissions_mean"),
        F.avg("capacity").alias("capacity_mean"),
    )


def county_growth_rates(panel: DataFrame) -> DataFrame:
    """Year-over-year change and growth of emissions and solar generation per county."""
    w = Window.partitionBy("state", "county").orderBy("year")
    prev_year = F.lag("year").over(w)
    consecutive = prev_year == F.col("year") - 1
    prev_e = F.when(consecutive, F.lag("emissions").over(w))
    prev_c = F.when(consecutive, F.lag("capacity").over(w))
    return panel.select(
        "state",
        "county",
        "year",
        (F.col("emissions") - prev_e).alias("emissions_change"),
        (F.col("capacity") - prev_c).alias("capacity_change"),
        F.try_divide(F.col("emissions") - prev_e, prev_e).alias("emissions_growth"),
    )


def panel_balance_check(panel: DataFrame, years: int = PANEL_YEARS) -> DataFrame:
    """Per county: rows, years with a complete row, repeated years, and whether balanced."""
    complete = F.lit(True)
    for col in COMPLETE_COLUMNS:
        complete = complete & F.col(col).isNotNull()
    per_year = panel.groupBy("state", "county", "year").agg(
        F.count(F.lit(1)).alias("n"), F.max(complete.cast("int")).alias("complete")
    )
    return per_year.groupBy("state", "county").agg(
        F.sum("n").alias("rows"),
        F.count_if(F.col("complete") == 1).alias("complete_years"),
        F.count_if(F.col("n") > 1).alias("repeated_years"),
    ).withColumn("balanced", (F.col("complete_years") == years) & (F.col("repeated_years") == 0))


def panel_quantiles_approx(
    panel: DataFrame, columns: Sequence[str] = MEASURES, probabilities: Sequence[float] = QUANTILE_PROBABILITIES
) -> DataFrame:
    """Approximate percentiles (rank error below 1/10000 of the values) of each measure."""
    probs = list(probabilities)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(col).alias("column_name"), F.col(col).cast("double").alias("v")) for col in columns])
    )
    long = panel.select(stacked.alias("s")).select("s.*")
    per_col = long.groupBy("column_name").agg(F.percentile_approx("v", probs, 10000).alias("values"))
    return per_col.select(
        "column_name",
        F.posexplode(F.coalesce(F.col("values"), F.array_repeat(F.lit(None).cast("double"), len(probs)))).alias("i", "value"),
    ).select("column_name", F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"), "value")


# ------------------------------------------------------------ plant reports


def state_year_emissions(rollup: DataFrame) -> DataFrame:
    """Per state and year: summed county emissions and counties with plants listed."""
    return rollup.groupBy("state", "year").agg(
        F.coalesce(F.sum("emissions"), F.lit(0.0)).alias("emissions"),
        F.count("emissions").alias("counties_with_plants"),
    )


def emissions_per_capita(rollup: DataFrame, population: DataFrame) -> DataFrame:
    """County emissions per resident per year, without zero filling."""
    pop = population.select("state", name_key("county").alias("ckey"), "year", "pop")
    return (
        rollup.withColumn("ckey", name_key("county"))
        .join(pop, ["state", "ckey", "year"], "left")
        .select("state", "county", "year", "emissions", "pop", F.try_divide("emissions", "pop").alias("per_capita"))
    )


def top_emitting_plants(plant_years: DataFrame, plant_registry: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` plants with the largest emissions per state and year.

    ``row_number() <= k`` over the state-year window lets Spark cut each group to
    ``k`` rows before the shuffle, so a state holding most plants stays cheap.
    """
    states = plant_registry.groupBy("plant_code", "report_year").agg(F.min("state").alias("state"))
    ranked = plant_years.join(states, ["plant_code", "report_year"])
    w = Window.partitionBy("state", "report_year").orderBy(F.desc("emissions"), F.asc("plant_code"))
    return (
        ranked.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("state", "report_year", F.col("rank").cast("int"), "plant_code", "emissions")
    )


def distinct_facilities_approx(emission_reports: DataFrame) -> DataFrame:
    """Per state and year: approximate distinct facility names (HyperLogLog++) and exact filings."""
    return emission_reports.groupBy("state", "report_year").agg(
        F.approx_count_distinct("plant_name", rsd=0.01).alias("facilities"),
        F.count(F.lit(1)).alias("filings"),
    )


def filing_amount_quantiles_approx(emission_reports: DataFrame) -> DataFrame:
    """Per state and year with amounts: count and approximate median, 90th and 99th percentiles."""
    amounts = emission_reports.select(
        "state", "report_year", parse_decimal("co2_emissions_metric_tons").alias("amount")
    ).where(F.col("amount").isNotNull())
    q = amounts.groupBy("state", "report_year").agg(
        F.count(F.lit(1)).alias("amounts"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], 10000).alias("q"),
    )
    return q.select("state", "report_year", "amounts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def county_trend_residuals(panel: DataFrame) -> DataFrame:
    """Each panel row with its county's straight line of emissions on year, and what is left of it."""
    y, x = F.col("emissions").cast("double"), F.col("year").cast("double")
    known = F.when(y.isNotNull(), x)
    one_year = F.min(known) == F.max(known)
    lines = panel.groupBy("state", "county").agg(
        F.when(one_year, 0.0).otherwise(F.regr_slope(y, x)).alias("slope"), F.avg(y).alias("_mean"), F.avg(known).alias("_middle")
    )
    on = F.col("p.state").eqNullSafe(F.col("l.state")) & F.col("p.county").eqNullSafe(F.col("l.county"))
    trend = F.col("_mean") + F.col("slope") * (x - F.col("_middle"))
    return panel.alias("p").join(lines.alias("l"), on).select(
        "p.state", "p.county", "year", y.alias("emissions"), "slope", trend.alias("trend"), (y - trend).alias("residual")
    )


# ------------------------------------------------------- (spark, folder) jobs


def run_county_trend_residuals(spark: SparkSession, folder: str) -> DataFrame:
    return county_trend_residuals(panel_from_folder(spark, folder))


def run_panel_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return panel_column_profile(panel_from_folder(spark, folder))


def run_panel_summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    return panel_summary_stats(panel_from_folder(spark, folder))


def run_panel_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return panel_correlation_matrix(panel_from_folder(spark, folder))


def run_yearly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return yearly_totals(panel_from_folder(spark, folder))


def run_treated_untreated_means(spark: SparkSession, folder: str) -> DataFrame:
    return treated_untreated_means(panel_from_folder(spark, folder))


def run_tariff_event_time_means(spark: SparkSession, folder: str) -> DataFrame:
    return tariff_event_time_means(panel_from_folder(spark, folder))


def run_county_growth_rates(spark: SparkSession, folder: str) -> DataFrame:
    return county_growth_rates(panel_from_folder(spark, folder))


def run_panel_balance_check(spark: SparkSession, folder: str) -> DataFrame:
    return panel_balance_check(panel_from_folder(spark, folder))


def run_panel_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return panel_quantiles_approx(panel_from_folder(spark, folder))


def run_state_year_emissions(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return state_year_emissions(
        c.plant_emissions_rollup(t.county_list, t.plant_registry, t.plant_crosswalk, t.emission_reports)
    )


def run_emissions_per_capita(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    rollup = c.plant_emissions_rollup(t.county_list, t.plant_registry, t.plant_crosswalk, t.emission_reports)
    return emissions_per_capita(rollup, c.population_by_year(t.population_estimates, t.county_list))


def run_top_emitting_plants(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return top_emitting_plants(c.plant_year_emissions(t.plant_registry, t.plant_crosswalk, t.emission_reports), t.plant_registry)


def run_distinct_facilities_approx(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_facilities_approx(SourceTables(spark, folder).emission_reports)


def run_filing_amount_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return filing_amount_quantiles_approx(SourceTables(spark, folder).emission_reports)


def plant_two_way_demean(plant_years: DataFrame) -> DataFrame:
    """Plant-year emissions purged of plant and year effects: plants demeaned, years as dummies, in one pass."""
    rows = plant_years.select("plant_code", "report_year", F.col("emissions").alias("demeaned"))
    return purge_fixed_effects(rows, ["demeaned"], ["plant_code"], "report_year")


def run_plant_two_way_demean(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    return plant_two_way_demean(c.plant_year_emissions(t.plant_registry, t.plant_crosswalk, t.emission_reports))
