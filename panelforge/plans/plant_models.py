"""Models on plant-years: does a tariff lower the emissions of the plants themselves?

A county's emissions also change when plants open or close.  Here every plant has an effect of its own, so only changes
within plants count.  ``plant_level_tariff_effect`` adds year effects, as the county models have;
``plant_tariff_within_sizes`` an effect for each size of plant and year, so that a general decline of large plants, say, doesn't
pass for an effect of tariffs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.operators.two_factors import fit_two_factors
from panelforge.plans.analysis import EQ1
from panelforge.plans.cleaning import plant_counties, plant_year_emissions
from panelforge.plans.panel import panel_from_folder
from panelforge.sources.tables import SourceTables

COUNTY = ("state", "county")


def plant_panel(plant_years: DataFrame, counties: DataFrame, panel: DataFrame, measures: Sequence[str] = EQ1.regressors) -> DataFrame:
    """Emissions by plant and year with the ``measures`` of the plant's county in that year.

    ``plant_years`` is the result of ``plant_year_emissions``, ``counties`` that of ``plant_counties``.  A county-year that the panel
    repeats gives as many rows.
    """
    emissions = plant_years.select("plant_code", F.col("report_year").alias("year"), "emissions")
    return emissions.join(counties, ["plant_code", "year"]).join(panel.select(*COUNTY, "year", *measures), [*COUNTY, "year"])


def plant_tariff_effect(plants: DataFrame, second: Sequence[str] = ("year",), measures: Sequence[str] = EQ1.regressors) -> DataFrame:
    """Emissions on ``measures`` with plant effects and those of ``second``, one row per term; errors clustered by county."""
    fit = fit_two_factors(plants, "emissions", measures, ["plant_code"], second, COUNTY)
    rows = [(s.term, fit.n, fit.firsts, s.estimate, s.std_error, s.p_value) for s in fit.slopes]
    return plants.sparkSession.createDataFrame(rows, "term string, n bigint, plants bigint, estimate double, std_error double, p_value double")


def with_size(plants: DataFrame) -> DataFrame:
    """``plants`` with ``size``: how often their emissions in the first year they have any figure for can be halved before 1 is left."""
    first = F.min(F.when(F.col("emissions").isNotNull(), F.struct("year", "emissions"))).over(Window.partitionBy("plant_code"))["emissions"]
    size = F.when(F.col("_first") >= 1, F.floor(F.log2("_first"))).otherwise(-1).cast("int")
    return plants.withColumn("_first", first).where("plant_code is not null and _first is not null").withColumn("size", size).drop("_first")


def _plants(spark: SparkSession, folder: str) -> DataFrame:
    t = SourceTables(spark, folder)
    emissions = plant_year_emissions(t.plant_registry, t.plant_crosswalk, t.emission_reports)
    return plant_panel(emissions, plant_counties(t.county_list, t.plant_registry), panel_from_folder(spark, folder))


def run_plant_level_tariff_effect(spark: SparkSession, folder: str) -> DataFrame:
    return plant_tariff_effect(_plants(spark, folder))


def run_plant_tariff_within_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return plant_tariff_effect(with_size(_plants(spark, folder)), second=("size", "year"))
