"""Ingest jobs: raw files as the sources deliver them, read into typed tables.

Each job takes the folder holding the files and returns a DataFrame; the
cleaning jobs then work on these tables exactly as on the Parquet copies.

* yearly emission CSVs: four free-text preamble lines, a header, quoted rows,
  one file per year named with the year (which may contain a blank);
* climate record text files, numbered line by line;
* degree-day records split on dots into thirteen text fields;
* solar-output workbooks with a title row above the header;
* registration workbooks whose total column is named differently in some years;
* survey tables with one column per county, sliced at a fixed row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators.reshape import split_fields
from panelforge.plans import cleaning as c
from panelforge.sources.csv import read_csv_after_preamble, read_wide_rows
from panelforge.sources.lines import read_numbered_lines, year_from_name
from panelforge.sources.workbook import read_workbook_cells, workbook_table

EMISSION_PREAMBLE_LINES = 4
EMISSION_COLUMNS = ["plant_name", "state", "co2_emissions_metric_tons"]
DEGREE_DAY_FIELDS = 13


def read_yearly_emission_csvs(spark: SparkSession, path: str) -> DataFrame:
    """Emission filings from one CSV per year; the year comes from the file name."""
    rows = read_csv_after_preamble(spark, path, skip=EMISSION_PREAMBLE_LINES, columns=EMISSION_COLUMNS)
    return rows.select(year_from_name("source_file").alias("report_year"), *EMISSION_COLUMNS)


def read_climate_text(spark: SparkSession, path: str) -> DataFrame:
    """Climate record files as ``source_file, line_number, line``."""
    return read_numbered_lines(spark, path).select("source_file", "line_number", "line")


def read_degree_day_fields(spark: SparkSession, path: str) -> DataFrame:
    """Degree-day records split at every dot into ``x1``..``x13`` (text, untrimmed)."""
    lines = read_numbered_lines(spark, path)
    names = [f"x{i}" for i in range(1, DEGREE_DAY_FIELDS + 1)]
    return lines.select("source_file", "line_number", *split_fields(F.col("line"), r"\.", names))


SOLAR_COLUMNS = {"county": "string", "state": "string", "year": "int", "capacity_mw": "double", "net_mwh": "double"}


def read_solar_workbooks(spark: SparkSession, path: str, header_row: int = 2) -> DataFrame:
    """Solar output from workbooks with a title row above the header row."""
    table = workbook_table(read_workbook_cells(spark, path), header_row, SOLAR_COLUMNS)
    return table.select("file", *SOLAR_COLUMNS)


VOTER_COLUMNS = {"county": "string", "total_registered": "double", "democratic": "double", "republican": "double"}
VOTER_ALIASES = {"total_registered": ["registered"]}


def read_voter_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Registration per county from one workbook per year, reconciling the total column's name."""
    table = workbook_table(read_workbook_cells(spark, path), 1, VOTER_COLUMNS, VOTER_ALIASES)
    return table.select(year_from_name("file").alias("report_year"), *VOTER_COLUMNS)


def read_survey_white_shares(spark: SparkSession, path: str, county_list: DataFrame) -> DataFrame:
    """White share per county and year from yearly survey tables, by fixed row position."""
    year = year_from_name("source_file")
    cells = read_wide_rows(spark, path, keep=F.col("row") == c.survey_white_line(year))
    cells = cells.select(year.alias("year"), "column_name", F.col("value").alias("value_text"))
    return c.percent_cells_to_shares(cells, county_list)
