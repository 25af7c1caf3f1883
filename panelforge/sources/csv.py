"""CSV files with preambles, per-file headers and layouts that change between files.

Files are read as numbered lines (``read_numbered_lines``), so a preamble of
free text is skipped by line number and each file's own header line is known.
Only the header lines reach the driver (one per file); data lines are parsed on
the executors with ``from_csv``.  Files are grouped by header, so a column that
moves between years is still found by name.
"""

from __future__ import annotations

import csv as pycsv
import io
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions.names import clean_names
from panelforge.sources.lines import read_numbered_lines

# Parsing options: keep blanks inside quotes, empty fields are null.
CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "escape": '"',
}

#: A comma and the field after it: quoted, with doubled quotes inside, or plain.  A quote left open runs to the end.
CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"?(?=,|\z)|[^,]*+)'
QUOTED_FIELD = r'\A"([^"]*+(?:""[^"]*+)*+)"?\z'


def parse_header(line: str) -> list[str]:
    """Fields of one CSV header line."""
    return next(pycsv.reader(io.StringIO(line)))


def _schema(names: Sequence[str]) -> str:
    return ", ".join(f"`{n}` string" for n in names)


def read_csv_after_preamble(
    spark: SparkSession,
    path: str | list[str],
    skip: int = 0,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """CSV files whose header is line ``skip + 1``; fields as text, names cleaned.

    Returns ``source_file, line_number`` and the cleaned header names (or only
    ``columns`` of them, null where a file lacks one), for every data line.
    """
    lines = read_numbered_lines(spark, path)
    header_line = skip + 1
    headers = lines.where(F.col("line_number") == header_line).select("file_path", "line").collect()
    layouts: dict[str, list[str]] = {}
    for row in headers:
        layouts.setdefault(row["line"], []).append(row["file_path"])
    data = lines.where(F.col("line_number") > header_line)
    frames = []
    for header, files in layouts.items():
        names = clean_names(parse_header(header))
        parsed = data.where(F.col("file_path").isin(files)).select(
            "source_file", "line_number", F.from_csv("line", _schema(names), CSV_OPTIONS).alias("r")
        )
        wanted = list(columns) if columns is not None else names
        frames.append(
            parsed.select(
                "source_file",
                "line_number",
                *[(F.nullif(F.col(f"r.`{n}`"), F.lit("")) if n in names else F.lit(None).cast("string")).alias(n) for n in wanted],
            )
        )
    if not frames:
        cols = list(columns or [])
        return spark.createDataFrame([], "source_file string, line_number bigint" + "".join(f", `{c}` string" for c in cols))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def read_wide_rows(spark: SparkSession, path: str | list[str], keep: F.Column | None = None) -> DataFrame:
    """CSV tables with a header line as long cells: ``source_file, row, column_name, value``.

    ``row`` numbers the data rows from 1 (line 2 is row 1).  ``keep``, if given,
    is a condition on ``source_file`` and ``row`` choosing the data rows to keep,
    so only those lines are parsed.  Header fields are zipped with the parsed fields of
    each kept line, so any number of columns and any layout per file works.  No line reaches the driver.
    """
    lines = read_numbered_lines(spark, path)
    headers = lines.where(F.col("line_number") == 1).select("file_path", csv_fields("line").alias("_names"))
    data = lines.where(F.col("line_number") > 1).withColumn("row", F.col("line_number") - 1)
    if keep is not None:
        data = data.where(keep)
    parsed = data.select("file_path", "source_file", "row", csv_fields("line").alias("_values"))
    return (
        parsed.join(headers, "file_path")
        .select("source_file", "row", F.explode(F.arrays_zip("_names", "_values")).alias("c"))
        .where(F.col("c._names").isNotNull())
        .select("source_file", "row", F.col("c._names").alias("column_name"), F.col("c._values").alias("value"))
    )


def csv_fields(line: str) -> F.Column:
    """The fields of a CSV line as an array of any length; empty fields are null.

    Splits as ``from_csv`` does, but needs no schema, whose cost in planning would grow with the number of columns.
    """
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col(line)), F.lit(CSV_FIELD), F.lit(1))

    def content(field: F.Column) -> F.Column:
        inner = F.replace(F.regexp_extract(field, QUOTED_FIELD, 1), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(field.rlike(QUOTED_FIELD), inner).otherwise(field), F.lit(""))

    return F.transform(fields, content)
