"""Reshaping: wide to long, long to wide, and cutting fixed-width or delimited text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def year_columns(df: DataFrame, prefix: str = "y", first: int | None = None, last: int | None = None) -> list[str]:
    """Columns named ``<prefix>YYYY`` in order, optionally limited to a year range."""
    out = []
    for name in df.columns:
        tail = name[len(prefix):]
        if name.startswith(prefix) and len(tail) == 4 and tail.isdigit():
            year = int(tail)
            if (first is None or year >= first) and (last is None or year <= last):
                out.append(name)
    return out


def unpivot_years(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    value: str,
    year: str = "year",
) -> DataFrame:
    """Wide year columns (``y2010``...) to long rows ``(ids, year, value)``, keeping nulls."""
    long = df.unpivot(list(ids), list(columns), "_column", value)
    return long.select(
        *ids,
        F.regexp_extract("_column", r"([0-9]{4})$", 1).cast("int").alias(year),
        value,
    )


def pivot_cells(
    df: DataFrame,
    ids: Sequence[str],
    name: str,
    value: str,
    mapping: dict[str, str],
) -> DataFrame:
    """Long to wide without aggregating: one column per name in ``mapping``.

    ``mapping`` maps a value of ``name`` to its output column.  A cell fed by two
    different values is an error rather than a silent aggregate.
    """
    aggs = []
    for source_value, column in mapping.items():
        hit = F.col(name) == F.lit(source_value)
        v = F.when(hit, F.col(value))
        aggs.append(F.max(v).alias(column))
        aggs.append((F.max(v) != F.min(v)).alias(f"_clash_{column}"))
    wide = df.groupBy(*ids).agg(*aggs)
    error = F.raise_error(F.lit(f"pivot_cells: a cell of {name} has two values"))
    cells = [
        F.when(F.coalesce(F.col(f"_clash_{column}"), F.lit(False)), error).otherwise(F.col(column)).alias(column)
        for column in mapping.values()
    ]
    return wide.select(*ids, *cells)


def fixed_width_fields(text: Column | str, widths: Sequence[tuple[str, int]], start: int = 1) -> list[Column]:
    """Columns cut from ``text`` at consecutive character widths, from position ``start``."""
    col = F.col(text) if isinstance(text, str) else text
    out, pos = [], start
    for field, width in widths:
        out.append(F.substring(col, pos, width).alias(field))
        pos += width
    return out


def split_fields(text: Column | str, delimiter_pattern: str, names: Sequence[str]) -> list[Column]:
    """Columns from splitting ``text`` on a regular expression; missing pieces are null.

    Pieces beyond ``len(names)`` are dropped.
    """
    col = F.col(text) if isinstance(text, str) else text
    parts = F.split(col, delimiter_pattern)
    return [F.get(parts, i).alias(n) for i, n in enumerate(names)]
