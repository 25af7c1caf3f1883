"""Panel building blocks: the entity-by-period grid, window flags and source attachment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def period_grid(entities: DataFrame, time: str, first: int, last: int) -> DataFrame:
    """Every entity row once per period ``first..last`` (inclusive).

    Built with ``explode(sequence(...))`` on each entity row, so it stays a
    narrow, shuffle-free projection of the entity table.
    """
    return entities.withColumn(time, F.explode(F.sequence(F.lit(first), F.lit(last))))


def window_periods(
    windows: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    time: str,
    first: int,
    last: int,
) -> DataFrame:
    """Distinct ``(keys, time)`` covered by any window, clipped to ``first..last``.

    ``end`` null means the window is still open.  Each window expands to at most
    ``last - first + 1`` rows, so the expansion is bounded by the panel length.
    """
    lo = F.greatest(F.col(start), F.lit(first))
    hi = F.least(F.coalesce(F.col(end), F.lit(last)), F.lit(last))
    return (
        windows.where(F.col(start).isNotNull() & (lo <= hi))
        .select(*keys, F.explode(F.sequence(lo, hi)).alias(time))
        .distinct()
    )


def flag_periods(
    grid: DataFrame,
    covered: DataFrame,
    keys: Sequence[str],
    flag: str,
) -> DataFrame:
    """``grid`` with ``flag`` = 1 where ``covered`` has the row's keys, else 0."""
    marked = covered.select(*keys).withColumn("_covered", F.lit(1))
    return (
        grid.join(marked, list(keys), "left")
        .withColumn(flag, F.coalesce(F.col("_covered"), F.lit(0)).cast("int"))
        .drop("_covered")
    )


def all_present(columns: Sequence[str]) -> Column:
    """True when none of ``columns`` is null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond
