"""Exact quantiles of columns of any size, without holding a column in one task.

Spark's exact ``percentile`` gathers all distinct values of a column in one task.  Here each order statistic is
searched for by rank: a sketch proposes a narrow range of values for it, exact counts tell in which part of the range it
lies, and the search goes on there.  Each turn leaves about one value in 2,500.  Once few are left, they are
counted by value and the one with the right rank is picked.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Values between its bounds up to which an order statistic is picked from all of them.
FEW_VALUES = 10_000
ACCURACY = 10_000


@dataclass
class _Search:
    """The value with ``rank`` (from 0) among the ``inside`` values of a column strictly between ``low`` and ``high``."""

    column: str
    rank: int
    inside: int
    low: float | None = None
    high: float | None = None
    value: float | None = None

    def within(self) -> Column:
        v = F.col(self.column)
        above = F.lit(True) if self.low is None else v > self.low
        return v.isNotNull() & above & (F.lit(True) if self.high is None else v < self.high)

    def proposal(self) -> Column:
        """Two values that most likely enclose the one searched for."""
        share, margin = self.rank / self.inside, 2 / ACCURACY
        return F.percentile_approx(F.when(self.within(), F.col(self.column)), [max(share - margin, 0.0), min(share + margin, 1.0)], ACCURACY)

    def counts(self, a: float, b: float) -> Column:
        v, within = F.col(self.column), self.within()
        parts = [v < a, v == a, (v > a) & (v < b), (v == b) & (v > a)]
        return F.array(*[F.count_if(within & part) for part in parts])

    def narrow(self, a: float, b: float, counts: Sequence[int]) -> None:
        """Go on in the part that holds the rank: below ``a``, at it, between the two, at ``b`` or above."""
        parts = [(self.low, a), a, (a, b), b, (b, self.high)]
        for part, count in zip(parts, [*counts, self.inside - sum(counts)], strict=True):
            if self.rank < count:
                if isinstance(part, tuple):
                    (self.low, self.high), self.inside = part, count
                else:
                    self.value, self.inside = part, 0
                return
            self.rank -= count


def exact_quantiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]) -> list[list[float | None]]:
    """Quantiles of each column, linearly interpolated between order statistics as ``percentile`` does.

    Nulls are left out, NaN comes after all other values, and a column without values has None.
    """
    names = [f"c{i}" for i in range(len(columns))]
    values = df.select(*[F.col(c).cast("double").alias(name) for c, name in zip(columns, names, strict=True)])
    sizes = values.agg(*[F.count(name) for name in names]).first()
    places = {name: [p * (n - 1) for p in probabilities] if n else [] for name, n in zip(names, sizes, strict=True)}
    wanted = {(name, rank): n for name, n in zip(names, sizes, strict=True) for at in places[name] for rank in (math.floor(at), math.ceil(at))}
    searches = {key: _Search(*key, inside=n) for key, n in wanted.items()}
    while wide := [s for s in searches.values() if s.inside > FEW_VALUES]:
        bounds = values.agg(*[s.proposal() for s in wide]).first()
        counts = values.agg(*[s.counts(*ends) for s, ends in zip(wide, bounds, strict=True)]).first()
        for search, ends, count in zip(wide, bounds, counts, strict=True):
            search.narrow(*ends, count)
    ranges: dict[tuple, list[_Search]] = {}
    for search in searches.values():
        if search.inside:
            ranges.setdefault((search.column, search.low, search.high), []).append(search)
    if ranges:
        groups = list(ranges.values())
        found = F.array(*[F.when(g[0].within(), F.struct(F.lit(i).alias("range"), F.col(g[0].column).alias("value"))) for i, g in enumerate(groups)])
        few = values.select(F.explode(F.array_compact(found)).alias("x")).groupBy("x.range", "x.value").count().orderBy("range", "value")
        passed = [0] * len(groups)
        for r in few.toLocalIterator():
            for search in groups[r["range"]]:
                if passed[r["range"]] <= search.rank < passed[r["range"]] + r["count"]:
                    search.value = r["value"]
            passed[r["range"]] += r["count"]

    def interpolated(name: str, at: float) -> float:
        low, high = searches[name, math.floor(at)].value, searches[name, math.ceil(at)].value
        return low if low == high else low + (high - low) * (at - math.floor(at))

    return [[interpolated(name, at) for at in places[name]] or [None] * len(probabilities) for name in names]
