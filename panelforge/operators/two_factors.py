"""Least squares with two factors that may both have very many levels, such as plants and state-years.

A dummy for each level of one factor, as ``FixedEffectsFit`` has for years, needs that factor to be small.  Here both
factors are taken out of every column first (``absorb_two_factors``).  The effects solve a linear system on
the graph that joins the levels of one factor with those of the other that they occur with.  Conjugate gradients
solve it for all columns at once: each round sends the search direction along the graph's edges and back, two joins
and two sums whose size depends on the pairs of levels, not on the rows.

Where the second factor has some hundred levels at most, these effects come from one small system instead
(``absorb_few_levels``), which takes two passes over the rows.

Dummies of both factors have as many redundant columns as that graph has connected parts, which gives the rank of
the design (``count_parts``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.operators import distributions as dist
from panelforge.operators.linalg import ordered_solve
from panelforge.operators.moments import cross_moments
from panelforge.operators.panel import all_present
from panelforge.operators.regression import purge_fixed_effects
from panelforge.session import ensure_checkpoint_dir, stored

#: Up to so many levels of the second factor, their effects are solved for at once, if no level of the first has more than MOST_TOGETHER rows.
SOLVED_LEVELS = 500
MOST_TOGETHER = 100
#: Otherwise, up to so many levels, the second factor is expanded to dummies, which needs one pass.
FEW_LEVELS = 40
#: A column is absorbed once what the effects still explain of it is below this share of its size.
TOLERANCE = 1e-11
MOST_ROUNDS = 1000


def count_parts(edges: DataFrame, first: str, second: str) -> int:
    """Connected parts of the graph whose edges join a value of ``first`` with one of ``second``.

    In each round every node is merged into the neighbour that comes first in an order drawn anew, so that the
    number of nodes falls by a constant share whatever the graph looks like.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.select(F.xxhash64(F.lit(1), first).alias("a"), F.xxhash64(F.lit(2), second).alias("b")).distinct().checkpoint()
    turn = 0
    while links.where("a <> b").limit(1).count():
        turn += 1
        drawn = links.select(F.xxhash64(F.lit(turn), "a").alias("a"), F.xxhash64(F.lit(turn), "b").alias("b"))
        both = drawn.unionByName(drawn.select(F.col("b").alias("a"), F.col("a").alias("b")))
        into = both.groupBy("a").agg(F.least("a", F.min("b")).alias("into"))
        merged = drawn.join(into.withColumnRenamed("into", "new_a"), "a").join(into.select(F.col("a").alias("b"), F.col("into").alias("new_b")), "b")
        links = merged.select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct().checkpoint()
    return links.select("a").distinct().count()


def absorb_two_factors(df: DataFrame, columns: Sequence[str], first: Sequence[str], second: Sequence[str], most_rounds: int = MOST_ROUNDS) -> DataFrame:
    """``df`` with each of ``columns`` replaced by its residual on dummies of both factors.

    Keys and ``columns`` must hold no nulls.  Raises ArithmeticError if the effects have not converged after ``most_rounds``.
    """
    ensure_checkpoint_dir(df.sparkSession)
    m = range(len(columns))
    means = df.agg(*[F.avg(F.col(c).cast("double")) for c in columns]).first()
    keyed = df.withColumns({"_i": F.struct(*first), "_j": F.struct(*second)} | {f"_v{c}": F.col(columns[c]).cast("double") - F.lit(means[c] or 0.0) for c in m})
    cells = keyed.groupBy("_i", "_j").agg(F.count("*").alias("_w"), *[F.sum(f"_v{c}").alias(f"_s{c}") for c in m], *[F.sum(F.col(f"_v{c}") ** 2).alias(f"_t{c}") for c in m])
    cells = cells.checkpoint()
    sizes = [math.sqrt(v or 0.0) for v in cells.agg(*[F.sum(f"_t{c}") for c in m]).first()]

    def to_first(levels: DataFrame, names: Sequence[str]) -> DataFrame:
        """Means over each level of the first factor of values given by level of the second."""
        return cells.join(levels, "_j").groupBy("_i").agg(*[(F.sum(F.col("_w") * F.col(x)) / F.sum("_w")).alias(x) for x in names])

    def to_second(levels: DataFrame, names: Sequence[str]) -> DataFrame:
        return cells.join(levels, "_i").groupBy("_j").agg(*[F.sum(F.col("_w") * F.col(x)).alias(f"_back{x}") for x in names])

    p, q, r, x = ([f"_{kind}{c}" for c in m] for kind in "pqrx")
    own = cells.groupBy("_i").agg(*[(F.sum(f"_s{c}") / F.sum("_w")).alias(f"_o{c}") for c in m])
    state = cells.groupBy("_j").agg(F.sum("_w").alias("_n"), *[F.sum(f"_s{c}").alias(f"_s{c}") for c in m]).join(to_second(own, [f"_o{c}" for c in m]), "_j")
    state = state.select("_j", "_n", *[(F.col(f"_s{c}") - F.col(f"_back_o{c}")).alias(r[c]) for c in m], *[F.lit(0.0).alias(x[c]) for c in m])
    state = state.select("*", *[(F.col(r[c]) / F.col("_n")).alias(p[c]) for c in m])
    for _ in range(most_rounds):
        back = to_second(to_first(state.select("_j", *p), p), p)
        state = state.join(back, "_j").select("_j", "_n", *r, *x, *p, *[(F.col("_n") * F.col(p[c]) - F.col(f"_back{p[c]}")).alias(q[c]) for c in m]).checkpoint()
        sums = state.agg(*[F.sum(F.col(a) * F.col(b) / F.col("_n") ** scaled) for c in m for a, b, scaled in ((r[c], r[c], 1), (p[c], q[c], 0), (r[c], q[c], 1), (q[c], q[c], 1))]).first()
        step, turn, left = [0.0] * len(columns), [0.0] * len(columns), False
        for c in m:
            rr, pq, rq, qq = (v or 0.0 for v in sums[4 * c : 4 * c + 4])
            if math.sqrt(rr) > TOLERANCE * sizes[c] and pq > 0:
                left, step[c] = True, rr / pq
                turn[c] = max(rr - 2 * step[c] * rq + step[c] ** 2 * qq, 0.0) / rr
        if not left:
            break
        state = state.select(
            "_j", "_n", *[(F.col(r[c]) - step[c] * F.col(q[c])).alias(r[c]) for c in m], *[(F.col(x[c]) + step[c] * F.col(p[c])).alias(x[c]) for c in m], *p
        )
        state = state.select("_j", "_n", *r, *x, *[(F.col(r[c]) / F.col("_n") + turn[c] * F.col(p[c])).alias(p[c]) for c in m])
    else:
        raise ArithmeticError(f"Effects of {', '.join(first)} and {', '.join(second)} have not converged after {most_rounds} rounds")
    of_first = own.join(to_first(state.select("_j", *x), x), "_i").select("_i", *[(F.col(f"_o{c}") - F.col(x[c])).alias(f"_a{c}") for c in m])
    residual = {columns[c]: F.col(f"_v{c}") - F.col(f"_a{c}") - F.col(x[c]) for c in m}
    return keyed.join(of_first, "_i").join(state.select("_j", *x), "_j").select(*[residual.get(c, F.col(c)).alias(c) for c in df.columns])


def absorb_few_levels(df: DataFrame, columns: Sequence[str], first: Sequence[str], second: Sequence[str]) -> tuple[DataFrame, int]:
    """As ``absorb_two_factors``, for a second factor with few levels; also returns what ``count_parts`` does.

    The effects of the second factor solve a system with a row for each of its levels, whose entries say how often two
    levels occur with the same level of the first.  Each of those may have few rows only, as every row is paired with all of them.
    """
    spark, m = df.sparkSession, range(len(columns))
    means = df.agg(*[F.avg(F.col(c).cast("double")) for c in columns]).first()
    levels = df.select(*second).distinct().collect()
    keys, size = df.select(*second).schema, len(levels)
    together = Window.partitionBy(*first)

    def with_levels(values: np.ndarray, names: Sequence[str], kind: T.DataType) -> DataFrame:
        """``df`` with centred columns ``_v``, and the ``values`` of each row's second level."""
        schema = T.StructType([*keys.fields, *[T.StructField(name, kind) for name in names]])
        table = spark.createDataFrame([(*level, *row) for level, row in zip(levels, values.tolist(), strict=True)], schema)
        centred = df.withColumns({f"_v{c}": F.col(columns[c]).cast("double") - F.lit(means[c] or 0.0) for c in m})
        return centred.join(F.broadcast(table), list(second))

    rows = with_levels(np.arange(size)[:, None], ["_j"], T.IntegerType())
    left = rows.select("_j", F.sort_array(F.collect_list("_j").over(together)).alias("_all"), *[(F.col(f"_v{c}") - F.avg(f"_v{c}").over(together)).alias(f"_d{c}") for c in m])
    alike = left.groupBy("_j", "_all").agg(F.count("*").alias("_n"), *[F.sum(f"_d{c}").alias(f"_d{c}") for c in m])
    pairs = alike.select("*", F.size("_all").alias("_size"), F.explode("_all").alias("_k")).groupBy("_j", "_k")
    shared, right = np.zeros((size, size)), np.zeros((size, len(columns)))
    for j, k, n, *sums in pairs.agg(*[F.sum(F.col(x) / F.col("_size")) for x in ("_n", *[f"_d{c}" for c in m])]).collect():
        shared[j, k] = n
        right[j] += sums
    part, before = np.arange(size), None
    while before is None or (part != before).any():
        before, part = part, np.where(shared > 0, part, size).min(axis=1, initial=size)
    counts = shared.sum(axis=1)
    scale = 1 / np.sqrt(counts)[:, None]
    effects = scale * np.linalg.lstsq(scale * (np.diag(counts) - shared) * scale.T, scale * right, rcond=1e-12)[0]
    rest = with_levels(effects, [f"_x{c}" for c in m], T.DoubleType()).withColumns({f"_v{c}": F.col(f"_v{c}") - F.col(f"_x{c}") for c in m})
    residual = {columns[c]: F.col(f"_v{c}") - F.avg(f"_v{c}").over(together) for c in m}
    return rest.select(*[residual.get(c, F.col(c)).alias(c) for c in df.columns]), len(set(part.tolist()))


@dataclass(frozen=True)
class Slope:
    """One term of a fit; all but its name is None where the effects or earlier terms explain it."""

    term: str
    estimate: float | None
    std_error: float | None
    p_value: float | None


@dataclass(frozen=True)
class TwoFactorFit:
    n: int
    k: int
    clusters: int
    firsts: int
    slopes: list[Slope]


def fit_two_factors(df: DataFrame, response: str, regressors: Sequence[str], first: Sequence[str], second: Sequence[str], cluster: Sequence[str]) -> TwoFactorFit:
    """``response`` on ``regressors`` and both factors, with errors clustered by ``cluster``, on the complete rows.

    Repeated rows count as often as they occur.  The rank ``k`` counts the effects of both factors, ``firsts`` the levels of the first.
    """
    ensure_checkpoint_dir(df.sparkSession)
    names = [response, *regressors]
    keys = dict.fromkeys([*first, *second, *cluster])
    rows = df.where(all_present([*names, *keys])).select(*[F.col(c).alias(f"key_{c}") for c in keys], *[F.col(c).cast("double").alias(f"_c{i}") for i, c in enumerate(names)])
    rows = stored(rows, "two-factor-rows")
    first, second, cluster = ([f"key_{c}" for c in part] for part in (first, second, cluster))
    columns = [f"_c{i}" for i in range(len(names))]
    raw = rows.agg(F.count("*"), F.count_distinct(F.struct(*second)), F.count_distinct(F.struct(*cluster)), *[F.var_pop(c) * F.count(c) for c in columns]).first()
    n, levels_2, clusters = raw[:3]
    nothing = [Slope(x, None, None, None) for x in regressors]
    if not n:
        return TwoFactorFit(0, 0, 0, 0, nothing)
    levels_1, most = rows.groupBy(*first).count().agg(F.count("*"), F.max("count")).first()
    if levels_2 <= SOLVED_LEVELS and most <= MOST_TOGETHER:
        within, parts = absorb_few_levels(rows, columns, first, second)
    else:
        few = levels_2 <= FEW_LEVELS and len(second) == 1
        within = purge_fixed_effects(rows, columns, first, second[0]) if few else absorb_two_factors(rows, columns, first, second)
        parts = count_parts(rows.select(F.struct(*first).alias("i"), F.struct(*second).alias("j")).distinct(), "i", "j")
    within = within.select(*cluster, *columns).persist(StorageLevel.MEMORY_AND_DISK)
    effects = levels_1 + levels_2 - parts
    g = cross_moments(within, columns)[()][0]
    explained = np.diag(g) <= 1e-14 * np.array(raw[3:], float)
    explained[0] = False
    g[explained], g[:, explained] = 0.0, 0.0
    solved = ordered_solve(g[1:, 1:], g[1:, 0])
    k, errors = effects + len(solved.kept), {}
    if solved.kept and clusters > 1 and n > k:
        residual = F.col(columns[0]) - _weighted(solved.coefficients, [columns[j + 1] for j in solved.kept])
        scores = within.groupBy(*cluster).agg(*[F.sum(residual * F.col(columns[j + 1])).alias(f"_g{j}") for j in solved.kept])
        meat = cross_moments(scores, [f"_g{j}" for j in solved.kept])[()][0]
        variance = np.diag(solved.inverse @ meat @ solved.inverse) * clusters / (clusters - 1) * (n - 1) / (n - k)
        errors = dict(zip(solved.kept, np.sqrt(np.maximum(variance, 0.0)).tolist(), strict=True))
    within.unpersist()
    slopes = nothing
    for j, estimate in zip(solved.kept, solved.coefficients.tolist(), strict=True):
        error = errors.get(j)
        slopes[j] = Slope(regressors[j], estimate, error, dist.t_two_sided(estimate / error, n - k) if error else None)
    return TwoFactorFit(n, k, clusters, levels_1, slopes)


def _weighted(weights: np.ndarray, columns: Sequence[str]) -> Column:
    total = F.lit(0.0)
    for weight, column in zip(weights, columns, strict=True):
        total = total + float(weight) * F.col(column)
    return total
