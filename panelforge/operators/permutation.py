"""Randomisation inference: is an effect larger than chance gives?

The histories of a 0/1 flag are dealt out among the entities at random, many times, and the model is refitted for each
deal.  No deal touches the rows.  Refitting only needs the flag's products with the other terms and the
response, and those are sums over entity-years that were summed up once (``FixedEffectsFit.demeaned``).  Each deal
adds up the entity-years that it flags, and a small system is solved on the driver.

In each deal, entities are ordered by a hash of their key, the deal's number and a seed; the first ones receive the histories
that have any flag.  Results therefore don't depend on how the data are partitioned.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.operators.linalg import ordered_solve
from panelforge.operators.regression import FixedEffectsFit
from panelforge.session import ensure_checkpoint_dir

#: Times that deals are drawn again because the flag was collinear in too many of them.
MOST_TURNS = 50


def flag_histories(panel: DataFrame, entity: list[str], time: str, flag: str) -> DataFrame:
    """(*entity, years): the periods in which the flag of each entity is 1."""
    return panel.groupBy(*entity).agg(F.array_sort(F.collect_set(F.when(F.col(flag) == 1, F.col(time)))).alias("years"))


def dealt_histories(histories: DataFrame, entity: list[str], first: int, deals: int, seed: int) -> DataFrame:
    """(deal, *entity, years): who gets which history in deals ``first`` to ``first + deals - 1``, without empty histories.

    Entities with equal histories are told apart by nothing, so it is enough to know how often each history occurs.
    """
    kinds = histories.where("size(years) > 0").groupBy("years").count().orderBy("years").collect()
    ends = np.cumsum([k["count"] for k in kinds]).tolist()
    if not kinds:
        return histories.select(F.lit(0).alias("deal"), *entity, "years").limit(0)
    order = Window.partitionBy("deal").orderBy(F.xxhash64(F.lit(seed), "deal", *entity), *entity)
    deal = F.explode(F.sequence(F.lit(first), F.lit(first + deals - 1))).alias("deal")
    dealt = histories.select(*entity, deal).withColumn("place", F.row_number().over(order)).where(F.col("place") <= ends[-1])
    years = F.lit(None).cast("array<int>")
    for kind, end in reversed(list(zip(kinds, ends, strict=True))):
        years = F.when(F.col("place") <= end, F.array(*[F.lit(y) for y in kind["years"]])).otherwise(years)
    return dealt.select("deal", *entity, years.alias("years"))


def permutation_test(fit: FixedEffectsFit, panel: DataFrame, flag: str, deals: int = 999, seed: int = 1) -> tuple[float | None, int, float | None]:
    """(estimate, deals, p-value) of ``flag`` in a fitted model, against deals of its histories among all entities of ``panel``.

    The p-value is the share of deals whose coefficient is as large in absolute value, the actual one included.  Deals in which the
    fixed effects explain the flag are dealt again.  Estimate and p-value are None if they explain the actual flag.
    """
    at, q, entity = fit.terms.index(flag), fit.q, fit.entity
    if at not in fit.solution.kept:
        return None, deals, None
    estimate, moments = float(fit.solution.full[at]), fit._moments[: q + 1, : q + 1]
    ensure_checkpoint_dir(panel.sparkSession)
    columns = [*fit.zt, "_yt"]
    cells = fit.demeaned.groupBy(*entity, fit.time, "_n").agg(F.count("*").alias("_rows"), *[F.sum(c).alias(c) for c in columns])
    cells = cells.checkpoint()
    histories = flag_histories(panel, entity, fit.time, flag).checkpoint()
    found: list[float] = []
    for turn in range(MOST_TURNS):
        dealt = dealt_histories(histories, entity, turn * deals, deals, seed)
        flagged = dealt.join(cells, entity).where(F.array_contains("years", F.col(fit.time))).groupBy("deal", *entity, "_n")
        flagged = flagged.agg(F.sum("_rows").alias("_rows"), *[F.sum(c).alias(c) for c in columns])
        own = F.sum(F.col("_rows") - F.col("_rows") * F.col("_rows") / F.col("_n"))
        for row in flagged.groupBy("deal").agg(own.alias("own"), *[F.sum(c).alias(c) for c in columns]).orderBy("deal").toLocalIterator():
            g, products = moments.copy(), np.array([row[c] for c in columns])
            products[at] = row["own"] if row["own"] > 1e-9 else 0.0
            g[at, :], g[:, at] = products, products
            solved = ordered_solve(g[:q, :q], g[:q, q])
            if at in solved.kept:
                found.append(float(solved.coefficients[solved.kept.index(at)]))
        if len(found) >= deals:
            as_large = sum(abs(b) >= abs(estimate) * (1 - 1e-9) for b in found[:deals])
            return estimate, deals, (1 + as_large) / (1 + deals)
    raise ArithmeticError(f"Hardly any deal of {flag} can be told from the fixed effects")
