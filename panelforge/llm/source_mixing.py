"""Mixing sources to target weights by weighted fair queueing.

The documents of a source queue up in shuffled order.  A document finishes at a virtual time: the
words queued up to it divided by the source's target.  Merging all queues by that time keeps every
source at its share at any point of the mix.  The targets add up to the budget, so the merged queue
has used up the budget at virtual time 1, where it is cut; a source whose target is above its size is
queued a second time behind itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.llm.running_totals import with_running_total
from panelforge.sources.tables import read_table

WEIGHTS = (3.0, 1.0, 2.0)
BUDGET = 1.5
MOST_REPEATS = 2


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, repeats: int = MOST_REPEATS) -> DataFrame:
    """Split ``budget`` times all words over the sources (columns source, source_size) by weight.

    Weights go round the sources by name, null last.  No target exceeds ``repeats`` times its source;
    what is over goes to the others by weight.  Sources fill up in order of limit by weight; what is left
    for those behind, by weight, rises until the first that does not fill up, so its peak is the level
    that all open sources share.
    """
    everyone = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    rows = sizes.withColumn("weight", F.element_at(F.lit(list(map(float, weights))), turn))
    rows = rows.withColumn("most", F.col("source_size") * float(repeats))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    waiting = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = F.sum("source_size").over(everyone) * float(min(budget, repeats))
    rows = rows.withColumn("left", (everything - full) / waiting).withColumn("level", F.max("left").over(everyone))
    return rows.select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))


def queue_sources(
    documents: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, repeats: int = MOST_REPEATS
) -> DataFrame:
    """Add size, source_size, target, copies and finish to each document.

    ``size`` is the number of words between blanks (0 for a null text), ``copies`` how often the mix
    takes the document (0 to ``repeats``), ``finish`` its virtual time.  A document is taken when the cut
    falls behind its middle, so a source misses its target by half a document at most.  The order is
    drawn from a hash of id and text: the same documents always give the same mix, however they are
    stored.  Null sources are one source.
    """
    rows = documents.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long"))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget, repeats)
    group = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = with_running_total(rows, group, F.xxhash64("doc_id", "text", F.lit("mix")), F.col("size"), "queued")
    targets = targets.select(F.col("source").alias("__source"), "source_size", "target")
    rows = rows.join(targets, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
    middle = F.col("queued") - F.col("size") / 2
    taken = [(middle + F.col("source_size") * i <= F.col("target")).cast("int") for i in range(repeats)]
    finish = F.when(F.col("target") > 0, F.col("queued") / F.col("target")).otherwise(0.0)
    return rows.withColumns({"copies": sum(taken[1:], taken[0]), "finish": finish}).drop("queued")


def repeat_by_mix(documents: DataFrame) -> DataFrame:
    """The documents as often as the mix takes them, with their own columns, in the order of the mix.

    A second copy queues behind all first copies of its source, so the two stand a whole source apart.
    """
    names = documents.columns
    mixed = queue_sources(documents.select("doc_id", "source", "text", F.struct(*names).alias("__row")))
    copies = mixed.where("copies > 0").withColumn("__copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    finish = F.col("finish") + F.try_divide(F.col("__copy") * F.col("source_size"), F.col("target"))
    return copies.orderBy(F.coalesce(finish, F.col("__copy").cast("double")), "doc_id").select(*[F.col("__row")[n].alias(n) for n in names])


def mix_report(documents: DataFrame) -> DataFrame:
    """Per document, in the order of the mix: its words, its source's words and target, the words taken."""
    mixed = queue_sources(documents.select("doc_id", "source", "text")).orderBy("finish", "doc_id")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def run_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    return mix_report(read_table(spark, folder, "documents"))
