"""Dealing records over weighted shards by rendezvous hashing.

Every shard draws a number for every record from a hash of the record's key and the shard, scaled by
the shard's weight; the record goes to the shard with the smallest.  A shard's draws do not depend on
the others, so a new shard takes records only into itself and a closed one gives up only its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.running_totals import with_running_total
from panelforge.sources.tables import read_table

SHARDS = 40
RECORD_BYTES = 16


def shard_draws(key: Column, weights: Sequence[float]) -> Column:
    """Each shard's draw for a key: exponential with the shard's weight as its rate."""

    def draw(shard: Column, index: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + 0.5) / float(1 << 53)
        return -F.ln(uniform) / F.element_at(F.lit(list(map(float, weights))), index + 1)

    return F.transform(F.sequence(F.lit(0), F.lit(len(weights) - 1)), draw)


def assign_shards(records: DataFrame, key: str, weights: Sequence[float], out: str = "shard", grown: str | None = None) -> DataFrame:
    """Add ``out``, the shard (from 0) of each record; it depends on the key and the weights alone.

    ``grown``, if named, is the shard that the record would have with one more shard of average
    weight.  Records with equal keys share a shard, as do all with a null key.  A column of the name
    ``out`` or ``grown`` is replaced, other columns stay.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("shards need weights above 0")
    draws = f"__draws_{out}"
    rows = records.withColumn(draws, shard_draws(F.col(key), [*weights, sum(weights) / len(weights)]))
    smallest = lambda numbers: (F.array_position(numbers, F.array_min(numbers)) - 1).cast("int")
    rows = rows.withColumn(out, smallest(F.slice(draws, 1, len(weights))))
    return (rows.withColumn(grown, smallest(F.col(draws))) if grown else rows).drop(draws)


def number_in_shards(records: DataFrame, key: str, text: str, shard: str = "shard", out: str = "slot", parts: int = 1) -> DataFrame:
    """Add ``out``: the record's place in its shard, from 0 without gaps, in a fixed shuffled order.

    Copies of a record are neighbours in that order.  With several ``parts``, the line is dealt in turn to as
    many equal parts of the shard, so up to ``parts`` copies stand a whole part apart.
    """
    order = F.xxhash64(F.col(key), F.col(text), F.lit("slot"))
    rows = with_running_total(records, F.col(shard), order, F.lit(1), out).withColumn(out, F.col(out) - 1)
    if parts == 1:
        return rows
    total, turn = f"__total_{out}", F.col(out) % parts
    rows = rows.join(records.groupBy(shard).agg(F.count("*").alias(total)), shard)
    before = turn * F.floor(F.col(total) / parts) + F.least(turn, F.col(total) % parts)
    return rows.withColumn(out, before + F.floor(F.col(out) / parts)).select(*[c for c in records.columns if c != out], out)


def shard_report(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per document: size in bytes, checksum, its shard, its slot there, and its shard if there were one more."""
    content = F.col("text").cast("string").cast("binary")
    rows = documents.select(
        "doc_id",
        (F.coalesce(F.octet_length(content), F.lit(0)) + RECORD_BYTES).cast("long").alias("size"),
        F.coalesce(F.crc32(content), F.lit(0)).cast("long").alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    rows = number_in_shards(assign_shards(rows, "doc_id", [1.0] * shards, grown="grown_shard"), "doc_id", "text_crc32")
    return rows.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def run_shard_report(spark: SparkSession, folder: str) -> DataFrame:
    return shard_report(read_table(spark, folder, "documents"))
