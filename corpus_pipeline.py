"""A training corpus from raw documents: filter, deduplicate, decontaminate, mix and shard.

``run(spark, folder)`` applies STAGES in order.  Each stage takes (spark, docs, folder) and works on all
documents that the one before kept; its result is written to the shared folder and read again, so a
lost executor never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.decontamination import find_benchmark_text
from panelforge.llm.language_id import UNKNOWN, fit_language_model, has_letter, identify_language
from panelforge.llm.sharding import SHARDS, assign_shards, number_in_shards
from panelforge.llm.shingle_join import JaccardRule, keep_one_of_each_component
from panelforge.llm.source_mixing import MOST_REPEATS, repeat_by_mix
from panelforge.session import new_work_folder
from panelforge.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Name the language of documents without a label, and drop those in none: null texts and those without a letter.

    Where no document is labelled, there is no model to name languages, and all other texts stay as they are.
    """
    model = fit_language_model(docs)
    if model is None:
        return docs.where(has_letter())
    found = identify_language(docs, model, out="__language")
    named = found.where(found["__language.lang"] != UNKNOWN)
    return named.withColumn("lang", F.coalesce("lang", "__language.lang")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group linked by five-word shingles at a similarity of 0.8 or more."""
    return keep_one_of_each_component(docs, JaccardRule(words=5, part=80))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    found = find_benchmark_text(docs, read_table(spark, folder, "benchmark"), out="__found")
    return found.where("size(__found.items) = 0").select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take every document as often as the mix of sources asks for: not at all, once or twice."""
    return repeat_by_mix(docs)


def free_name(name: str, docs: DataFrame) -> str:
    """``name``, or the first of name_2, name_3, ... that no column of ``docs`` has."""
    taken = {c.lower() for c in docs.columns}
    return next(n for n in (name, *(f"{name}_{i}" for i in range(2, len(taken) + 3))) if n not in taken)


def deal_over_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's ``shard`` and its ``slot`` there, with a number behind names that are taken."""
    shard, slot = free_name("shard", docs), free_name("slot", docs)
    dealt = assign_shards(docs, "doc_id", [1.0] * SHARDS, out=shard)
    return number_in_shards(dealt, "doc_id", "text", shard=shard, out=slot, parts=MOST_REPEATS)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-copy removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_to_targets),
    ("sharding", deal_over_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` after all stages."""
    work = new_work_folder(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
