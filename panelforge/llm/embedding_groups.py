"""Near-duplicate vectors by cosine, found with Euclidean p-stable hashing.

A vector of length 1 is projected on random normal directions, shifted and cut into steps; a few such
numbers name its bucket in one of several tables.  Larger inputs take more numbers, so that the share of all pairs
that meet in a bucket falls, and more tables, so that vectors at the least cosine still share one with
probability 0.998 (``table_layout``).  Vectors that share a bucket are compared exactly.  A pair counts in the first table it shares only, so
links can be counted without a table of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from panelforge.llm.components import connected_components
from panelforge.llm.shingle_join import component_labels, groups_in_order
from panelforge.llm.word_hashes import mix
from panelforge.session import ensure_checkpoint_dir
from panelforge.sources.tables import read_table

MIN_COSINE = 0.93
STEP = 1.5
#: Chance that two vectors at the least cosine meet in no table.
MISSED = 0.002
#: Vectors of a bucket that are compared at a time; larger buckets are compared in pairs of blocks.
BLOCK = 1000


def table_layout(rows: int, min_cosine: float = MIN_COSINE) -> tuple[int, int]:
    """(tables, projections for each) that suit so many vectors."""
    steps = STEP / math.sqrt(max(2 - 2 * min_cosine, 1e-9))
    same_step = math.erf(steps / math.sqrt(2)) - math.sqrt(2 / math.pi) / steps * (1 - math.exp(-(steps**2) / 2))
    projections = max(5, round(math.log(max(rows, 1), 4)))
    return math.ceil(math.log(MISSED) / math.log(1 - same_step**projections)), projections


def bucket_names(vectors: np.ndarray, tables: int, projections: int) -> np.ndarray:
    """The bucket of each unit vector (row) in each table, as 64-bit hashes."""
    random = np.random.default_rng(vectors.shape[1])
    directions = random.standard_normal((vectors.shape[1], tables * projections))
    steps = np.floor((vectors @ directions + random.uniform(0, STEP, tables * projections)) / STEP).astype(np.int64)
    names = np.zeros((len(vectors), tables), np.uint64)
    for column in steps.reshape(len(vectors), tables, projections).transpose(2, 0, 1):
        names = mix(names * np.uint64(31) + column.view(np.uint64))
    return mix(names + np.arange(tables, dtype=np.uint64)).view(np.int64)


def _buckets(tables: int, projections: int):
    @F.arrow_udf(ArrayType(LongType()))
    def buckets(vectors: pa.Array) -> pa.Array:
        """Buckets of vectors of doubles; the vectors of one batch may have different lengths."""
        lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
        starts, flat, names = np.cumsum(lengths) - lengths, vectors.flatten().to_numpy(), np.zeros((len(vectors), tables), np.int64)
        for n in np.unique(lengths):
            rows = np.flatnonzero(lengths == n)
            part = flat[starts[rows][:, None] + np.arange(n)]
            names[rows] = bucket_names(part / np.linalg.norm(part, axis=1, keepdims=True), tables, projections)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(names) + 1) * tables, pa.int32()), pa.array(names.ravel()))

    return buckets


def _compare(min_cosine: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows (task, place, two_blocks, own, node, copies, vector, buckets) in order of task: (node, links, first)."""
        for _, place, two_blocks, own, node, copies, vector, buckets in groups_in_order(batches, 2):
            vectors = np.stack(vector).astype(np.float64)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            linked = vectors @ vectors.T >= min_cosine
            np.fill_diagonal(linked, False)
            if two_blocks[0]:
                linked &= own[:, None] != own[None, :]
            names = np.stack(buckets)
            for earlier in range(place[0]):
                linked &= names[:, None, earlier] != names[None, :, earlier]
            some = linked.any(axis=1)
            if some.any():
                first = node[component_labels(linked)]
                yield pa.record_batch([node[some], (linked @ copies)[some], first[some]], names=["node", "links", "first"])

    return compare


def embedding_groups(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of embeddings (vec_id, embedding, label).

    Vectors of the same label and length link at a cosine of ``min_cosine`` or more, in double precision.
    ``n_links`` counts the other ids linked directly, ``component_id`` is the smallest id reachable, and
    ``kept`` marks it.  Null labels, ids or vectors, zero vectors and vectors with a null, infinite or NaN
    component link with nothing.  Equal vectors are one node that counts as often as it has ids.
    """
    ensure_checkpoint_dir(embeddings.sparkSession)
    rows = embeddings.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull() & F.col("label").isNotNull(), F.lit(False))
    rows = rows.withColumn("name", F.when(usable, F.sha2(F.concat_ws(",", "vector"), 256)))
    nodes = rows.where("name is not null").groupBy("label", "name", "vec_id").agg(F.first("vector").alias("vector"))
    nodes = nodes.groupBy("label", "name").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    nodes = nodes.withColumn("buckets", _buckets(*table_layout(embeddings.count(), min_cosine))("vector")).checkpoint()

    dealt = nodes.select("*", F.posexplode("buckets").alias("place", "bucket")).withColumn("bucket", F.xxhash64("label", F.size("vector"), "bucket", "place"))
    large = dealt.groupBy("bucket").count().where(F.col("count") > BLOCK)
    large = large.select("bucket", F.ceil(F.col("count") * 2 / BLOCK).cast("int").alias("cuts"))
    dealt = dealt.join(large, "bucket", "left").withColumn("cuts", F.coalesce("cuts", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("node"), F.col("cuts")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
    tasks = dealt.select(
        F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("task"),
        "place", (F.col("own") != F.col("other")).alias("two_blocks"), "own", "node", "copies", "vector", "buckets",
    )
    columns = "node long, links long, first long"
    found = tasks.repartition("task").sortWithinPartitions("task").mapInArrow(_compare(min_cosine), columns).checkpoint()
    joined = connected_components(found.select(F.col("node").alias("a"), F.col("first").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = nodes.select("label", "name", "node", "copies").join(links, "node", "left").join(joined, "node", "left")
    nodes = nodes.select("label", "name", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    result = rows.select("vec_id", "label", "name").join(nodes, ["label", "name"], "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.cast("long").alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def run_embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    return embedding_groups(read_table(spark, folder, "embeddings"))
