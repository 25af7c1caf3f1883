"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b): the smallest node reachable from it.

    Two steps take turns: each node ties its larger neighbours to its smallest neighbour, then its
    smaller ones.  Paths halve each time, so the number of turns grows with the logarithm of the
    longest path.  Each turn is checkpointed to the shared folder; it ends when nothing changes.  Nodes
    with very many neighbours cost no more: minima are summed up before the shuffle, and joins on such
    a node can be split.  Rows with a null or with a = b tie nothing.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            break
        state = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = links.groupBy("a").agg(F.min("b").alias("low")).unionByName(links.select(F.col("b").alias("a"), F.col("b").alias("low")))
        lowest = lowest.groupBy("a").agg(F.min("low").alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(
            F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b")
        )
        links = smaller.distinct().checkpoint()
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
