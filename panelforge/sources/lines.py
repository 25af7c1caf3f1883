"""Text files as numbered lines, correct however the files are split for reading.

Spark's text source gives no line numbers, and a window over a whole file would
put every line of a large file into one task.  Instead each line carries the
start offset of the split it was read from (``_metadata.file_block_start``)
and a ``monotonically_increasing_id`` taken at the scan, which is consecutive
within a split.  A small table of (file, split, first id, lines) -- one row per
split, not per line -- gives each split's first line number by a running sum
over the file's earlier splits; a join adds it back to every line.

The ids are reproducible on recomputation because the scan's split-to-task
assignment is fixed by the file listing.  Lines are assigned to the split in
which they start, as Hadoop's line reader does, so a line crossing a split
boundary is counted once.  Newlines inside quoted CSV fields are not supported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_numbered_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of every text file under ``path``: ``file_path, source_file, line_number, line``.

    ``source_file`` is the decoded base name of the file; ``line_number`` counts
    from 1 within each file.
    """
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(paths).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("file_path", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_path", "_block", "_first", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_offset")
    )
    return raw.join(offsets, ["file_path", "_block"]).select(
        "file_path",
        F.url_decode(F.replace("_name", F.lit("+"), F.lit("%2B"))).alias("source_file"),
        (F.col("_offset") + (F.col("_id") - F.col("_first")) + 1).cast("bigint").alias("line_number"),
        F.regexp_replace("line", "\r$", "").alias("line"),
    )


def year_from_name(name_col: str = "source_file") -> F.Column:
    """The four-digit year in a (decoded) file name."""
    return F.regexp_extract(F.col(name_col), r"([0-9]{4})", 1).cast("int")
