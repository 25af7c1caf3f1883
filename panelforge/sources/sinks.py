"""Writing tables for the next stage: partitioned folders that refuse to overwrite."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    overwrite: bool = False,
    fmt: str = "parquet",
) -> None:
    """Write ``df`` to ``path`` partitioned by ``partition_by`` as Parquet or CSV.

    An existing folder is an error unless ``overwrite`` is set.  CSV is written
    with a header; read it back with the same schema to restore the types.
    """
    writer = df.write.mode("overwrite" if overwrite else "errorifexists").partitionBy(*partition_by)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    else:
        raise ValueError(f"unsupported format: {fmt}")
