"""Running totals over groups of any size, without one window per group.

Rows are put into BUCKETS buckets by the leading bits of a hash that also orders them.  A window adds
up each bucket of each group; one sum per bucket gives what came before it.  A group that holds a
third of all rows is so dealt over thousands of windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 12


def with_running_total(df: DataFrame, group: Column, order: Column, value: Column, out: str, ties: tuple[Column, ...] = ()) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of ``group`` up to and with this one.

    ``order`` is a 64-bit hash that all rows are ordered by, ``ties`` order rows with equal hashes;
    rows that agree in these too are interchangeable.  ``group`` and ``value`` must not be null.
    """
    names = {k: f"__{k}_{out}" for k in ("group", "bucket", "order", "value", "before", "within")}
    group_col, bucket, order_col, value_col, before, within = names.values()
    rows = df.withColumns({group_col: group, order_col: order, value_col: value.cast("long")})
    rows = rows.withColumn(bucket, F.shiftrightunsigned(order_col, 64 - BUCKET_BITS))
    up_to_here = Window.partitionBy(group_col, bucket).orderBy(order_col, *ties).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group_col).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(group_col, bucket).agg(F.sum(value_col).alias(before))
    sums = sums.withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0)))
    summed = rows.withColumn(within, F.sum(value_col).over(up_to_here)).join(sums, [group_col, bucket])
    return summed.withColumn(out, F.col(before) + F.col(within)).drop(*names.values())
