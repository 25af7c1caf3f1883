"""Cross-product moment matrices of DataFrame columns, aggregated on Spark.

``cross_moments(df, columns, weights, group)`` returns, per group, the matrices
``sum(w * v v')`` over rows for the vector ``v`` of ``columns`` and each weight
column ``w`` (``None`` for 1).

Each partition multiplies its rows in NumPy (one matrix product per Arrow
batch and group), so the map side emits one flattened m x m array per group
and partition instead of m^2 separate aggregate buffers; the partial arrays
are then summed by ``posexplode`` and ``groupBy(group, position)``, a shuffle
of m^2 numbers per group and partition.  Nothing grows with the row count
except the scan itself.  Spark's SQL aggregates would need one buffer per
matrix entry, which stops whole-stage code generation beyond about a hundred
entries and makes planning slow for the 20-40 columns of a panel model.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def cross_moments(
    df: DataFrame,
    columns: Sequence[str],
    weights: Sequence[str | None] = (None,),
    group: Sequence[str] = (),
) -> dict[tuple, list[np.ndarray]]:
    """Per group key: ``[sum(w v v') for w in weights]`` as m x m arrays.

    Rows with a null in ``columns`` or ``weights`` must be removed by the caller
    (nulls would turn into NaN sums).
    """
    group = list(group)
    m = len(columns)
    vcols = [f"_v{i}" for i in range(m)]
    wcols = [None if w is None else f"_w{j}" for j, w in enumerate(weights)]
    selected = df.select(
        *group,
        *[F.col(c).cast("double").alias(v) for c, v in zip(columns, vcols)],
        *[F.col(w).cast("double").alias(wc) for w, wc in zip(weights, wcols) if w is not None],
    )
    group_fields = [selected.schema[g] for g in group]
    schema = T.StructType([*group_fields, T.StructField("_part", T.ArrayType(T.DoubleType()))])
    size = m * m

    def partial(batches):
        acc: dict[tuple, np.ndarray] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            parts = pdf.groupby(group, sort=False, dropna=False) if group else [((), pdf)]
            for key, sub in parts:
                key = key if isinstance(key, tuple) else (key,)
                v = sub[vcols].to_numpy(dtype=np.float64)
                flat = np.empty(size * len(wcols))
                for j, wc in enumerate(wcols):
                    weighted = v if wc is None else v * sub[wc].to_numpy(dtype=np.float64)[:, None]
                    flat[j * size:(j + 1) * size] = (weighted.T @ v).ravel()
                acc[key] = acc[key] + flat if key in acc else flat
        if acc:
            rows = [(*k, list(v)) for k, v in acc.items()]
            yield pd.DataFrame(rows, columns=[*group, "_part"])

    partials = selected.mapInPandas(partial, schema)
    summed = (
        partials.select(*group, F.posexplode("_part").alias("_pos", "_val"))
        .groupBy(*group, "_pos")
        .agg(F.sum("_val").alias("_val"))
        .collect()
    )
    out: dict[tuple, np.ndarray] = {}
    for row in summed:
        key = tuple(row[g] for g in group)
        flat = out.setdefault(key, np.zeros(size * len(wcols)))
        flat[row["_pos"]] = row["_val"]
    return {
        key: [flat[j * size:(j + 1) * size].reshape(m, m) for j in range(len(wcols))]
        for key, flat in out.items()
    }
