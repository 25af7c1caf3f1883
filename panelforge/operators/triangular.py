"""The triangular factor of a table of numbers, for least squares whose terms are nearly collinear.

Moments square the condition of a design: two terms that differ in one part in a million cannot be told apart by them.
A QR factorisation can.  Each partition is reduced to a factor of its own, as small as the number of columns;
factors are stacked and reduced again in groups, level by level, so no task holds more than a few of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.operators.linalg import OrderedSolve
from panelforge.session import ensure_checkpoint_dir

#: Factors that one task stacks and reduces.
MERGED = 32
#: A term is collinear when less than this share of its sum of squares is left after the earlier terms.
COLLINEAR = 1e-14


def _reduced(matrix: np.ndarray) -> np.ndarray:
    return np.linalg.qr(matrix, mode="r") if len(matrix) > matrix.shape[1] else matrix


def triangular_factor(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """R of the QR factorisation of ``columns`` over all rows, which must hold no nulls."""
    ensure_checkpoint_dir(df.sparkSession)
    width, schema = len(columns), "part long, flat array<double>"
    values = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])

    def row(part: int, factor: np.ndarray) -> dict[str, list]:
        return {"part": [part], "flat": [factor.ravel()]}

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = np.empty((0, width))
        for batch in batches:
            factor = _reduced(np.vstack([factor, np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])]))
        if len(factor):
            yield pa.RecordBatch.from_pydict(row(TaskContext.get().partitionId(), factor))

    def merge(factors: pa.Table) -> pa.Table:
        stacked = np.vstack([np.reshape(f, (-1, width)) for f in factors["flat"].to_pylist()])
        return pa.table(row(factors["part"][0].as_py(), _reduced(stacked)))

    factors = values.mapInArrow(reduce_rows, schema).checkpoint()
    while (count := factors.count()) > MERGED:
        group = F.pmod(F.xxhash64("part"), F.lit(count // MERGED + 1))
        factors = factors.groupBy(group.alias("to")).applyInArrow(merge, schema).checkpoint()
    rows = [np.reshape(r["flat"], (-1, width)) for r in factors.collect()]
    return np.linalg.qr(np.vstack([*rows, np.zeros((width, width))]), mode="r")


def solve_from_factor(factor: np.ndarray) -> OrderedSolve:
    """Least squares of the last column on the others, without terms that are collinear with earlier ones."""
    kept: list[int] = []
    for j in range(factor.shape[1] - 1):
        size = float(factor[:, j] @ factor[:, j])
        left = np.linalg.qr(factor[:, [*kept, j]], mode="r")[-1, -1] ** 2 if size > 0 else 0.0
        if left > COLLINEAR * size:
            kept.append(j)
    reduced = np.linalg.qr(factor[:, [*kept, factor.shape[1] - 1]], mode="r")
    back = np.linalg.inv(reduced[: len(kept), : len(kept)])
    return OrderedSolve(kept, back @ back.T, back @ reduced[: len(kept), -1])
