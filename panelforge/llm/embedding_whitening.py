"""Whitening of embeddings: uncorrelated components of variance 1, the strongest ones first.

Entries are rounded down to steps of 1/256, so that equal vectors are recognised and sums are exact.  Spark takes the
distinct vectors, their sums, and the covariance of what lies around their mean.  The driver only sees
that matrix, whose size depends on the number of dimensions.

Its leading eigenvalues are found by slicing the spectrum.  Factoring ``V - s I = L D L'`` tells how many
eigenvalues exceed ``s``: as many as ``D`` has positive ones (``count_above``).  Halving by these counts isolates each eigenvalue,
Rayleigh quotient iteration then triples the correct digits at every step, and counts just above and below the result
certify its number.

Vectors of different lengths are different spaces; each length has components of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.session import new_work_folder
from panelforge.sources.tables import read_table

COMPONENTS = 4
STEPS = 256
#: Variance below this share of the total is rounding, not a component.
ROUNDING = 1e-13


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``, by the signs in an L D L' factorisation.

    Pivots are taken one at a time where the diagonal holds a large one, else two at a time.
    """
    left, positive = matrix - shift * np.eye(len(matrix)), 0
    while len(left):
        size, diagonal = np.abs(left), np.abs(np.diag(left))
        one = int(diagonal.argmax())
        if diagonal[one] >= 0.64 * size.max():
            pivot = [one]
        else:
            pivot = list(np.unravel_index(int(size.argmax()), size.shape))
        block = left[np.ix_(pivot, pivot)]
        if not block.any():
            break
        positive += 1 if len(pivot) == 2 else int(block[0, 0] > 0)  # a block of two has one eigenvalue of either sign
        rest = np.delete(np.arange(len(left)), pivot)
        across = left[np.ix_(rest, pivot)]
        left = left[np.ix_(rest, rest)] - across @ np.linalg.solve(block, across.T)
    return positive


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    Eigenvalues that are zero but for rounding are left out.  Equal ones get orthogonal vectors.
    """
    size, scale = len(matrix), float(np.trace(matrix))
    if not size or not scale > 0:
        return np.empty(0), np.empty((size, 0))
    scaled, random = matrix / scale, np.random.default_rng(size)
    counts: dict[float, int] = {ROUNDING: count_above(scaled, ROUNDING), 1.0 + 1e-9: 0}

    def above(shift: float) -> int:
        if shift not in counts:
            counts[shift] = count_above(scaled, shift)
        return counts[shift]

    values, vectors = [], np.empty((size, 0))
    for number in range(1, min(wanted, above(ROUNDING)) + 1):
        low = max(s for s, n in counts.items() if n >= number)
        high = min(s for s, n in counts.items() if n < number)
        vector = random.standard_normal(size)
        while True:
            # Halve until this eigenvalue is alone, or as near to its neighbours as rounding lets tell.
            while (above(low) > number or above(high) < number - 1 or high - low > 0.1 * low) and high - low > 1e-14:
                middle = (low + high) / 2
                low, high = (middle, high) if above(middle) >= number else (low, middle)
            value, vector = _rayleigh_iteration(scaled, (low + high) / 2, vector, vectors)
            near = 1e-13 + 1e-12 * value
            if above(value - near) >= number > above(value + near):
                break
            if high - low <= 1e-14:
                raise ArithmeticError(f"Eigenvalue {number} could not be told from its neighbours")
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle) >= number else (low, middle)
        values.append(value * scale)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def _rayleigh_iteration(matrix: np.ndarray, shift: float, vector: np.ndarray, found: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its vector, which is orthogonal to those ``found`` before."""

    def solved(shift: float, vector: np.ndarray) -> np.ndarray:
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            vector = np.linalg.solve(matrix - shift * (1 + 1e-15) * np.eye(len(matrix)) - 1e-18 * np.eye(len(matrix)), vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found @ (found.T @ vector)
        return vector / np.linalg.norm(vector)

    for _ in range(3):
        vector = solved(shift, vector)
    best = (np.inf, shift, vector)
    for _ in range(12):
        value = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - value * vector))
        if error >= best[0]:
            break
        best = (error, value, vector)
        vector = solved(value, vector)
    return best[1], best[2]


def _by_length(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, matrix) for the vectors of each length in an array of lists."""
    lengths = vectors.value_lengths().to_numpy()
    starts, flat = np.cumsum(lengths) - lengths, vectors.flatten().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, flat[starts[rows, None] + np.arange(length)]


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(length, place, n, high, low) of each batch: sums of the upper and lower halves of 64-bit entries, so that none overflows."""
    for batch in batches:
        for _, x in _by_length(batch["x"]):
            length = x.shape[1]
            parts = [np.full(length, length), np.arange(length), np.full(length, len(x)), (x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)]
            yield pa.record_batch(parts, names=["length", "place", "n", "high", "low"])


def _scatter(means: dict[int, np.ndarray]):
    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(length, place, row): the sum of products of all entries around their means, one row of the matrix at a time."""
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in _by_length(batch["x"]):
                around = x - means[x.shape[1]]
                total[x.shape[1]] = total.get(x.shape[1], 0.0) + around.T @ around
        for length, rows in total.items():
            lists = pa.array(list(rows), pa.list_(pa.float64()))
            yield pa.record_batch([np.full(length, length), np.arange(length), lists], names=["length", "place", "row"])

    return scatter


def _added(rows: pa.Table) -> pa.Table:
    total = np.sum([np.array(r) for r in rows["row"].to_pylist()], axis=0)
    return pa.table([rows["length"][:1], rows["place"][:1], pa.array([total], pa.list_(pa.float64()))], names=["length", "place", "row"])


@dataclass(frozen=True)
class Whitening:
    """What was fitted to the distinct vectors of one length."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    variance: float

    def project(self, x: np.ndarray) -> np.ndarray:
        """Each row's components, scaled to variance 1."""
        return (x - np.array(self.sums, np.float64) / self.n) @ self.vectors / np.sqrt(self.values)

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Sum over dimensions of ``(n x - sum)^2`` of each row, exactly; None where it exceeds 64 bits.

        Whole numbers wrap around at 64 bits, so the sum is right whenever its true size fits.
        """
        size = ((x * float(self.n) - np.array(self.sums, np.float64)) ** 2).sum(axis=1)
        sums = np.array([s % 2**64 for s in self.sums], np.uint64)
        exact = ((x.astype(np.uint64) * np.uint64(self.n % 2**64) - sums) ** 2).sum(axis=1, dtype=np.uint64).view(np.int64)
        return [int(e) if s < 1.001 * 2**63 and e >= 0 else None for e, s in zip(exact, size, strict=True)]


def _steps(vectors: DataFrame, column: str) -> DataFrame:
    """Usable vectors with their entries as whole steps ``x``; an entry beyond 64 bits becomes the nearest one that fits."""
    entries = F.col(column).cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    step = lambda c: F.floor(F.greatest(F.least(c * STEPS, F.lit(9.2e18)), F.lit(-9.2e18))).cast("long")
    return vectors.where(F.coalesce(finite & (F.size(entries) > 0), F.lit(False))).withColumn("x", F.transform(entries, step))


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> tuple[dict[int, Whitening], DataFrame]:
    """Whitenings of the distinct vectors by length, and these vectors (x) as a stored table."""
    spark = vectors.sparkSession
    path = new_work_folder(spark, "distinct-vectors")
    _steps(vectors.select(column), column).select("x").distinct().write.parquet(path)
    distinct = spark.read.schema("x array<long>").parquet(path)
    sums = distinct.mapInArrow(_sums, "length long, place long, n long, high long, low long").groupBy("length", "place")
    found: dict[int, list] = {}
    for r in sums.agg(F.sum("n").alias("n"), F.sum("high").alias("high"), F.sum("low").alias("low")).orderBy("length", "place").collect():
        found.setdefault(r["length"], []).append((r["n"], r["high"] * 2**32 + r["low"]))
    means = {length: np.array([s / n for n, s in entries]) for length, entries in found.items()}
    schema = "length long, place long, row array<double>"
    scatter = distinct.mapInArrow(_scatter(means), schema).groupBy("length", "place").applyInArrow(_added, schema)
    matrices = {length: np.zeros((length, length)) for length in found}
    for r in scatter.toLocalIterator():
        matrices[r["length"]][r["place"]] = r["row"]
    fits = {}
    for length, entries in found.items():
        covariance = (matrices[length] + matrices[length].T) / 2 / entries[0][0]
        values, directions = leading_eigenpairs(covariance, components)
        fits[length] = Whitening(entries[0][0], [s for _, s in entries], values, directions, float(np.trace(covariance)))
    return fits, distinct


def identity_errors(fits: dict[int, Whitening], distinct: DataFrame) -> dict[int, float]:
    """By length: the largest entry of the whitened vectors' covariance minus the identity, measured on all distinct vectors."""
    most = max((len(f.values) for f in fits.values()), default=0)
    if not most:
        return {}

    @F.arrow_udf("array<double>")
    def whitened(x: pa.Array) -> pa.Array:
        out = [None] * len(x)
        for rows, matrix in _by_length(x):
            for row, projected in zip(rows, fits[matrix.shape[1]].project(matrix), strict=True):
                out[row] = projected
        return pa.array(out, pa.list_(pa.float64()))

    pairs = [(i, j) for i in range(most) for j in range(i, most)]
    w = distinct.select(F.size("x").alias("length"), whitened("x").alias("w"))
    w = w.select("length", *[F.get("w", F.lit(i)).alias(f"w{i}") for i in range(most)])
    found = w.groupBy("length").agg(*[F.covar_pop(f"w{i}", f"w{j}").alias(f"c{i}_{j}") for i, j in pairs]).collect()
    return {r["length"]: max(abs(r[f"c{i}_{j}"] - (i == j)) for i, j in pairs if r[f"c{i}_{j}"] is not None) for r in found if r["c0_0"] is not None}


def whiten(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error): up to ``components`` rows for each vector.

    ``n`` counts the distinct vectors that were fitted, ``deviation`` is ``n^2`` times the squared distance from their mean,
    in steps of 1/256, and null beyond 64 bits.  ``explained`` is the component's share of the variance.  Rows whose vector is
    null or holds null, infinite or NaN entries are left out, as are vectors without entries.  A component without any
    variance, as when all vectors are equal, has nulls in ``whitened`` and ``explained``.
    """
    fits, distinct = fit_whitening(vectors, column, components)
    errors = identity_errors(fits, distinct)

    @F.arrow_udf("array<struct<component: int, n: bigint, deviation: bigint, whitened: double, explained: double, identity_error: double>>")
    def applied(x: pa.Array) -> pa.Array:
        out = [[]] * len(x)
        for rows, matrix in _by_length(x):
            length = matrix.shape[1]
            fit, empty = fits[length], [None] * (min(components, length) - len(fits[length].values))
            explained = [*(fit.values / fit.variance).tolist(), *empty] if fit.variance else empty
            for row, deviation, projected in zip(rows, fit.deviation(matrix), fit.project(matrix).tolist(), strict=True):
                out[row] = [
                    {"component": i + 1, "n": fit.n, "deviation": deviation, "whitened": w, "explained": e, "identity_error": errors.get(length)}
                    for i, (w, e) in enumerate(zip([*projected, *empty], explained, strict=True))
                ]
        kind = [("component", pa.int32()), ("n", pa.int64()), ("deviation", pa.int64()), *[(c, pa.float64()) for c in ("whitened", "explained", "identity_error")]]
        return pa.array(out, pa.list_(pa.struct(kind)))

    rows = _steps(vectors.select("vec_id", column), column)
    return rows.select("vec_id", F.explode(applied("x")).alias("found")).select("vec_id", "found.*")


def run_whitening(spark: SparkSession, folder: str) -> DataFrame:
    return whiten(read_table(spark, folder, "embeddings"))
