from __future__ import annotations

import numpy as np
import pytest

from panelforge.llm.embedding_whitening import count_above, leading_eigenpairs, whiten


def test_counts_and_eigenpairs_equal_a_dense_solver():
    random = np.random.default_rng(0)
    for size in (1, 2, 5, 40):
        for kind in ("plain", "few", "equal"):
            m = random.standard_normal((size, size if kind == "plain" else max(1, size // 3)))
            v = np.eye(size) * 3.0 if kind == "equal" else m @ m.T
            exact = np.linalg.eigvalsh(v)[::-1]
            for shift in (exact[0] * 0.3, exact[0] * 0.7, exact[0] * 1.1):
                assert count_above(v, shift) == (exact > shift).sum()
            values, vectors = leading_eigenpairs(v, 4)
            assert len(values) == min(4, (exact > 1e-12 * exact[0]).sum())
            np.testing.assert_allclose(values, exact[: len(values)], rtol=1e-12)
            np.testing.assert_allclose(v @ vectors, vectors * values, atol=1e-12 * exact[0])
            np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_whitening_equals_a_dense_version(spark):
    random = np.random.default_rng(2)
    vectors = (random.standard_normal((300, 12)) * np.arange(1, 13) / 12).astype(np.float32).tolist()
    rows = [(i, v) for i, v in enumerate(vectors + vectors[:100] + vectors[:1] * 50)]
    nan, inf = float("nan"), float("inf")
    odd = [(1000, None), (1001, [nan] * 12), (1002, [1.0] * 11 + [None]), (1003, [inf] * 12), (1004, []), (1005, [0.5, -0.5]), (1006, [0.5, -0.5])]
    found = whiten(spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<float>, component int")).collect()
    x = np.floor(np.array([v for _, v in rows], np.float32).astype(float) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    around = fit - sums / n
    values, directions = np.linalg.eigh(around.T @ around / n)
    values, directions = values[::-1], directions[:, ::-1]
    assert len([r for r in found if r.vec_id < 1000]) == 4 * len(rows)
    by_row = {(r.vec_id, r.component): r for r in found}
    for component in range(1, 5):
        expected = (x - sums / n) @ directions[:, component - 1] / np.sqrt(values[component - 1])
        whitened = np.array([by_row[i, component].whitened for i, _ in rows])
        np.testing.assert_allclose(whitened * np.sign(whitened @ expected), expected, atol=1e-9)
        assert by_row[0, component].explained == pytest.approx(values[component - 1] / values.sum(), rel=1e-9)
    for i, _ in rows:
        assert by_row[i, 1].n == n and by_row[i, 1].deviation == sum((n * int(v) - int(s)) ** 2 for v, s in zip(x[i], sums))
        assert by_row[i, 1].identity_error < 1e-9
    # Two equal vectors of another length have no variance, and unusable ones no rows.
    assert sorted((r.vec_id, r.component, r.n, r.deviation, r.whitened) for r in found if r.vec_id >= 1000) == [
        (i, c, 1, 0, None) for i in (1005, 1006) for c in (1, 2)
    ]


def test_numbers_beyond_64_bits_and_empty_tables(spark):
    rows = [(1, [1e30, 1.0]), (2, [-1e30, 2.0]), (3, [3e16, 1.0]), (4, [0.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: r.deviation for r in whiten(frame).collect()}
    assert found[1] is None and set(found) == {1, 2, 3, 4}
    assert whiten(frame.limit(0)).count() == 0
