from __future__ import annotations

import numpy as np

from panelforge.llm import embedding_groups as module
from panelforge.llm.embedding_groups import bucket_names, embedding_groups, table_layout


def by_hand(rows):
    """Distinct (id, vector) nodes compared all with all."""
    out, good = {}, [(i, np.array(v, float), k) for i, v, k in dict.fromkeys(rows) if v is not None and k is not None and None not in v and np.isfinite(v).all() and any(v)]
    root = {i: i for i, *_ in good}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    links = dict.fromkeys(root, 0)
    for n, (i, a, k) in enumerate(good):
        for j, b, m in good[:n]:
            if k == m and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93:
                links[i] += 1
                links[j] += 1
                low, high = sorted((find(i), find(j)))
                root[high] = low
    for i, *_ in rows:
        out[i] = (links.get(i, 0), find(i) if i in root else i)
    return out


def vectors(seed, groups, copies):
    random, rows = np.random.default_rng(seed), []
    for _ in range(groups):
        centre = random.standard_normal(64)
        for _ in range(random.integers(1, copies + 1)):
            v = centre + random.standard_normal(64) * random.choice([0, 0.05, 0.2, 0.3])
            rows.append((len(rows) * 11 % 2003, tuple(v.tolist()), int(random.integers(0, 2))))
    return rows


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 40)
    nan, inf = float("nan"), float("inf")
    rows = vectors(1, 60, 5) + [(i + 5000, v, 1) for i, (_, v, _) in enumerate(vectors(2, 1, 150) + vectors(2, 1, 150)[:70])]
    odd = [None, (), (0.0,) * 64, (nan,) * 64, (1.0,) * 63 + (None,), (inf,) + (1.0,) * 63]
    rows += [(9000 + i, v, 1) for i, v in enumerate(odd)] + [(9100, rows[0][1], None), rows[5], rows[5]]
    # Vectors of other lengths beside them; equal ones fall into buckets of the same name.
    rows += [(9200 + n, (1.0,) * n, 1) for n in range(1, 20)] + [(9300 + n, (2.0,) * n, 1) for n in range(1, 20)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found, expected = embedding_groups(frame).collect(), by_hand(rows)
    assert len(found) == len(rows)
    exact = [expected[r.vec_id] == (r.n_links, r.component_id) for r in found]
    assert np.mean(exact) > 0.9 and all(r.n_links <= expected[r.vec_id][0] for r in found)
    assert sum(r.n_links for r in found) >= 0.99 * sum(expected[r.vec_id][0] for r in found)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert embedding_groups(frame.limit(0)).count() == 0


def test_fewer_pairs_meet_in_larger_tables():
    """The share of unrelated pairs that meet falls with the rows, while pairs at the least cosine are still found."""
    random, met = np.random.default_rng(3), []
    for rows in (500, 50_000, 5_000_000):
        a = random.standard_normal((3000, 64))
        a /= np.linalg.norm(a, axis=1, keepdims=True)
        other = random.standard_normal(a.shape)
        other -= (other * a).sum(axis=1, keepdims=True) * a
        near = 0.93 * a + np.sqrt(1 - 0.93**2) * other / np.linalg.norm(other, axis=1, keepdims=True)
        names, of_near = (bucket_names(v, *table_layout(rows)) for v in (a, near))
        assert (names == of_near).any(axis=1).mean() > 0.99
        met.append((names[:-1] == names[1:]).sum() / (len(a) - 1))
    assert met[0] > 3 * met[1] > 9 * met[2]
