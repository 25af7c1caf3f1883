from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from panelforge.llm import shingle_join
from panelforge.llm.shingle_join import JaccardRule, keep_one_of_each_component, shared_groups, shingle_components


def sets_by_hand(docs, length):
    out = []
    for i, text in docs:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        out.append((i, {tuple(words[j : j + length]) for j in range(max(1, len(words) - length + 1))} if words else set()))
    return out


def components_by_hand(docs, rule):
    sets = sets_by_hand(docs, rule.words)
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, (_, a) in enumerate(sets):
        for j in range(i):
            b = sets[j][1]
            if a and b and rule.whole * len(a & b) >= rule.part * len(a | b):
                root[find(i)] = find(j)
    smallest = {}
    for i, (doc, _) in enumerate(sets):
        smallest[find(i)] = min(doc, smallest.get(find(i), doc))
    return sorted((doc, len(s), smallest[find(i)]) for i, (doc, s) in enumerate(sets))


def corpus(seed):
    draw = random.Random(seed)
    word = lambda: draw.choice("the of and to in that it was for on are with as be at".split()) if draw.random() < 0.4 else f"w{draw.randint(0, 3000)}"
    boilerplate = " ".join(word() for _ in range(14))
    docs = []
    for _ in range(40):
        base = [word() for _ in range(draw.choice([1, 3, 5, 8, 9, 10, 12, 20, 35, 60, 150, 400]))]
        for _ in range(draw.choice([1, 2, 8])):
            copy = [word() if draw.random() < draw.choice([0, 0, 0.01, 0.03]) else w for w in base]
            del copy[draw.randrange(len(copy)) : draw.choice([0, 0, len(copy)])]
            text = draw.choice([" ", "\n", "\t "]).join(copy)
            docs.append((len(docs) * 7 % 1009, draw.choice([text, text, text.upper(), f"{text} {boilerplate}"])))
    return [*docs, (2000, None), (2001, ""), (2002, " \n"), (2003, "Ünï Ünï"), (2004, "ünï ünï"), (2005, "Ünï  Ünï")]


@pytest.mark.parametrize("rule", [JaccardRule(), JaccardRule(5, 80)])
def test_components_equal_brute_force(spark, rule):
    docs = corpus(rule.words)
    rows = shingle_components(spark.createDataFrame(docs, "doc_id long, text string"), rule).collect()
    assert sorted(map(tuple, rows)) == components_by_hand(docs, rule)


def test_large_family_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", 400)
    draw = random.Random(2)
    base = [f"w{i}" for i in range(60)]
    docs = [(i, " ".join("x" if draw.random() < 0.01 else w for w in base)) for i in range(60)]
    docs += [(70, "repeated id"), (70, "repeated id"), (99, " ".join(["so"] * 50_000))]
    rows = shingle_components(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(map(tuple, rows)) == components_by_hand(docs, JaccardRule())


def test_texts_that_share_an_id_are_told_apart(spark):
    prose = lambda start: " ".join(f"w{i}" for i in range(start, start + 40))
    docs = [(3, prose(0)), (5, prose(0) + " end"), (5, prose(100)), (5, prose(100)), (8, prose(100) + " end"), (None, prose(200)), (9, None), (9, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert sorted(map(tuple, shingle_components(frame.where("doc_id is not null")).collect())) == components_by_hand([d for d in docs if d[0]], JaccardRule())
    kept = keep_one_of_each_component(frame, JaccardRule(5, 80)).collect()
    assert Counter(map(tuple, kept)) == Counter([docs[0], docs[2], *docs[5:]])


def test_comparisons_hold_a_bounded_number_of_texts(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_TEXTS", 50)
    family = spark.range(1000).selectExpr("1L as family", "id as rep", "id as name", "15 as n")
    sizes = [r["count"] for r in shingle_join._blocks(family).groupBy("bin", "i", "j").count().collect()]
    assert max(sizes) < 100 and len(sizes) > 400


def test_linked_sets_share_a_signature():
    rule, draw = JaccardRule(), np.random.default_rng(1)
    for size in [6, 7, 10, 11, 13, 30, 33, 34, 90, 500, 5000]:
        for _ in range(40):
            a = np.unique(draw.integers(0, 1 << 63, size, dtype=np.uint64))
            gone = draw.integers(0, max(1, size * 15 // 100) + 1)
            b = np.unique(np.concatenate([a[draw.permutation(len(a))[gone:]], draw.integers(0, 1 << 63, max(0, size * 8 // 100 - gone), dtype=np.uint64)]))
            linked = rule.linked(np.array(len(np.intersect1d(a, b))), np.array(len(a)), np.array(len(b)))
            assert not linked or len(a) == len(b) == gone or np.array_equal(a, b) or np.intersect1d(shingle_join.signatures(a, rule), shingle_join.signatures(b, rule)).size


def test_groups_across_batches(monkeypatch):
    monkeypatch.setattr(shingle_join, "NAMED_GROUP", 3)
    pairs = sorted({(k, n) for k, n in np.random.default_rng(0).integers(0, [40, 60], (400, 2)).tolist()} | {(50, i) for i in range(30)} | {(51, 1)})
    pairs = sorted(pairs + pairs[::3])
    for size in (1, 2, 7, 1000):
        batches = [pa.record_batch([pa.array(c, pa.int64()) for c in zip(*pairs[i : i + size])], names=["signature", "name"]) for i in range(0, len(pairs), size)]
        found = {}
        for b in shared_groups(iter(batches)):
            for g, n in zip(*[c.to_pylist() for c in b.columns]):
                found.setdefault(g, set()).add(n)
        expected = {}
        for k, n in pairs:
            expected.setdefault(k, set()).add(n)
        assert {frozenset(s) for s in found.values()} == {frozenset(s) for s in expected.values() if len(s) > 1}
