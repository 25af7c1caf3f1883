from __future__ import annotations

import random
import re
from collections import defaultdict

from panelforge.llm.sharding import number_in_shards
from panelforge.llm.source_mixing import mix_report, repeat_by_mix


def targets_by_hand(sizes, weights=(3, 1, 2)):
    """Share out again and again until no target is above twice its source."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    left, open_, target = 1.5 * sum(sizes.values()), {n: weights[i % 3] for i, n in enumerate(names)}, {}
    while open_:
        share = left / sum(open_.values())
        full = [n for n in open_ if share * open_[n] > 2 * sizes[n]]
        if not full:
            return target | {n: share * w for n, w in open_.items()}
        for n in full:
            target[n] = 2 * sizes[n]
            left -= target[n]
            del open_[n]
    return target


def test_mix_follows_targets(spark):
    draw = random.Random(1)
    names = [None, "b", "a", "é", "Z", "\U0001f600", "￮"]
    docs = [(i, draw.choice(names + ["hot"] * 5), draw.choice([" ", "\n\t"]).join(["wörd"] * draw.randint(0, 40))) for i in range(3000)]
    docs += [(9001, "b", None), (9002, "tiny", "one two"), (9100, "a", "x y"), (9100, "a", "x y"), (9003, "nothing", "  ")]
    frame = spark.createDataFrame(docs, "doc_id long, source string, text string")
    rows = mix_report(frame).collect()
    source = {i: s for i, s, _ in docs}
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for _, s, t in docs:
        sizes[s] += len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    for r in rows:
        assert r.source_size == sizes[source[r.doc_id]] and 0 <= r.taken <= 2 * r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert len(rows) == len(docs)
    expected = targets_by_hand(sizes)
    for s, words in sizes.items():
        assert abs(target[s] - expected[s]) < 1e-6 * max(1, words) and abs(taken[s] - target[s]) <= 20
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mix_report(frame.repartition(5)).collect()))
    assert mix_report(frame.limit(0)).count() == 0


def test_copies_stand_apart_in_the_mix_and_in_shards(spark):
    docs = [(i, "small", "one two three") for i in range(200)] + [(1000 + i, "large", "one two three") for i in range(2000)] + [(5000, "empty", "")]
    mixed = repeat_by_mix(spark.createDataFrame(docs, "doc_id long, source string, text string"))
    places = defaultdict(list)
    for place, row in enumerate(mixed.collect()):
        places[row.doc_id].append(place)
    twice = [p for i, p in places.items() if len(p) == 2 and i < 200]
    assert len(twice) == 200 and min(b - a for a, b in twice) > 500
    slots = defaultdict(list)
    rows = number_in_shards(mixed.selectExpr("*", "0 as shard"), "doc_id", "text", parts=2).collect()
    for row in rows:
        slots[row.doc_id].append(row.slot)
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    assert min(abs(s[1] - s[0]) for i, s in slots.items() if len(s) == 2) >= len(rows) // 2 - 1
