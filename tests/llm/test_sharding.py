from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from panelforge.llm.sharding import assign_shards, shard_report


def test_report(spark):
    docs = [(i, "x" * (i % 7) + "é") for i in range(3000)] + [(5000, None), (5001, ""), (None, "a"), (None, "b"), (7, "again"), (7, "again")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    rows = shard_report(frame).collect()
    assert Counter((r.doc_id, r.text_crc32) for r in rows) == Counter((i, zlib.crc32((t or "").encode())) for i, t in docs)
    assert {r.size - 16 for r in rows if r.doc_id == 6} == {8} and {r.size for r in rows if r.doc_id == 5000} == {16}
    slots, moved = defaultdict(list), 0
    for r in rows:
        slots[r.shard].append(r.slot)
        moved += r.shard != r.grown_shard
        assert r.grown_shard in (r.shard, 40)
    assert sorted(slots) == list(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 3000 / 41 / 2 < moved < 3000 / 41 * 2
    assert {tuple(r) for r in rows} == {tuple(r) for r in shard_report(frame.repartition(7)).collect()}
    assert len({r.shard for r in rows if r.doc_id is None}) == 1
    assert shard_report(frame.limit(0)).count() == 0


def test_weights_set_the_shares(spark):
    rows = assign_shards(spark.range(20_000), "id", [1.0, 3.0]).groupBy("shard").count().collect()
    assert abs({r.shard: r["count"] for r in rows}[1] / 20_000 - 0.75) < 0.02
