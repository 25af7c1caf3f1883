"""All names, addresses and numbers here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from panelforge.llm.boosted_trees import BoostedTrees
from panelforge.llm.personal_data import apart_from, fit_span_judge, luhn, personal_data_report, strict_spans, training_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def spans_by_hand(text):
    out = []
    for k, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else 0,
                "card": 14 <= len(digits) <= 19 and luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append((m.start(), k, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(s for *_, s in sorted(out))


def card(draw):
    body = "".join(str(draw.randint(0, 9)) for _ in range(15))
    return next(body + c for c in "0123456789" if luhn(body + c))


def test_strict_spans_equal_regular_expressions(spark):
    draw = random.Random(4)
    parts = [*"@.+-() %\n", "a.b", "x@y.zz", "@", "1.2.3.4", "256.1.1.1", "300", "10.0.0.", "+1 (555) 010-2030", "+49.", "é", "\U0001f600", " ", "0007.1.2.3", card(draw), card(draw)[:8], "-12"]
    docs = [(i, "".join(draw.choice(parts) for _ in range(draw.randint(0, 25)))) for i in range(3000)]
    docs += [(9000, None), (9001, ""), (9002, "a" * 200_000 + "@" * 50 + "b.c"), (1, "again"), (1, "again"), (None, "x@y.zz")]
    for _, text in docs:
        if text is not None and len(text) < 1000:
            assert ",".join(f"{k}:{a}:{b}" for a, b, k in strict_spans(text)) == spans_by_hand(text)
    docs = docs[2000:]
    rows = personal_data_report(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert len(rows) == len(docs)
    digest = {i: hashlib.sha256(spans_by_hand(t).encode()).hexdigest() for i, t in docs if i not in (1, 9002)}
    assert all(r.base_sha256 == digest[r.doc_id] for r in rows if r.doc_id in digest)
    assert all(set(spans_by_hand(t).split(",")) <= {*r.spans.split(","), ""} for r, (_, t) in zip(sorted(rows, key=lambda r: r.doc_id or 0), sorted(docs, key=lambda d: d[0] or 0), strict=True) if r.doc_id not in (1, 9002))


def test_loose_forms_are_learnt_from_strict_ones(spark):
    draw, docs = random.Random(6), []
    phone = lambda: f"({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)}"
    for i in range(900):
        kind = i % 3
        docs.append((i, f"words before {['+1 ' + phone(), card(draw), str(draw.randint(10**9, 10**10 - 1))][kind]} and after"))
    docs += [(1000 + i, f"words before 1 {phone()} and after") for i in range(50)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    rows = {r.doc_id: r for r in personal_data_report(frame).collect()}
    assert sum(rows[1000 + i].n_added for i in range(50)) >= 45
    assert sum(rows[i].n_added for i in range(2, 900, 3)) <= 6
    assert fit_span_judge(frame.where("doc_id % 3 = 5")) is None


@pytest.mark.parametrize(("strict", "loose"), [(50, 300), (12, 40)])
def test_loose_forms_are_found_where_they_outnumber_strict_ones(spark, strict, loose):
    draw = random.Random(7)
    phone = lambda: f"({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)}"
    name = lambda: "".join(draw.choice("abcdefgh") for _ in range(6))
    docs = [(i, f"words before +1 {phone()} and {name()}@{name()}.org after") for i in range(strict)]
    docs += [(1000 + i, f"words before 1 {phone()} and {name()} at {name()} dot org after") for i in range(loose)]
    docs += [(5000 + i, f"She was at {name()}. Then {draw.randint(10**9, 10**10 - 1)} came on 2021-03-{draw.randint(10, 28)} 10 of them") for i in range(loose)]
    rows = personal_data_report(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sum(r.n_added for r in rows if 1000 <= r.doc_id < 5000) >= 0.9 * 2 * loose
    assert sum(r.n_added for r in rows if r.doc_id >= 5000) <= 0.02 * loose


def test_trees_learn_an_interaction():
    x = np.random.default_rng(0).random((4000, 4))
    y = (x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)
    trees = BoostedTrees(x[:3000], y[:3000])
    assert ((trees.probability(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95


def test_spans_apart_from_others_and_endless_numbers():
    rng = np.random.default_rng(6)
    spans = lambda n: sorted((int(a), int(a + w), "ip") for a, w in zip(rng.integers(0, 300, n), rng.integers(1, 9, n)))
    for _ in range(50):
        known, others = spans(20), spans(40)
        assert apart_from(known, others) == [s for s in others if not any(a < s[1] and s[0] < b for a, b, _ in known)]
    # Made up: an address whose first part has more zeros than a number may have digits.
    text = f"host {'0' * 5000}.0.0.1 and 1.2.3.{'0' * 5000}256"
    assert [s[2] for s in strict_spans(text)] == ["ip"] and len(list(training_rows(text))) > 0
