from __future__ import annotations

import hashlib
import os
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from panelforge.llm import token_alignment
from panelforge.llm.bpe_tokens import VOCABULARY, byte_letters
from panelforge.llm.token_alignment import PIECES, Aligner, TokenAlignment, shared_cuts

FOLDER = os.environ["TOKENIZER_DIR"]
#: Made up for the test: odd blanks, texts that one vocabulary changes, strings of added tokens, long words.
TEXTS = [
    "Alignment of unusual tokenisations, e.g. señor Straße.", "the cat sat on the mat; the cat slept", " ", "  ", "a ", " a", "a\n  b \n c", "x\r y\r\n z }\r ;\r a",
    "<|endoftext|> <s> </s> a", "你好 世界 😀 ok", "a\x00 b", "a▁b ▁ c", "ﬁ ½ ² x", "a\x1c b", "a" * 3000, "qwrtzpsdfg" * 200, "ab " * 50 + "   " * 40, "é x", "",
]


def by_hand(rows):
    """Every link and group from whole texts, without cutting them into words first."""
    a, b = Tokenizer.from_file(f"{FOLDER}/{VOCABULARY}"), SentencePieceProcessor(model_file=f"{FOLDER}/{PIECES}")
    a.encode_special_tokens = True
    letters, out, counts = byte_letters(), [], Counter()
    for doc_id, text in rows:
        found = a.encode(f" {text}", add_special_tokens=False) if text else None
        ids_a, ids_b = (found.ids, b.encode(text)) if text else ([], [])
        spelt_a = [bytes(letters[c] for c in t) for t in found.tokens] if text else []
        spelt_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or not b"".join(spelt_a) == b"".join(spelt_b) == f" {text}".encode():
            out.append((doc_id, [], [], [], []))
            continue
        ends_a, ends_b = np.cumsum([len(x) for x in spelt_a]), np.cumsum([len(x) for x in spelt_b])
        overlap = (ends_a[:, None] - [[len(x)] for x in spelt_a] < ends_b) & (ends_b - [len(x) for x in spelt_b] < ends_a[:, None])
        links = [(ids_a[i], ids_b[j]) for i, j in np.argwhere(overlap)]
        counts.update(links)
        groups, start = [], 0
        for cut in sorted(set(ends_a.tolist()) & set(ends_b.tolist())):
            of_a, of_b = ([str(i) for i, e in zip(ids, ends) if start < e <= cut] for ids, ends in ((ids_a, ends_a), (ids_b, ends_b)))
            groups.append(f"{','.join(of_a)}|{','.join(of_b)}")
            start = cut
        out.append((doc_id, ids_a, ids_b, groups, links))
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return [
        (doc_id, len(x), len(y), len(groups), len(links), sum(counts[i, j] == most[j] for i, j in links), sum(counts[p] for p in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for doc_id, x, y, groups, links in out
    ]


def test_shared_cuts_are_the_common_numbers():
    random = np.random.default_rng(1)
    for _ in range(500):
        a, b = (sorted(random.choice(60, random.integers(0, 30), replace=False).tolist()) for _ in range(2))
        assert [(a[i], b[j]) for i, j in shared_cuts(a, b)] == [(x, x) for x in sorted(set(a) & set(b))]


def test_figures_equal_brute_force(spark):
    rows = [(i, text) for i, text in enumerate([*TEXTS, None, *TEXTS[:2] * 9])] + [(0, "the cat again"), (None, "the cat")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_links int").repartition(5)
    alignment = TokenAlignment(spark, f"{FOLDER}/{VOCABULARY}", f"{FOLDER}/{PIECES}")
    order = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(map(tuple, alignment.figures(docs).collect()), key=order) == sorted(by_hand(rows), key=order)
    assert alignment.figures(docs.limit(0)).count() == 0
    assert alignment.figures(docs.where("text is null")).count() == 1
    groups = {r.doc_id: r.groups for r in docs.where("doc_id between 1 and 40").select("doc_id", alignment.groups("text").alias("groups")).collect()}
    assert [len(g.a) for g in groups[1]].count(1) > 5 and groups[18] == [] and groups[19] is None and groups[11] is None


def test_a_block_is_let_go_before_the_next_one(monkeypatch):
    monkeypatch.setattr(token_alignment, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    with open(f"{FOLDER}/{VOCABULARY}", encoding="utf-8") as a, open(f"{FOLDER}/{PIECES}", "rb") as b:
        sent = SimpleNamespace(value=Aligner(a.read(), b.read()))
    held = []

    def blocks():
        for size in (1, 500, 1):
            held.append(tracemalloc.get_traced_memory()[0])
            yield pa.record_batch({"doc_id": list(range(size)), "text": ["the cat sat on the mat " * 200] * size})

    tracemalloc.start()
    try:
        assert sum(block.num_rows for block in token_alignment._align_blocks(sent)(blocks())) == 505
    finally:
        tracemalloc.stop()
    assert held[2] - held[1] < 500_000


def test_new_pieces_of_text_are_aligned_together(monkeypatch):
    with open(f"{FOLDER}/{VOCABULARY}", encoding="utf-8") as a, open(f"{FOLDER}/{PIECES}", "rb") as b:
        aligner = Aligner(a.read(), b.read())
    calls = []
    monkeypatch.setattr(token_alignment, "shared_cuts", lambda a, b: calls.append(len(a)) or shared_cuts(a, b))
    words = [f"word{i}" for i in range(500)]
    blocks = [pa.record_batch({"doc_id": [1, 2], "text": [" ".join(words), " ".join(reversed(words))]})] * 2
    rows = [token_alignment._align_block(aligner, block, 0)[0].to_pylist() for block in blocks]
    # One call for all different words, and none for those that are remembered.
    assert len(calls) == 1 and rows[0] == rows[1]
    assert rows[0][0]["n_groups"] == rows[0][1]["n_groups"] >= 500
