"""Benchmark text found by the index equals a word-by-word search."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from panelforge.llm.decontamination import PhraseSet, _matches, contamination_report, digest, find_benchmark_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, window):
    out = {}
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item, passage in items:
            terms = words_of(passage)
            for i in range(max(1, len(terms) - window + 1) if terms else 0):
                w = terms[i : i + window]
                for j in range(len(words) - len(w) + 1):
                    if words[j : j + len(w)] == w:
                        hit |= set(range(j, j + len(w)))
                        found.add(str(item))
        out[doc_id] = (len(words), len(hit), len(found), digest(list(found)), bool(hit))
    return out


def test_report_equals_brute_force(spark):
    draw = random.Random(3)
    vocabulary = ["the", "of", "Été", "x1", "naïve", "and", "Straße", "zz", "kilo", "Q"]
    prose = lambda n: draw.choice([" ", ", ", "\n"]).join(draw.choice(vocabulary) for _ in range(n))
    items = [(i, prose(draw.randint(1, 14))) for i in range(12)] + [(12, None), (13, "!!!"), (3, "the of"), (3, "the of")]
    docs = [(i, prose(draw.randint(0, 60))) for i in range(60)]
    docs += [(100 + i, f"{prose(5)} {items[i][1].upper() if i % 2 else items[i][1]} {prose(4)}") for i in range(12)]
    docs += [(200, None), (201, ""), (202, "the"), (203, "the " * 30_000), (203, "the " * 30_000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    rows = contamination_report(frame, spark.createDataFrame(items, "item_id long, text string"), window=5).collect()
    assert len(rows) == len(docs)
    expected = brute_force([d for d in docs if d[0] != 203], items, 5)
    assert {r.doc_id: tuple(r)[1:6] for r in rows if r.doc_id != 203} == expected
    assert {r.n_words for r in rows if r.doc_id == 203} == {30_000}


def test_proximity_and_other_columns(spark):
    docs = spark.createDataFrame([(1, "one two extra three four", "kept")], "doc_id long, text string, found_0 string")
    items = spark.createDataFrame([(7, "one two three four")], "item_id long, text string")
    row = find_benchmark_text(docs, items, window=4, slop=1, out="seen").first()
    assert (row.seen["items"], row.seen.near_items, row.found_0) == ([], ["7"], "kept")


def test_near_matches_equal_brute_force_however_texts_are_batched():
    draw = random.Random(8)
    prose = lambda n: " ".join(draw.choice("abcdefg") for _ in range(n))
    items, texts, slop = [(str(i), prose(draw.randint(2, 7))) for i in range(25)], [prose(draw.randint(0, 14)) for _ in range(60)], 1
    windows = {i: [words_of(t)[j : j + 4] for j in range(max(1, len(words_of(t)) - 3))] for i, t in items}

    def is_near(window, words):
        stands = lambda w, at: w in words[max(0, at - slop) : max(0, at + slop + 1)]
        return any(all(stands(w, s + i) for i, w in enumerate(window)) for s in range(-slop, len(words) + slop))

    expected = [sorted(i for i, ws in windows.items() if any(is_near(w, words_of(t)) for w in ws)) for t in texts]
    for size in (1, 7, 60):
        batches = [pa.array(texts[i : i + size]) for i in range(0, len(texts), size)]
        assert [near for b in batches for *_, near in _matches(b, PhraseSet(items, 4), slop)] == expected


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[:3] for r in contamination_report(docs, items).collect()] == [(1, 2, 0)]
    assert contamination_report(docs.limit(0), items).count() == 0
