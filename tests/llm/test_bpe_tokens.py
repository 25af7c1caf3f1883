from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelforge.llm.bpe_tokens import BEYOND_WORDS, VOCABULARY, WORDS, Automaton, BpeTokens, token_digests

PATH = f"{os.environ['TOKENIZER_DIR']}/{VOCABULARY}"
#: Made up for the test: ties between merges, long runs, odd blanks, letters of many scripts, added tokens inside texts.
TEXTS = [
    "The quick brown fox can't jump; it'll WALK 12345 times…", "a" * 5000, "ab" * 999, "xyzzy" * 50, " " * 200 + "x", "\n\n  \t x \r\n",
    "", "<|endoftext|>a<|endoftext|><|endoftext|> <|endof", "naïve Straße señor", "½²Ⅷ ٣ 1a", "\x1c\x1da\x00b", "你好，世界 🌍🏽 नमस्ते", "é 　 x y",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def automaton():
    with open(PATH, encoding="utf-8") as file:
        return Automaton(file.read())


def test_ids_equal_the_tokenizers_library(automaton, library):
    random = np.random.default_rng(5)
    texts = TEXTS + ["".join(random.choice(list("abcde '."), 300)) for _ in range(50)] + ["".join(map(chr, random.integers(32, 0x3000, 300))) for _ in range(20)]
    for text in texts:
        ids = automaton.encode(text).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert automaton.decode(ids) == library.decode(ids, skip_special_tokens=False) == text


def test_added_tokens_can_be_plain_text(automaton, library):
    library = Tokenizer.from_file(PATH)
    library.encode_special_tokens = True
    assert automaton.encode(TEXTS[7], added=False).tolist() == library.encode(TEXTS[7], add_special_tokens=False).ids


def test_words_are_split_like_the_vocabulary_splits_them(library):
    signs = [chr(c) for c in range(0x2100) if not BEYOND_WORDS.match(chr(c))]
    text = "".join(f"a{c}1{c}!{c} {c} " for c in signs)
    assert WORDS.findall(text) == [text[slice(*at)] for _, at in library.pre_tokenizer.pre_tokenize_str(text)]


def test_every_path_follows_the_merges(automaton):
    """Each word's path equals what merging the pair of highest priority again and again gives."""
    rank = {tuple(automaton.halves[t]): time for t, time in automaton.added_at.items() if t in automaton.halves}
    merged = {pair: t for t, pair in automaton.halves.items()}
    random = np.random.default_rng(9)
    for _ in range(300):
        word = "".join(random.choice(list("aeinrst"), random.integers(1, 15))).encode()
        ids = [automaton.arcs[bytes([b])] for b in word]
        while pairs := [(rank[p], i) for i, p in enumerate(zip(ids, ids[1:])) if p in rank]:
            _, i = min(pairs)
            ids[i : i + 2] = [merged[ids[i], ids[i + 1]]]
        assert automaton.path(word) == ids


def test_columns(spark, library):
    rows = [(i, text, "x") for i, text in enumerate([*TEXTS, None, TEXTS[0], TEXTS[0]])] + [(0, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = sorted(map(tuple, token_digests(docs, PATH).collect()))
    expected = []
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        digest = hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        expected.append((doc_id, len(ids), digest, hashlib.sha256((text or "").encode()).hexdigest()))
    assert found == sorted(expected)
    assert token_digests(docs.limit(0), PATH).count() == 0
    tokens = BpeTokens(spark, PATH)
    back = docs.withColumn("ids", tokens.encode("text")).withColumn("back", tokens.decode("ids"))
    assert back.where(~F.col("back").eqNullSafe(F.coalesce("text", F.lit("")))).count() == 0
