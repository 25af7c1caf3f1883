"""Byte-pair tokens of texts, read off an automaton that is built from the vocabulary's merges.

The automaton's arcs are labelled with tokens, and a path through it is a correct tokenisation of the text its
labels spell.  It starts with one state and an arc for each byte.  Each merge ``(u, v)``, in order of
priority, adds one gadget: behind an arc ``u`` there is no arc ``v`` any more, as the two would have been merged,
and wherever an arc ``u`` leaves, an arc ``uv`` now leaves too, which leads to a copy of the state behind ``v``.

All arcs of one label lead to the same state, so a state is named by the token before it.  Fifty thousand
gadgets would make billions of arcs, nearly all of them alike.  The automaton therefore keeps what each gadget
changed: the pair it cut, and the two halves of the token it added.  Whether an arc leaves a state
follows from these tables in a few steps (``Automaton.has_arc``).

Texts are first split into words as byte-level vocabularies do: runs of letters, of digits and of other
signs, each with one blank before it, and runs of blanks.  No merge reaches across two words.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelforge.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
#: Words, and moves of the automaton, that a worker remembers at most; longer words than LONG_WORD are not remembered.
REMEMBERED = 300_000
LONG_WORD = 64
#: Labels are looked up by their first PREFIX bytes; SHORT are the lengths of those that have fewer.
PREFIX = 4
SHORT = tuple(range(1, PREFIX))


#: Classes of the characters that WORDS can tell apart: Latin letters, digits and other numerals, and blanks.
LETTERS, NUMERALS, BLANKS = "A-Za-zªµºÀ-ÖØ-öø-\u02af", "0-9²³¹¼½¾", "\t-\r \x85\xa0\u2028\u2029\u202f\u205f"
WORDS = re.compile(
    rf"'(?:[stmd]|re|ve|ll)| ?[{LETTERS}]+| ?[{NUMERALS}]+| ?[^{BLANKS}{LETTERS}{NUMERALS}]+|[{BLANKS}]+(?![^{BLANKS}])|[{BLANKS}]+"
)
#: Texts with any other character than Latin letters and common signs are split by the vocabulary's own, slower rule.
BEYOND_WORDS = re.compile("[^\\x00-\u02af\u2010-\u205f\u20a0-\u20bf]")


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself where it is printable, else one
    from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Automaton:
    """The automaton of one vocabulary, given as the text of its JSON file."""

    def __init__(self, vocabulary: str):
        content = json.loads(vocabulary)
        model, added = content["model"], content["added_tokens"]
        letters = byte_letters()
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added) or content["normalizer"]:
            raise ValueError("Vocabularies that change texts before they split them are not supported")
        self.added = {t["content"]: t["id"] for t in added}
        labels = {i: bytes(map(letters.__getitem__, t)) for t, i in model["vocab"].items()} | {i: t.encode() for t, i in self.added.items()}
        self.labels = [labels.get(i, b"") for i in range(max(labels) + 1)]
        self.vocabulary = vocabulary
        ids = model["vocab"]
        #: Arcs of the automaton by label: at first the single bytes.
        self.arcs = {labels[i]: i for i in ids.values() if len(labels[i]) == 1}
        self.added_at = dict.fromkeys(self.arcs.values(), -1)
        self.halves: dict[int, tuple[int, int]] = {}
        self.cut: dict[tuple[int, int], int] = {}
        for time, merge in enumerate(model["merges"]):
            u, v = merge if isinstance(merge, list) else merge.split(" ")
            self._add_gadget(time, ids[u], ids[v], ids[u + v])
        #: Lengths of the labels that may follow where a text goes on with these PREFIX bytes, the longest last.
        reach: dict[bytes, set[int]] = {}
        for label in self.arcs:
            if len(label) >= PREFIX:
                start = label[:PREFIX]
                reach.setdefault(start, {n for n in SHORT if start[:n] in self.arcs}).add(len(label))
        self.reach = {start: tuple(sorted(lengths)) for start, lengths in reach.items()}
        self._prepare()

    def _prepare(self) -> None:
        self.known: dict[str, bytes] = {}
        self.moves: dict[tuple[int, int], bool] = {}
        self.specials = re.compile("|".join(re.escape(t) for t in sorted(self.added, key=len, reverse=True)) or "(?!)")
        self.splitter = None

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("known", "moves", "specials", "splitter")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._prepare()

    def _add_gadget(self, time: int, u: int, v: int, merged: int) -> None:
        if merged in self.added_at:
            raise ValueError(f"Two merges make the token {merged}")
        if u in self.added_at and v in self.added_at and self.has_arc(u, v):
            self.cut[u, v] = time
            self.halves[merged] = (u, v)
            self.added_at[merged] = time
            self.arcs[self.labels[merged]] = merged

    def has_arc(self, state: int, token: int) -> bool:
        """Whether an arc ``token`` leaves the state behind the token ``state``.

        The arc is missing if a gadget cut it.  Otherwise the younger of the two tokens is taken back to what it was
        made from: a state to the one it was copied from, as that was just before, and an arc to its
        first half, as that was just after.
        """
        cut, halves, added_at, until = self.cut, self.halves, self.added_at, len(self.added_at) + len(self.cut)
        while True:
            if cut.get((state, token), until) < until:
                return False
            if added_at[token] >= added_at[state]:
                if token not in halves:
                    return True
                until, token = added_at[token] + 1, halves[token][0]
            else:
                until, state = added_at[state], halves[state][1]

    def path(self, word: bytes) -> list[int]:
        """The tokens of the only path whose labels spell ``word``.

        Longer arcs are tried first, of lengths that labels with this beginning have.  Only one path leads to any place
        in the word, so a place from which none goes on is never tried again, and the time is in proportion to the word's length.
        """
        arcs, reach, moves, end = self.arcs, self.reach, self.moves, len(word)
        tokens, tried, dead, place, state = [], [], set(), 0, None
        lengths = reach.get(word[:PREFIX], SHORT)
        left = len(lengths)
        while place < end:
            while left:
                left -= 1
                to = place + lengths[left]
                if to > end:
                    continue
                token = arcs.get(word[place:to])
                if token is not None and to not in dead:
                    if state is None:
                        break
                    move = moves.get((state, token))
                    if move is None:
                        move = moves[state, token] = self.has_arc(state, token)
                    if move:
                        break
            else:
                dead.add(place)
                tokens.pop()
                place, lengths, left = tried.pop()
                state = tokens[-1] if tokens else None
                continue
            tokens.append(token)
            tried.append((place, lengths, left))
            place, state = to, token
            lengths = reach.get(word[place : place + PREFIX], SHORT)
            left = len(lengths)
        return tokens

    def _split(self, text: str) -> Iterable[str]:
        if text.isascii() or not BEYOND_WORDS.search(text):
            return WORDS.findall(text)
        self.splitter = self.splitter or Tokenizer.from_str(self.vocabulary).pre_tokenizer
        return [text[slice(*at)] for _, at in self.splitter.pre_tokenize_str(text)]

    def _word(self, word: str) -> bytes:
        if len(self.moves) >= REMEMBERED:
            self.moves.clear()
        ids = b"".join([i.to_bytes(4, "little") for i in self.path(word.encode())])
        if len(word) <= LONG_WORD:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[word] = ids
        return ids

    def encode(self, text: str, added: bool = True) -> np.ndarray:
        """Token ids of ``text``.  Strings of added tokens stand for these, or are plain text if ``added`` is False."""
        out, start, get = [], 0, self.known.get
        for special in [*(self.specials.finditer(text) if added else ()), None]:
            part = text[start : special.start() if special else None]
            out += [get(word) or self._word(word) for word in self._split(part)]
            if special:
                out.append(np.array([self.added[special[0]]], "<u4").tobytes())
                start = special.end()
        return np.frombuffer(b"".join(out), "<u4")

    def decode(self, ids: Iterable[int]) -> str:
        """The labels of ``ids`` one after another; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, ids)).decode(errors="replace")


class BpeTokens:
    """Token columns by one vocabulary file, which the driver reads and sends to the workers."""

    def __init__(self, spark: SparkSession, vocabulary: str):
        with open(vocabulary, encoding="utf-8") as file:
            sent = spark.sparkContext.broadcast(Automaton(file.read()))

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return pa.array([sent.value.encode(t or "").astype(np.int32) for t in texts.to_pylist()], pa.list_(pa.int32()))

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            return pa.array([None if i is None else sent.value.decode(i) for i in ids.to_pylist()], pa.string())

        @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
        def digest(texts: pa.Array) -> pa.Array:
            rows = []
            for text in texts.to_pylist():
                ids = sent.value.encode(text or "")
                decoded = sent.value.decode(ids.tolist()).encode()
                rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            counts, of_ids, of_text = zip(*rows, strict=True) if rows else ((), (), ())
            parts = [pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())]
            return pa.StructArray.from_arrays(parts, ["n_tokens", "ids_sha256", "decoded_sha256"])

        self._encode, self._decode, self._digest = encode, decode, digest

    def encode(self, text: str | Column) -> Column:
        """Token ids of a text column; none for a null text."""
        return self._encode(text)

    def decode(self, ids: str | Column) -> Column:
        """The text of a column of token ids; null for null."""
        return self._decode(ids)

    def digest(self, text: str | Column) -> Column:
        """Number of tokens, SHA-256 of the ids as little-endian 32-bit integers, and SHA-256 of the decoded text."""
        return self._digest(text)


def token_digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for every row of documents (doc_id, text).

    A null text counts as empty and has no tokens.  Equal and repeated rows each give a row.
    """
    digest = BpeTokens(documents.sparkSession, vocabulary).digest("text")
    return documents.select("doc_id", digest.alias("found")).select("doc_id", "found.*")


def run_token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token digests of the documents of ``folder``; ``tokenizers`` is the folder of vocabularies, by default
    the one that the environment variable TOKENIZER_DIR names."""
    return token_digests(read_table(spark, folder, "documents"), f"{tokenizers or os.environ['TOKENIZER_DIR']}/{VOCABULARY}")
