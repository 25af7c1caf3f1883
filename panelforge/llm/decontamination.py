"""Finding benchmark text in training documents with a positional inverted index.

Every task indexes its own documents: for each benchmark term it keeps the sorted positions
(postings) at which the term stands.  A window of benchmark words is looked up from its rarest term
on: the postings of that term, moved back by the term's place in the window, are the possible starts,
and each further term's postings, moved likewise, thin them out.  With a slop, a term may stand a few
places off, which gives proximity matches.  The index is part of the task, so a lost executor costs
only the tasks it ran, and no text is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.word_hashes import LETTERS_AND_DIGITS, hash_text, word_hashes
from panelforge.sources.tables import read_table

#: Words of one search sent to the tasks; a larger benchmark is searched in several passes.
BATCH_WORDS = 2_000_000
_SHIFT = np.int64(32)


class PhraseSet:
    """The windows of some benchmark items, ready to be looked up in a segment's index.

    An item of fewer than ``window`` words is one shorter window; an item without words has none.
    Equal windows of several items are looked up once.
    """

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        owners: dict[tuple, set[str]] = {}
        for item, text in items:
            words = hash_text(text or "", LETTERS_AND_DIGITS).tolist()
            for i in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(tuple(words[i : i + window]), set()).add(item)
        self.owners = list(owners.values())
        self.terms = np.unique(np.array([w for key in owners for w in key], np.uint64))
        self.lengths = np.array([len(key) for key in owners], np.int64)
        self.places = np.full((len(owners), window), -1, np.int64)
        for row, key in enumerate(owners):
            self.places[row, : len(key)] = np.searchsorted(self.terms, np.array(key, np.uint64))

    def find(self, words: np.ndarray, text_starts: np.ndarray, slop: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start position, window, text) of every match.

        A match is a place for the window at which each of its terms stands, up to ``slop`` places off, in
        one and the same text.
        """
        none = np.zeros(0, np.int64)
        if not len(words) or not len(self.terms):
            return none, none, none
        term = np.searchsorted(self.terms, words).clip(max=len(self.terms) - 1)
        at = np.flatnonzero(self.terms[term] == words)
        postings = np.sort((term[at] << _SHIFT) | at)
        counts = np.bincount(term[at], minlength=len(self.terms))
        rows = np.arange(len(self.lengths))
        held = np.where(self.places >= 0, counts[self.places], np.iinfo(np.int64).max)
        order = np.argsort(held, axis=1, kind="stable")
        found = held[rows, order[:, 0]]
        lists = np.flatnonzero(found > 0)
        window = np.repeat(lists, found[lists])
        rarest = order[window, 0]
        nth = np.arange(len(window)) - np.repeat(np.cumsum(found[lists]) - found[lists], found[lists])
        begin = np.searchsorted(postings, self.places[window, rarest] << _SHIFT)
        anchor = postings[begin + nth] & ((1 << 32) - 1)
        text = np.searchsorted(text_starts, anchor, "right") - 1
        shifts = np.arange(-slop, slop + 1)
        start = (anchor - rarest + shifts[:, None]).ravel()
        window, text = np.tile(window, len(shifts)), np.tile(text, len(shifts))
        for rank in range(self.places.shape[1]):
            place = order[window, rank]
            needed = rank < self.lengths[window]
            term_postings = self.places[window, place] << _SHIFT
            low = term_postings + np.maximum(start + place - slop, text_starts[text])
            high = term_postings + np.minimum(start + place + slop, text_starts[text + 1] - 1)
            hit = postings[np.searchsorted(postings, low).clip(max=len(postings) - 1)]
            keep = ~needed | ((hit >= low) & (hit <= high))
            start, window, text = start[keep], window[keep], text[keep]
        return start, window, text


def _matches(texts: pa.Array, phrases: PhraseSet, slop: int) -> Iterator[tuple[int, list[int], list[str], list[str]]]:
    """(number of words, positions inside exact matches, items matched, items near) of each text."""
    for _, words, starts in word_hashes(texts, LETTERS_AND_DIGITS):
        begin, window, exact_text = phrases.find(words, starts)
        _, near, near_text = phrases.find(words, starts, slop) if slop else (begin, window, exact_text)
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, begin, 1)
        np.add.at(change, begin + phrases.lengths[window], -1)
        covered = np.cumsum(change)[:-1] > 0
        items: list[tuple[set, set]] = [(set(), set()) for _ in range(len(starts) - 1)]
        for t, w in set(zip(exact_text.tolist(), window.tolist(), strict=True)):
            items[t][0].update(phrases.owners[w])
        for t, w in set(zip(near_text.tolist(), near.tolist(), strict=True)):
            items[t][1].update(phrases.owners[w])
        for i, (exact, close) in enumerate(items):
            a, b = starts[i], starts[i + 1]
            yield int(b - a), np.flatnonzero(covered[a:b]).tolist() if exact else [], sorted(exact), sorted(close)


def _search(documents: DataFrame, text: str, items: list[tuple[str, str | None]], window: int, slop: int) -> F.Column:
    phrases = documents.sparkSession.sparkContext.broadcast(PhraseSet(items, window))

    @F.arrow_udf("struct<n_words:bigint,hits:array<bigint>,items:array<string>,near_items:array<string>>")
    def search(texts: pa.Array) -> pa.Array:
        columns = list(zip(*_matches(texts, phrases.value, slop), strict=True)) or [[], [], [], []]
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.string())]
        names = ["n_words", "hits", "items", "near_items"]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return search.asNondeterministic()(F.col(text).cast("string"))


def find_benchmark_text(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", window: int = 10, slop: int = 0, out: str = "found"
) -> DataFrame:
    """Add struct ``out`` to each document: its words, the words inside a benchmark window, the items.

    ``benchmark`` has item_id and text.  ``hits`` are the positions of words inside an exact window,
    ``items`` the items with such a window, ``near_items`` those with a window whose words all stand
    within ``slop`` places of their own.  A null or empty text has no words and no items; an item
    without words matches nothing; repeated items count once.  All other columns stay as they are.

    The benchmark is read in batches of BATCH_WORDS words and the documents are searched once for each,
    so what a task holds is bounded whatever the benchmark's size.
    """
    batches: list[list[tuple[str, str | None]]] = [[]]
    room = BATCH_WORDS
    for item, passage in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("item_id is not null").toLocalIterator():
        size = len(passage or "") // 2 + 1
        if size > room and batches[-1]:
            batches.append([])
            room = BATCH_WORDS
        batches[-1].append((item, passage))
        room -= size
    parts = [f"{out}_{i}" for i in range(len(batches))] if len(batches) > 1 else [out]
    for part, items in zip(parts, batches, strict=True):
        documents = documents.withColumn(part, _search(documents, text, items, window, slop))
    if len(parts) == 1:
        return documents
    union = lambda name: F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(p)[name] for p in parts]))))
    merged = F.struct(F.col(parts[0])["n_words"].alias("n_words"), *[union(n).alias(n) for n in ("hits", "items", "near_items")])
    return documents.withColumn(out, merged).drop(*parts)


def contamination_report(documents: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 2) -> DataFrame:
    """Per document: words, words inside benchmark windows, matching items and their digest."""
    found = find_benchmark_text(documents.select("doc_id", "text"), benchmark, window=window, slop=slop)
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        F.size("found.hits").cast("long").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items").cast("binary"), 256).alias("items_sha256"),
        (F.size("found.hits") > 0).alias("contaminated"),
        F.size("found.near_items").cast("long").alias("n_near_items"),
    )


def digest(items: list[str]) -> str:
    """The digest that ``contamination_report`` gives for these items."""
    return hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()


def run_contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    return contamination_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
