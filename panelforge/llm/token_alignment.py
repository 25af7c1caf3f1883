"""Aligning the tokens of two vocabularies on the same texts.

Both tokenisations of a text spell the same bytes.  Where tokens of both end at the same byte, the text can be cut;
between two cuts lies a group of tokens that only match as a whole.  Cuts are found by divide and conquer
(``shared_cuts``): a common end near the middle, looked up by bisection, splits the tokens into two halves that are treated
alike, and an interval without a common end is a group.

Before a blank that follows a word, both vocabularies always cut.  So texts are taken apart there first, and each
piece of text is tokenised and aligned once per worker, however often it occurs.

Two tokens are linked where their bytes overlap.  How often a pair of ids is linked in the whole corpus is counted in
three steps: tasks write what their blocks of documents hold (``_align_blocks``), Spark adds up the pairs of all blocks, and each
block meets the counts of its own pairs (``_score_block``).  A pair is shuffled once per block, not once per link, so
frequent pairs weigh no more than rare ones.
"""

from __future__ import annotations

import hashlib
import os
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from panelforge.llm.bpe_tokens import VOCABULARY, Automaton
from panelforge.session import new_work_folder
from panelforge.sources.tables import read_table

PIECES = "piece_bpe_32k.model"
#: Pieces of text that a worker remembers at most; those longer than LONG are not remembered.
REMEMBERED = 400_000
LONG = 64
#: Pieces of text that are aligned at once.
AT_ONCE = 2_000
#: Between a word and the blank before the next one.  A blank at the very end stays with its word.
BETWEEN_WORDS = re.compile(r"(?<=\S)(?= [\s\S])")

BLOCK_SCHEMA = """block bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, parts array<int>,
    part_links array<int>, part_ends array<int>, pairs array<bigint>, times array<bigint>"""
RESULT_SCHEMA = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"


def shared_cuts(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """Places in ``a`` and in ``b`` of the numbers that both ascending lists hold, in order."""
    found, spans = [], [(0, len(a), 0, len(b))]
    while spans:
        first, last, low, high = spans.pop()
        middle = left = right = (first + last) // 2
        while first < left or right < last:
            # a[left:right] has been looked at without success; the next one is as near to the middle as there is.
            if right < last and (first == left or right - middle <= middle - left):
                place, right = right, right + 1
            else:
                place = left = left - 1
            at = bisect_left(b, a[place], low, high)
            if at < high and b[at] == a[place]:
                found.append((place, at))
                spans += [(first, left, low, at), (right, last, at + 1, high)]
                break
    return sorted(found)


class Aligner:
    """The tokens of a byte-level vocabulary (A) and of a sentencepiece model (B), aligned."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        self.a, self.piece_model = Automaton(byte_vocabulary), piece_model
        self._prepare()

    def _prepare(self) -> None:
        self.b = SentencePieceProcessor(model_proto=self.piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("Pieces that reach over a blank between words are not supported")
        self.b_labels = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes_a, self.sizes_b = list(map(len, self.a.labels)), list(map(len, self.b_labels))
        #: Each id as text, of A and then of B, followed by the sign within a group and by that at the end of its side.
        self.written = [b"%d%c" % (i, sign) for labels, end in ((self.a.labels, b"|"), (self.b_labels, b";")) for i in range(len(labels)) for sign in (b",", end)]
        self.known: dict[str, tuple] = {}
        self.older: dict[str, tuple] = {}

    def __getstate__(self) -> tuple:
        return self.a, self.piece_model

    def __setstate__(self, state: tuple) -> None:
        self.a, self.piece_model = state
        self._prepare()

    def _tokens(self, parts: list[str]) -> list[tuple[list[int], list[int]] | None]:
        """Ids of A and of B for each of ``parts``, which begin with a blank; None where either vocabulary changes the bytes."""
        spelt_a, spelt_b, found = self.a.labels.__getitem__, self.b_labels.__getitem__, []
        for part, ids_b in zip(parts, self.b.encode([p[1:] for p in parts], num_threads=1), strict=True):
            ids_a = self.a.encode(part, added=False).tolist()
            same = b"".join(map(spelt_a, ids_a)) == b"".join(map(spelt_b, ids_b)) == part.encode()
            found.append((ids_a, ids_b) if same else None)
        return found

    def _ends(self, ids_a: list[int], ids_b: list[int]) -> tuple[list[int], list[int]]:
        return list(accumulate(map(self.sizes_a.__getitem__, ids_a))), list(accumulate(map(self.sizes_b.__getitem__, ids_b)))

    def groups(self, part: str) -> list[tuple[list[int], list[int]]] | None:
        """Groups of ids of ``part``, which begins with a blank; None if either vocabulary changes its bytes."""
        found = self._tokens([part])[0]
        if found is None:
            return None
        (ids_a, ids_b), out, i, j = found, [], 0, 0
        for k, m in shared_cuts(*self._ends(ids_a, ids_b)):
            out.append((ids_a[i : k + 1], ids_b[j : m + 1]))
            i, j = k + 1, m + 1
        return out

    def parts(self, parts: list[str]) -> list[tuple]:
        """What ``_aligned`` finds for each of the pieces of text ``parts``, all different.

        Short pieces are remembered; when there are too many, those go that were not used since the last time.
        """
        out = []
        for start in range(0, len(parts), AT_ONCE):
            found = {p: self.known.get(p) or self.older.get(p) for p in parts[start : start + AT_ONCE]}
            new = [p for p, x in found.items() if not x]
            found.update(zip(new, self._aligned(new), strict=True))
            if len(self.known) >= REMEMBERED:
                self.older, self.known = self.known, {}
            self.known.update((p, x) for p, x in found.items() if len(p) <= LONG)
            out += found.values()
        return out

    def _aligned(self, parts: list[str]) -> list[tuple]:
        """(tokens of A, of B, groups, links as bytes, groups as text) of each piece of text; empty if a vocabulary changes it.

        A link is a number: id of A times size of B, plus id of B.  The pieces are aligned as one text, which is cut between them.
        """
        tokens = self._tokens(parts)
        kept = [x for x in tokens if x]
        if not kept:
            return [()] * len(parts)
        ids_a, ids_b = ([i for x in kept for i in x[side]] for side in (0, 1))
        ends = self._ends(ids_a, ids_b)
        cuts = np.array(shared_cuts(*ends)) + 1
        ids_a, ids_b, ends_a, ends_b = map(np.array, (ids_a, ids_b, *ends))
        # Two tokens overlap in the bytes before each place where either ends.
        places = np.union1d(ends_a, ends_b)
        links = ids_a[np.searchsorted(ends_a, places)] * len(self.b_labels) + ids_b[np.searchsorted(ends_b, places)]
        # Written down, each group has its tokens of A before those of B, and another sign after the last one of either.
        sizes = np.diff(cuts, axis=0, prepend=0)
        written = np.empty(len(ids_a) + len(ids_b), np.int64)
        last_a, last_b = (np.isin(np.arange(len(ids)), cuts[:, side] - 1) for side, ids in ((0, ids_a), (1, ids_b)))
        written[np.arange(len(ids_a)) + np.repeat(cuts[:, 1] - sizes[:, 1], sizes[:, 0])] = 2 * ids_a + last_a
        written[np.arange(len(ids_b)) + np.repeat(cuts[:, 0], sizes[:, 1])] = 2 * (ids_b + len(self.a.labels)) + last_b
        texts = list(map(self.written.__getitem__, written.tolist()))
        n_a, n_b = (np.array([len(x[side]) for x in kept]) for side in (0, 1))
        to_a = np.cumsum(n_a)
        to_text, to_group = to_a + np.cumsum(n_b), np.searchsorted(cuts[:, 0], to_a, "right")
        to_link, links = 8 * np.searchsorted(places, ends_a[to_a - 1], "right"), links.tobytes()
        found, text, link = [], 0, 0
        for a, b, groups, text_end, link_end in zip(*(x.tolist() for x in (n_a, n_b, np.diff(to_group, prepend=0), to_text, to_link)), strict=True):
            found.append((a, b, groups, links[link:link_end], b"".join(texts[text:text_end])))
            text, link = text_end, link_end
        aligned = iter(found)
        return [next(aligned) if x else () for x in tokens]


def _align_blocks(sent):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents (doc_id, text), each batch a block: their figures and pieces of text, then what the pieces hold."""
        for number, batch in enumerate(batches):
            # In a call of its own: nothing of a block is held while the next one is worked on.
            yield from _align_block(sent.value, batch, (TaskContext.get().partitionId() << 32) + number)

    return align


def _align_block(aligner: Aligner, batch: pa.RecordBatch, block: int) -> list[pa.RecordBatch]:
    names = [field.split()[0] for field in BLOCK_SCHEMA.split(",")]
    # Each different piece of text gets a number when it is first met.
    numbers = defaultdict(count().__next__)
    # Texts are taken from the batch one at a time, as a copy of all would double its size.
    texts = (BETWEEN_WORDS.split(f" {t}") if t else [] for t in (t.as_py() for t in batch["text"]))
    places = [np.fromiter(map(numbers.__getitem__, parts), np.int32, len(parts)) for parts in texts]
    if not places:
        return []
    held = aligner.parts(list(numbers))
    figures = np.array([(*x[:3], len(x[3]) // 8, 0) if x else (0, 0, 0, 0, 1) for x in held], np.int64).reshape(-1, 5)
    written, rows = [x[4] if x else b"" for x in held], []
    for doc_id, of_doc in zip(batch["doc_id"].to_pylist(), places, strict=True):
        *found, changed = figures[of_doc].sum(axis=0).tolist()
        if changed or not len(of_doc):
            rows.append((block, doc_id, 0, 0, 0, 0, "", np.empty(0, np.int32)))
        else:
            # Without the sign after the last group.
            groups = hashlib.sha256(b"".join(map(written.__getitem__, of_doc.tolist()))[:-1]).hexdigest()
            rows.append((block, doc_id, *found, groups, of_doc))
    occurrences = np.bincount(np.concatenate([r[7] for r in rows]), minlength=len(held))
    sizes = figures[:, 3]
    pairs, place = np.unique(np.frombuffer(b"".join([x[3] for x in held if x]), np.int64), return_inverse=True)
    times = np.bincount(place, np.repeat(occurrences, sizes), len(pairs)).astype(np.int64)
    of_parts = (place.astype(np.int32), np.cumsum(sizes).astype(np.int32), pairs, times)
    columns = [[*column, None] for column in zip(*rows, strict=True)] + [[None] * len(rows) + [x] for x in of_parts]
    columns[0][-1] = block
    kinds = [pa.int64()] * 6 + [pa.string()] + [pa.list_(pa.int32())] * 3 + [pa.list_(pa.int64())] * 2
    return [pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)]


def _score_block(docs: pa.Table, held: pa.Table) -> pa.Table:
    """Documents of one block with the corpus-wide counts of their links."""
    totals, best, links, ends = (np.array(held[c][0].as_py(), np.int64) for c in ("totals", "best", "part_links", "part_ends"))
    parts = docs["parts"].combine_chunks()

    def summed(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
        running = np.concatenate([[0], np.cumsum(values)])
        return np.diff(running[np.concatenate([[0], ends]).astype(np.int64)])

    places, of_docs = parts.flatten().to_numpy(), np.cumsum(parts.value_lengths().to_numpy())
    best, totals = (pa.array(summed(summed(x[links], ends)[places], of_docs), pa.int64()) for x in (best, totals))
    names = [field.split()[0] for field in RESULT_SCHEMA.split(", ")]
    return pa.table([best if c == "n_best" else totals if c == "count_sum" else docs[c] for c in names], names=names)


class TokenAlignment:
    """Alignment by two vocabulary files, which the driver reads and sends to the workers."""

    def __init__(self, spark: SparkSession, byte_vocabulary: str, piece_model: str):
        with open(byte_vocabulary, encoding="utf-8") as a, open(piece_model, "rb") as b:
            aligner = Aligner(a.read(), b.read())
        self.pieces, self._sent = len(aligner.b_labels), spark.sparkContext.broadcast(aligner)

    def groups(self, text: str | Column) -> Column:
        """Groups of token ids of a text column; null for texts that are null or whose bytes a vocabulary changes."""
        sent = self._sent

        @F.arrow_udf("array<struct<a: array<int>, b: array<int>>>")
        def groups(texts: pa.Array) -> pa.Array:
            out = []
            for text in texts.to_pylist():
                found = [sent.value.groups(p) for p in BETWEEN_WORDS.split(f" {text}")] if text else [] if text == "" else [None]
                out.append(None if None in found else [{"a": a, "b": b} for part in found for a, b in part])
            ids = pa.list_(pa.int32())
            return pa.array(out, pa.list_(pa.struct([("a", ids), ("b", ids)])))

        return groups(text)

    def figures(self, documents: DataFrame) -> DataFrame:
        """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for every row of documents (doc_id, text).

        ``n_best`` counts links whose pair of ids is linked in the corpus as often as any pair with the same id of B,
        ``count_sum`` adds up how often the pairs of all links are linked.  ``groups_sha256`` digests the groups,
        written as ``a1,a2|b1;a3|b2,b3``.  Texts that are null, empty or changed by a vocabulary have no tokens: their numbers
        are 0 and their digest is empty, and they count for nothing in the corpus.
        """
        spark = documents.sparkSession
        path = new_work_folder(spark, "token-alignment")
        documents.select("doc_id", "text").mapInArrow(_align_blocks(self._sent), BLOCK_SCHEMA).write.parquet(path)
        held = spark.read.schema(BLOCK_SCHEMA).parquet(path).where("pairs is not null")
        linked = held.select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "x")).select("block", "place", "x.*")
        totals = linked.groupBy("pairs").agg(F.sum("times").alias("total")).withColumn("b", F.col("pairs") % self.pieces)
        totals = totals.join(totals.groupBy("b").agg(F.max("total").alias("most")), "b")
        counted = linked.join(totals, "pairs").groupBy("block").agg(F.array_sort(F.collect_list(F.struct("place", "total", "most"))).alias("x"))
        counted = counted.select("block", F.col("x.total").alias("totals"), F.transform("x", lambda x: (x.total == x.most).cast("int")).alias("best"))
        none = F.array().cast("array<bigint>")
        held = held.select("block", "part_links", "part_ends").join(counted, "block", "left")
        held = held.withColumns({"totals": F.coalesce("totals", none), "best": F.coalesce("best", none.cast("array<int>"))})
        docs = spark.read.schema(BLOCK_SCHEMA).parquet(path).where("pairs is null").select(
            "block", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "parts"
        )
        return docs.groupBy("block").cogroup(held.groupBy("block")).applyInArrow(_score_block, RESULT_SCHEMA)


def run_token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment figures of the documents of ``folder``; ``tokenizers`` is the folder of vocabularies, by default
    the one that the environment variable TOKENIZER_DIR names."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return TokenAlignment(spark, f"{tokenizers}/{VOCABULARY}", f"{tokenizers}/{PIECES}").figures(read_table(spark, folder, "documents"))
