"""Exact Jaccard join of documents on word shingles with partition signatures (PartEnum).

Two sets of sizes r and s with a Jaccard similarity of at least J differ in at most
(r + s)(1 - J) / (1 + J) shingles.  For each band of sizes this gives a largest difference k.  The domain
of shingle hashes is cut into k + t ranges: then at least t ranges hold the same shingles in both sets,
and a hash of a range's content is a signature that both share.

Signatures only propose groups.  Equal sets are one node from the start.  Sets that share a signature
are tied together when small sketches of them look alike, which leaves families of near copies; the
members of a family are then compared exactly, from their texts.  Large families are compared in
blocks of bounded size, and no table of pairs is ever made: a block returns its components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.components import connected_components
from panelforge.llm.word_hashes import NOT_BLANK, mix, sequence_hashes, word_hashes
from panelforge.session import ensure_checkpoint_dir
from panelforge.sources.tables import read_table

SKETCH_BITS = 128
#: Shingles that one comparison holds at a time, about.
BLOCK_SHINGLES = 1_000_000
#: Texts that one comparison holds at a time, about: it needs a matrix of all of them by all of them.
BLOCK_TEXTS = 2_000
#: Groups by signature up to this size are named by their members, so that equal groups count once.
NAMED_GROUP = 4096
_SEEDS = np.random.default_rng(5).integers(0, 1 << 31, SKETCH_BITS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


@dataclass(frozen=True)
class JaccardRule:
    """Sets of shingles of ``words`` words link when intersection / union >= ``part`` / ``whole``."""

    words: int = 4
    part: int = 85
    whole: int = 100

    def linked(self, common: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
        return self.whole * common >= self.part * (size_a + size_b - common)

    def most_apart(self, size: int) -> int:
        """Shingles in which two linked sets of at most ``size`` can differ."""
        return 2 * size * (self.whole - self.part) // (self.whole + self.part)

    def most_sketch_bits(self) -> float:
        """Bits in which sketches of linked sets differ, seven standard deviations above the mean."""
        p = (1 - self.part / self.whole) / 2
        return SKETCH_BITS * p + 7 * (SKETCH_BITS * p * (1 - p)) ** 0.5


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    for _, words, starts in word_hashes(texts, NOT_BLANK):
        runs = sequence_hashes(words, length)
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            yield np.unique(runs[a : b - length + 1]) if b - a >= length else sequence_hashes(words[a:b], b - a) if b > a else runs[:0]


def set_name(shingles: np.ndarray) -> int:
    """A 64-bit name that only equal sets share."""
    return int(mix(np.array([mix(shingles + np.uint64(7)).sum() + np.uint64(len(shingles))]))[0].astype(np.int64))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit of the smallest hash under each of SKETCH_BITS hash functions, as two integers.

    Sketches of sets of similarity J differ in a share of (1 - J) / 2 of the bits, on average.
    """
    low = np.full(SKETCH_BITS, 0xFFFFFFFF, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(values), 4096):
        low = np.minimum(low, (values[i : i + 4096, None] * _SEEDS).min(axis=0))
    return np.packbits(((low * np.uint32(2654435761)) >> np.uint32(31)).astype(np.uint8)).view(np.int64)


@lru_cache(maxsize=4096)
def _cuts(parts: int) -> np.ndarray:
    return np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)


def size_band(size: int) -> tuple[int, int]:
    """(number, largest size) of the band a set size lies in; each band reaches half as far again."""
    band, top = 0, 6
    while size > top:
        band, top = band + 1, top + max(4, top // 2)
    return band, top


def signatures(shingles: np.ndarray, rule: JaccardRule) -> np.ndarray:
    """Hashes of which any two different linked sets share at least one.

    A set signs for its own band and, if a larger set it could link with lies in the next, for that
    too.  Empty ranges are no sign of likeness.  Only if a set has so many that all ranges it shares
    with another could be empty does it sign for them as well; the other set then does so too.  A set
    so small that one more shingle breaks a link has no signature: it links with equal sets only.
    """
    size, found = len(shingles), []
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles))])
    can_link = size * (rule.whole - rule.part) >= rule.part
    for band, top in {size_band(size), size_band(size * rule.whole // rule.part)} if can_link else ():
        apart = rule.most_apart(top)
        if not apart:
            continue
        spare = 4 + apart // 20
        ends = np.concatenate([[0], np.searchsorted(shingles, _cuts(apart + spare)), [size]])
        content = sums[ends[1:]] - sums[ends[:-1]]
        empty = ends[1:] == ends[:-1]
        place = np.arange(len(content), dtype=np.uint64) + np.uint64(band << 32)
        found.append(mix(content ^ mix(place))[~empty | (empty.sum() >= spare)])
    return np.concatenate(found).astype(np.int64) if found else np.zeros(0, np.int64)


def _describe(rule: JaccardRule):
    @F.arrow_udf("struct<n:int,name:bigint,s0:bigint,s1:bigint>")
    def describe(texts: pa.Array) -> pa.Array:
        rows = [(len(s), set_name(s), *sketch(s).tolist()) if len(s) else (0, None, None, None) for s in shingle_sets(texts, rule.words)]
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["n", "name", "s0", "s1"])

    return describe.asNondeterministic()


def _sign(rule: JaccardRule):
    """Name and signatures of each text's set; of equal sets in one batch, only the first signs."""

    @F.arrow_udf("struct<name:bigint,signatures:array<bigint>>")
    def sign(texts: pa.Array) -> pa.Array:
        names, values, ends, seen = [], [np.zeros(0, np.int64)], [0], set()
        for s in shingle_sets(texts, rule.words):
            names.append(set_name(s) if len(s) else None)
            if len(s) and names[-1] not in seen:
                seen.add(names[-1])
                values.append(signatures(s, rule))
                ends.append(ends[-1] + len(values[-1]))
            else:
                ends.append(ends[-1])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(values)))
        return pa.StructArray.from_arrays([pa.array(names, pa.int64()), lists], names=["name", "signatures"])

    return sign.asNondeterministic()


def shared_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows (signature, name) in order: rows (grp, name) of signatures that different sets share.

    A group is named by a hash of its members, or by its signature once it has too many to hold.
    """

    def rows(names: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        hashed = np.concatenate([[np.uint64(0)], np.cumsum(mix(names.view(np.uint64)))])
        ends = np.append(starts[1:], len(names))
        groups = mix(hashed[ends] - hashed[starts]).view(np.int64)
        keep = np.repeat(ends - starts > 1, ends - starts)
        return pa.record_batch([np.repeat(groups, ends - starts)[keep], names[keep]], names=["grp", "name"])

    def large_group(names: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([np.full(len(names), key), names], names=["grp", "name"])

    key, members, large = None, np.zeros(0, np.int64), False
    for batch in batches:
        signature, name = (batch.column(i).to_numpy() for i in (0, 1))
        if not len(name):
            continue
        if key is not None:
            signature, name = np.concatenate([np.full(len(members), key), signature]), np.concatenate([members, name])
        new = np.append(True, (signature[1:] != signature[:-1]) | (name[1:] != name[:-1]))
        signature, name = signature[new], name[new]
        starts = np.append(np.flatnonzero(np.append(True, signature[1:] != signature[:-1])), len(name))
        if large:
            yield large_group(name[1 : starts[1]])
            if len(starts) == 2:
                members = name[-1:]
                continue
            signature, name, starts = signature[starts[1] :], name[starts[1] :], starts[1:] - starts[1]
        last = starts[-2]
        if last:
            yield rows(name[:last], starts[:-2])
        key, members = signature[-1], name[last:]
        large = len(members) > NAMED_GROUP
        if large:
            yield large_group(members)
            members = members[-1:]
    if len(members) > 1:
        yield rows(members, np.zeros(1, np.int64))


def groups_in_order(batches: Iterator[pa.RecordBatch], least: int = 1) -> Iterator[list[np.ndarray]]:
    """Columns of each run of ``least`` or more rows with an equal first column, across batches."""
    held: list[list[np.ndarray]] = []

    def whole() -> Iterator[list[np.ndarray]]:
        if sum(len(part[0]) for part in held) >= least:
            yield [np.concatenate(c) for c in zip(*held, strict=True)]

    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if not len(columns[0]):
            continue
        starts = np.flatnonzero(np.append(True, columns[0][1:] != columns[0][:-1]))
        ends = np.append(starts[1:], len(columns[0]))
        inner = np.flatnonzero((ends - starts >= least) & (starts > 0) & (ends < len(columns[0])))
        first, last = [c[: ends[0]] for c in columns], [c[starts[-1] :] for c in columns]
        if held and held[-1][0][0] != first[0][0]:
            yield from whole()
            held = []
        held.append(first)
        if len(starts) > 1:
            yield from whole()
            for i in inner.tolist():
                yield [c[starts[i] : ends[i]] for c in columns]
            held = [last]
    if held:
        yield from whole()


def _tie_alike(rule: JaccardRule):
    """From rows (grp, name, s0, s1) in order: edges that tie together the members with like sketches."""
    most = rule.most_sketch_bits()

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, name, *sketches in groups_in_order(batches, 2):
            s0, s1 = (s.view(np.uint64) for s in sketches)
            a, b, waiting = [], [], np.arange(len(name))
            while len(waiting):
                frontier, waiting, root = [waiting[0]], waiting[1:], name[waiting[0]]
                while frontier and len(waiting):
                    at = frontier.pop()
                    near = np.bitwise_count(s0[waiting] ^ s0[at]) + np.bitwise_count(s1[waiting] ^ s1[at]) <= most
                    frontier += waiting[near].tolist()
                    b += name[waiting[near]].tolist()
                    a += [root] * int(near.sum())
                    waiting = waiting[~near]
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return tie


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, by matrix products over shingles that occur more than once."""
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    often = np.bincount(column, minlength=len(values)) > 1
    place = np.cumsum(often) - 1
    row, column = row[often[column]], place[column[often[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    width = max(64, 8_000_000 // len(sets))
    for low in range(0, int(often.sum()), width):
        a, b = np.searchsorted(column, [low, low + width])
        part = np.zeros((len(sets), min(width, int(often.sum()) - low)), np.float32)
        part[row[a:b], column[a:b] - low] = 1
        common += part @ part.T
    return common


def component_labels(linked: np.ndarray) -> np.ndarray:
    """The lowest index that each index reaches in a small symmetric matrix of links."""
    label = np.full(len(linked), -1)
    for root in range(len(linked)):
        if label[root] >= 0:
            continue
        label[root], frontier = root, [root]
        while frontier:
            new = np.flatnonzero(linked[frontier].any(axis=0) & (label < 0))
            label[new], frontier = root, new.tolist()
    return label


def _compare(rule: JaccardRule):
    """Exact links inside each family of one block of texts, as edges to each component's first member."""

    def compare(block: pa.Table) -> pa.Table:
        family, name = (block[c].to_numpy() for c in ("family", "name"))
        sets = list(shingle_sets(block["text"].combine_chunks(), rule.words))
        groups: dict[int, dict[int, int]] = {}
        for i, s in enumerate(sets):
            if len(s) and set_name(s) == name[i]:
                groups.setdefault(int(family[i]), {})[int(name[i])] = i
        a, b = [], []
        for members in groups.values():
            names, own = list(members), [sets[i] for i in members.values()]
            size = np.array([len(s) for s in own])
            label = component_labels(rule.linked(common_counts(own), size[:, None], size[None, :]))
            a += [names[i] for i in label]
            b += names
        edges = pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
        return edges.filter(pa.compute.not_equal(edges["a"], edges["b"]))

    return compare


def _blocks(families: DataFrame) -> DataFrame:
    """Deal (family, rep, name, n) over comparisons (bin, i, j) of at most about BLOCK_SHINGLES shingles and BLOCK_TEXTS texts.

    Small families share bins.  A large family is cut into blocks, and every two blocks meet once.
    """
    room = F.greatest(F.col("n"), F.lit(BLOCK_SHINGLES // BLOCK_TEXTS))
    weights = families.groupBy("family").agg(F.sum(room).alias("weight"))
    total = weights.agg(F.sum("weight")).first()[0] or 0
    cuts = F.ceil(F.col("weight") / (BLOCK_SHINGLES // 2)).cast("int")
    rows = families.join(weights, "family").withColumn("cuts", F.when(F.col("weight") > BLOCK_SHINGLES, cuts).otherwise(1))
    own = F.pmod(F.xxhash64("name"), F.col("cuts")).cast("int")
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
    shared = F.pmod(F.xxhash64("family"), F.lit(total // BLOCK_SHINGLES + 1))
    large = F.col("cuts") > 1
    return rows.select(
        "family", "rep", "name", F.when(large, F.col("family")).otherwise(shared).alias("bin"),
        F.when(large, F.least("own", "other")).otherwise(-1).alias("i"), F.when(large, F.greatest("own", "other")).otherwise(-1).alias("j"),
    )


def _linked_sets(documents: DataFrame, rule: JaccardRule) -> tuple[DataFrame, DataFrame]:
    """(doc_id, text_hash, name, n) of every document, and (name, component, component_id) of every set with an id.

    ``component`` names the sets that links tie together, ``component_id`` is the smallest doc_id of their documents.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    described = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), _describe(rule)(F.col("text")).alias("set"))
    sets = described.select("doc_id", "text_hash", "set.*").checkpoint()
    nodes = sets.where("name is not null and doc_id is not null").groupBy("name").agg(
        F.min("doc_id").alias("rep"), *[F.min(c).alias(c) for c in ("n", "s0", "s1")]
    )
    signed = documents.where("doc_id is not null").select(_sign(rule)(F.col("text")).alias("set"))
    signed = signed.select(F.explode("set.signatures").alias("signature"), F.col("set.name").alias("name"))
    shared = signed.repartition("signature").sortWithinPartitions("signature", "name").mapInArrow(shared_groups, "grp long, name long")
    groups = shared.distinct().join(nodes.select("name", "s0", "s1"), "name").select("grp", "name", "s0", "s1")
    alike = groups.repartition("grp").sortWithinPartitions("grp").mapInArrow(_tie_alike(rule), "a long, b long")
    families = connected_components(alike).select(F.col("node").alias("name"), F.col("component").alias("family"))
    members = _blocks(families.join(nodes.select("rep", "name", "n"), "name").checkpoint())
    texts = members.join(documents.select(F.col("doc_id").alias("rep"), "text"), "rep")
    links = texts.groupBy("bin", "i", "j").applyInArrow(_compare(rule), "a long, b long")
    joined = connected_components(links).withColumnRenamed("node", "name")
    tied = joined.join(nodes.select("name", "rep"), "name").groupBy("component").agg(F.min("rep").alias("smallest"))
    found = nodes.select("name", "rep").join(joined.join(tied, "component"), "name", "left")
    return sets, found.select("name", F.coalesce("component", "name").alias("component"), F.coalesce("smallest", "rep").alias("component_id"))


def shingle_components(documents: DataFrame, rule: JaccardRule = JaccardRule()) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document; see the module for the method.

    A-Z count as a-z, words are runs of anything but blanks.  ``component_id`` is the smallest doc_id
    reachable over links, the document's own included.  A null text or one without words has no
    shingles and its own doc_id.  Rows that repeat a doc_id are compared each by its own text.  A row
    without a doc_id ties no others together; it gets the component of equal texts, or null.
    """
    sets, found = _linked_sets(documents, rule)
    return sets.join(found.select("name", "component_id"), "name", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each_component(documents: DataFrame, rule: JaccardRule = JaccardRule()) -> DataFrame:
    """One document of each component, that with the smallest doc_id; of several such, one by a hash of the text.

    Texts that share a doc_id are told apart.  Documents without words stay, but a row that repeats both id
    and text counts once.  Rows without a doc_id stay.
    """
    sets, found = _linked_sets(documents, rule)
    named = sets.where("doc_id is not null").select("doc_id", "text_hash", "name")
    first = named.join(found, "name").groupBy("component").agg(F.min(F.struct("doc_id", "text_hash")).alias("kept")).select("kept.*")
    kept = first.unionByName(named.where("name is null").select("doc_id", "text_hash")).withColumnRenamed("text_hash", "__text_hash")
    rows = documents.withColumn("__text_hash", F.xxhash64("text")).join(kept, ["doc_id", "__text_hash"], "left_semi")
    rows = rows.dropDuplicates(["doc_id", "__text_hash"]).select(documents.columns)
    return rows.unionByName(documents.where("doc_id is null"))


def run_shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    return shingle_components(read_table(spark, folder, "documents"))
