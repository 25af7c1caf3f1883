"""Personal data in documents: strict formats, and candidates that boosted trees accept.

E-mail addresses, IP addresses, card and phone numbers in their usual form are always found.  Beyond
them, generous patterns propose spans that may overlap: addresses with the signs spelled out, numbers
without a leading plus or with unusual separators.  Boosted trees judge each by its format and its
surroundings, and per kind a threshold set on held-out spans picks those to report.

There are no labels to learn from, so the corpus labels itself.  Spans in strict form are positive, as
written and rewritten in looser forms at the same place.  Negative are candidates that a rule of their
format refutes, such as a card number with a wrong check digit, and strict spans rewritten so that one
does.  Other candidates may well be what is looked for; nothing is learnt from them.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.boosted_trees import BoostedTrees
from panelforge.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Documents that hold a digit or an @ whose candidates the trees are fitted to, about.
SAMPLE_DOCUMENTS = 20_000
#: Share of held-out candidates above the threshold that must be personal data.
PRECISION = 0.98
#: Weight, in candidates, of the precision over all kinds in that of each kind.
EVIDENCE = 20

_ADDRESS_END = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NAME_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_STRICT = {
    "ip": re.compile(r"[0-9]+(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_LOOSE = {
    "email": re.compile(
        r"[A-Za-z0-9._%+-]{1,64}\x20?(?:@|[(\[]at[)\]]|\x20at\x20)\x20?[A-Za-z0-9-]{1,63}"
        r"(?:\x20?(?:\.|[(\[]dot[)\]]|\x20dot\x20)\x20?[A-Za-z0-9-]{1,63}){1,4}"
    ),
    "ip": re.compile(r"(?<![0-9])[0-9]{1,3}(?:[\x20]?[.,][\x20]?[0-9]{1,3}){3}(?![0-9])"),
    "card": re.compile(r"(?<![0-9])[0-9](?:[\x20./-]?[0-9]){13,18}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9])(?:00|\+)?\(?[0-9](?:[\x20()./-]{0,2}[0-9]){8,14}(?![0-9])"),
}
#: A card number right beside another number, which the pattern for cards in groups would run into.
_SOLID_CARD = re.compile(r"(?<![0-9])[0-9]{14,19}(?![0-9])")
_SENTENCE_END = re.compile(r"\.\x20|\x20\.")
_DATE = re.compile(r"(?:19|20)[0-9]{2}([-/.])[0-9]{1,2}\1[0-9]{1,2}(?![0-9])")
_SPELLED = re.compile(r"[\[(\x20](?:at|dot)[\])\x20]")
_CUES = {
    "email": re.compile(r"(?i)mail|contact|write"),
    "ip": re.compile(r"(?i)\bip\b|host|server|address"),
    "card": re.compile(r"(?i)card|visa|credit|pay"),
    "phone": re.compile(r"(?i)phone|tel|call|fax|mobil"),
}
Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def is_valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(len(p) < 4 and int(p or "0") <= 255 for p in (part.lstrip("0") for part in found.split(".")))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind != "phone" or 10 <= len(digits) <= 15


def strict_spans(text: str) -> list[Span]:
    """Spans (start, end, kind) in strict form, leftmost and without overlap within a kind."""
    found, free = [], 0
    for m in _ADDRESS_END.finditer(text) if "@" in text else ():
        start = free + len(text[free : m.start()].rstrip(_NAME_CHARACTERS))
        free = m.start() + 1
        if start < m.start():
            free = m.end()
            found.append((start, free, "email"))
    for kind, pattern in _STRICT.items():
        if kind != "phone" or "+" in text:
            found += [(*m.span(), kind) for m in pattern.finditer(text) if is_valid(kind, m[0])]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def apart_from(known: list[Span], spans: list[Span]) -> list[Span]:
    """Those ``spans`` that overlap none of ``known``, which are in order of their starts."""
    starts, furthest = [s[0] for s in known], [0, *accumulate((s[1] for s in known), max)]
    return [s for s in spans if furthest[bisect_left(starts, s[1])] <= s[0]]


def candidates(text: str) -> list[Span]:
    """Spans of all generous patterns; they may overlap."""
    kinds = [k for k in KINDS if k != "email" or "@" in text or _SPELLED.search(text)]
    solid = [(*m.span(), "card") for m in _SOLID_CARD.finditer(text)]
    return list(dict.fromkeys(solid + [(*m.span(), kind) for kind in kinds for m in _LOOSE[kind].finditer(text)]))


def features(text: str, start: int, end: int, kind: str) -> list[float]:
    """Format and surroundings of a candidate, without the test that makes strict forms strict."""
    found, before, after = text[start:end], text[max(0, start - 40) : start], text[end : end + 1]
    groups = re.findall("[0-9]+", found)
    digits = "".join(groups)
    return [
        KINDS.index(kind), len(found), len(digits), len(groups), len(groups[0]) if groups else 0, len(groups[-1]) if groups else 0,
        max(map(len, groups), default=0), min(map(len, groups), default=0), len(set(digits)), found.count(" "), found.count("."), found.count("-"),
        "(" in found, luhn(digits) if kind == "card" else 0, max((int(g[:4]) for g in groups), default=0) if kind == "ip" else 0,
        sum(c.isalpha() for c in found), bool(_CUES[kind].search(before)), before[-1:].isalnum(), before[-1:] in "-./_=#", after.isalnum(), after in "-/_=%" and after != "",
    ]


def is_refuted(text: str, start: int, end: int, kind: str) -> bool:
    """Whether a candidate's format shows that it is no personal data of its kind.

    It is part of a longer word, or an address with a part above 255 or across the end of a sentence, a card
    number with a wrong check digit, a date, or a plain number without anything that marks a phone number.
    """
    found, digits = text[start:end], re.sub("[^0-9]", "", text[start:end])
    if text[start - 1 : start].isalnum() or text[end : end + 1].isalnum():
        return True
    if kind == "email":
        return bool(_SENTENCE_END.search(found))
    if kind == "ip":
        return any(int(part) > 255 for part in re.findall("[0-9]+", found))
    if kind == "card":
        return not luhn(digits)
    return not 10 <= len(digits) <= 15 or (found == digits and not found.startswith("00")) or bool(_DATE.match(found))


def looser_forms(kind: str, found: str) -> Iterator[tuple[str, bool]]:
    """Rewritten forms of a span in strict form, and whether each is still personal data."""
    if kind == "email":
        yield found.replace("@", " at ").replace(".", ". "), False
        yield found.replace("@", " at ").replace(".", " dot "), True
        yield found.replace("@", "(at)").replace(".", "(dot)"), True
    elif kind == "ip":
        yield found.replace(".", ". "), True
        yield ".".join(str(int(p.lstrip("0") or "0") + 256) for p in found.split(".")), False
    elif kind == "card":
        digits = re.sub("[^0-9]", "", found)
        yield ".".join(digits[i : i + 4] for i in range(0, len(digits), 4)), True
        yield digits[:-1] + str((int(digits[-1]) + 1) % 10), False
    else:
        number, digits = found.lstrip("+"), re.sub("[^0-9]", "", found)
        yield "00" + number, True
        yield digits, False
        yield (number if number != digits else f"{digits[:-7]} {digits[-7:-4]}-{digits[-4:]}"), True


def training_rows(text: str) -> Iterator[tuple[list[float], bool]]:
    """(features, whether it is personal data) of a text's candidates and of rewritten strict spans."""
    known = strict_spans(text)
    for start, end, kind in apart_from(known, candidates(text)):
        if is_refuted(text, start, end, kind):
            yield features(text, start, end, kind), False
    for a, b, kind in known:
        yield features(text, a, b, kind), True
        for form, personal in looser_forms(kind, text[a:b]):
            around = text[max(0, a - 40) : a] + form + text[b : b + 1]
            for start, end, other in candidates(around):
                if other == kind and end - start >= len(form) - 1:
                    yield features(around, start, end, kind), personal


class SpanJudge:
    """Boosted trees and one threshold for each kind of personal data."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        check = np.arange(len(y)) % 4 == 0
        self.trees = BoostedTrees(x[~check], y[~check])
        p = self.trees.probability(x[check])
        order = np.argsort(-p, kind="stable")
        p, kind, right = p[order], x[check][order, 0], y[check][order]
        overall = np.cumsum(right) / np.arange(1, len(p) + 1)
        last = np.append(p[1:] != p[:-1], True)
        self.thresholds = np.full(len(KINDS), np.inf)
        for k in range(len(KINDS)):
            precision = (np.cumsum(right * (kind == k)) + EVIDENCE * overall) / (np.cumsum(kind == k) + EVIDENCE)
            good = np.flatnonzero((precision >= PRECISION) & last)
            if len(good):
                self.thresholds[k] = max(0.5, p[good[-1]])

    def accept(self, text: str, known: list[Span]) -> list[Span]:
        """Accepted candidates that overlap no known span; of those that overlap, the likelier one."""
        free = apart_from(known, candidates(text))
        if not free:
            return []
        x = np.array([features(text, *s) for s in free], float)
        p, chosen = self.trees.probability(x), []
        for i in np.argsort(-p, kind="stable"):
            a, b, kind = free[i]
            at = bisect_left(chosen, (b,))  # chosen spans never overlap, so only the last one that starts before the end can be in the way
            if p[i] >= self.thresholds[KINDS.index(kind)] and (at == 0 or chosen[at - 1][1] <= a):
                chosen.insert(at, free[i])
        return chosen


def fit_span_judge(documents: DataFrame, text: str = "text", sample: int = SAMPLE_DOCUMENTS) -> SpanJudge | None:
    """Fit a judge to the candidates of about ``sample`` documents with a digit or an @, chosen by a hash of
    the text; None if they hold no personal data or nothing else."""
    telling = documents.select(F.col(text).cast("string").alias("text")).where(F.col("text").rlike("[0-9@]"))
    share = min(1.0, sample / max(1, telling.count()))

    @F.arrow_udf("array<array<double>>")
    def rows(texts: pa.Array) -> pa.Array:
        return pa.array([[[*x, y] for x, y in training_rows(t)] for t in texts.to_pylist()], pa.list_(pa.list_(pa.float64())))

    chosen = telling.where(F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1 << 30)) < share * (1 << 30))
    found = chosen.select(F.explode(rows("text")).alias("row")).toArrow()["row"].to_pylist()
    data = np.array(sorted(found), float)
    if not len(data) or data[:, -1].min() == data[:, -1].max():
        return None
    data = data[np.random.default_rng(0).permutation(len(data))]
    return SpanJudge(data[:, :-1], data[:, -1])


def find_personal_data(documents: DataFrame, judge: SpanJudge | None, text: str = "text", out: str = "personal") -> DataFrame:
    """Add struct ``out`` with ``known`` and ``added`` spans, each an array of (start, end, kind) in order.

    Positions count code points and ends are exclusive.  Without a judge nothing is added.  A null text
    has no spans.  All other columns stay as they are.
    """
    shared = documents.sparkSession.sparkContext.broadcast(judge)
    span = "array<struct<start:int,end:int,kind:string>>"

    @F.arrow_udf(f"struct<known:{span},added:{span}>")
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            content = value.as_py() or ""
            known = strict_spans(content)
            rows.append((known, sorted(shared.value.accept(content, known)) if shared.value else []))
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        columns = [pa.array([[dict(zip(("start", "end", "kind"), s, strict=True)) for s in row[i]] for row in rows], kind) for i in (0, 1)]
        return pa.StructArray.from_arrays(columns, names=["known", "added"])

    return documents.withColumn(out, find.asNondeterministic()(F.col(text).cast("string")))


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Per document: strict spans of each kind, a digest of these, and all spans as text."""
    found = find_personal_data(documents.select("doc_id", "text"), fit_span_judge(documents)).select("doc_id", "personal.*")
    order = lambda spans: F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], F.array_position(F.lit(list(KINDS)), s["kind"]), s["end"], s["kind"].alias("kind"))))
    written = lambda spans: F.array_join(F.transform(order(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(k) for k in KINDS],
        F.sha2(written(F.col("known")).cast("binary"), 256).alias("base_sha256"),
        written(F.concat("known", "added")).alias("spans"),
        F.size("added").cast("long").alias("n_added"),
    )


def run_personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    return personal_data_report(read_table(spark, folder, "documents"))
