"""Secrets in documents: known formats, and tokens that are too random to be words.

A long token is taken for text in base 16, 32 or 64, whichever its characters allow, and tested for
what random text in that base would show: characters used evenly (chi-squared), as many runs of
low and high characters as chance gives, and no correlation of neighbours.  Its score is the worst of
the three deviations, so random tokens score low.

Short words can pass these tests too.  So each token is also weighed as ordinary text: words, numbers and
signs in a row, with letters as frequent as in English.  A token that is 2^b times as likely in random
text as in ordinary text has b bits of evidence, and ordinary text gets that many with a chance of at most
2^-b.  With these chances as p-values, the limit for all tokens keeps the share of false discoveries
(Benjamini-Hochberg).  Nothing is learnt from the corpus, so a table with a single token has a limit too.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.session import ensure_checkpoint_dir
from panelforge.sources.tables import read_table

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in the order in which spans with the same start are listed: (name, pattern, least length of the group, group).
FORMATS = (
    ("assign", ASSIGNMENT, 12, 1),
    ("access", r"AKIA[A-Z0-9]+", 18, 0),
    ("hex", r"[0-9a-f]{16,}", 16, 0),
)
RANDOM = "random"
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
ALPHABETS = {
    16: "0123456789abcdef",
    32: "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    64: "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
#: Share of reported random tokens that may be ordinary words.
FALSE_DISCOVERIES = 0.05
#: Standard deviations within which nearly all random tokens pass every test.
PASSES = 4
_TOP = 1000
#: Letters in ten thousand of English text, from a to z.
_LETTERS = (820, 150, 280, 430, 1270, 220, 200, 610, 700, 15, 77, 400, 240, 670, 750, 190, 10, 600, 630, 910, 280, 98, 240, 15, 200, 7)
#: Bits of a character of ALPHABETS[64] in ordinary text; a tenth of the letters is taken as evenly spread.
_CHARACTER_BITS = [-log2(0.9 * n / sum(_LETTERS) + 0.1 / 26) for n in _LETTERS] * 2 + [log2(10)] * 10 + [1.0] * 2
#: Pieces of ordinary text: a word, an abbreviation, a number, signs.  Their kind and their end take bits as well.
_PIECE = "[A-Z]?[a-z]+|[A-Z]+|[0-9]+|[+/]+"
_GOES_ON = 0.85
_PIECE_BITS, _NEXT_BITS = log2(5 / (1 - _GOES_ON)), -log2(_GOES_ON)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def pattern_spans(text: Column, pattern: str, least: int = 1, group: int = 0) -> Column:
    """Leftmost matches of ``pattern`` that do not overlap, as array of (start, end, match).

    Positions count code points and the end is exclusive.  Matches whose ``group`` has fewer than
    ``least`` characters are left out after matching.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.expr("cast(array() as array<struct<start:int,end:int,match:string>>)")

    def locate(found: Column) -> Column:
        lengths = F.zip_with(found, F.slice(F.split(text, pattern, -1), 1, F.size(found)), lambda m, gap: F.struct(F.length(gap).alias("gap"), m.alias("match")))

        def add(state: Column, x: Column) -> Column:
            start = state["at"] + x["gap"]
            end = start + F.length(x["match"])
            long_enough = F.length(F.regexp_extract(x["match"], pattern, group)) >= least if group else F.length(x["match"]) >= least
            span = F.array(F.struct(start.alias("start"), end.alias("end"), x["match"].alias("match")))
            return F.struct(end.alias("at"), F.when(long_enough, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

        return F.aggregate(lengths, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])

    return let(matches, lambda found: F.when(F.size(found) > 0, locate(found)).otherwise(none))


def deviation(token: Column, base: int) -> Column:
    """The largest deviation, in standard deviations, of a token from random text in ``base``."""
    characters = F.filter(F.split(token, ""), lambda c: c != "")
    codes = F.transform(characters, lambda c: (F.instr(F.lit(ALPHABETS[base]), c) - 1).cast("double"))
    zero = F.lit(0.0)
    names = ("n", "sum", "squares", "products", "high", "turns", "first", "last")

    def add(s: Column, x: Column) -> Column:
        high, begun = (x >= base / 2).cast("double"), s["n"] > 0
        turned = begun & ((x >= base / 2) != (s["last"] >= base / 2))
        values = (
            s["n"] + 1, s["sum"] + x, s["squares"] + x * x, s["products"] + F.when(begun, s["last"] * x).otherwise(zero),
            s["high"] + high, s["turns"] + turned.cast("double"), F.when(begun, s["first"]).otherwise(x), x,
        )
        return F.struct(*[v.alias(k) for k, v in zip(names, values, strict=True)])

    def uneven(x: Column, n: Column) -> Column:
        counts = F.aggregate(F.array_distinct(x), zero, lambda total, c: total + F.pow(F.size(F.filter(x, lambda y: y == c)), F.lit(2.0)))
        return (counts * base / n - n - (base - 1)) / F.sqrt(2 * (base - 1) * (1 - 1 / n))

    def worst(x: Column, s: Column) -> Column:
        n, mean = s["n"], s["sum"] / s["n"]
        expected = 2 * s["high"] * (n - s["high"]) / n + 1
        spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(1e-9)))
        runs = F.when((s["high"] == 0) | (s["high"] == n), F.sqrt(n) * 2).otherwise(F.abs(s["turns"] + 1 - expected) / spread)
        shared = s["products"] - mean * (2 * s["sum"] - s["first"] - s["last"]) + (n - 1) * mean * mean
        serial = F.abs(shared / F.greatest(s["squares"] - n * mean * mean, F.lit(1e-9)) + 1 / n) * F.sqrt(n)
        return F.greatest(uneven(x, n), runs, serial)

    start = F.struct(*[zero.alias(k) for k in names])
    return let(codes, lambda x: let(F.aggregate(x, start, add), lambda s: worst(x, s)))


def evidence(token: Column, base: Column) -> Column:
    """Bits by which a token is likelier in random text in ``base`` than in ordinary text."""
    costs = F.array(*[F.lit(bits) for bits in _CHARACTER_BITS])
    characters = F.filter(F.split(token, ""), lambda c: c != "")
    spelled = F.aggregate(characters, F.lit(0.0), lambda total, c: total + F.get(costs, F.instr(F.lit(ALPHABETS[64]), c) - 1))
    pieces, length = F.length(F.regexp_replace(token, _PIECE, "x")), F.length(token)
    return spelled + pieces * _PIECE_BITS + (length - pieces) * _NEXT_BITS - length * F.log2(base)


def random_tokens(text: Column) -> Column:
    """Long tokens as array of (start, end, bits): whole bits of evidence, 0 if a test of randomness fails.

    Digits alone are numbers and are left out.
    """
    spans = F.filter(pattern_spans(text, TOKEN), lambda t: t["match"].rlike("[A-Za-z]"))

    def judge(t: Column) -> Column:
        token, lower = F.translate(t["match"], "-_", "+/"), F.lower(t["match"])
        is_hex, is_32 = lower.rlike("^[0-9a-f]+$"), t["match"].rlike("^[A-Z2-7]+$")
        score = F.when(is_hex, deviation(lower, 16)).when(is_32, deviation(token, 32)).otherwise(deviation(token, 64))
        bits = F.least(F.greatest(F.floor(evidence(token, F.when(is_hex, 16).when(is_32, 32).otherwise(64))), F.lit(0)), F.lit(_TOP))
        return F.struct(t["start"].alias("start"), t["end"].alias("end"), F.when(score <= PASSES, bits).otherwise(0).cast("int").alias("bits"))

    return F.transform(spans, judge)


def evidence_limit(tokens: DataFrame, share: float = FALSE_DISCOVERIES) -> int:
    """The fewest bits of a discovery, from the bits of all tokens.

    Of n tokens of ordinary text, at most n / 2^bits are expected to reach the limit; these may be ``share``
    of all that do.  The counts brought here are few: one for each number of bits.
    """
    counts = dict(tokens.groupBy("bits").count().collect())
    limit, reached = _TOP + 1, 0
    for bits in sorted(counts, reverse=True):
        reached += counts[bits]
        if sum(counts.values()) * 2.0**-bits <= share * reached:
            limit = bits
    return limit


def find_secrets(documents: DataFrame, text: str = "text", out: str = "secrets") -> DataFrame:
    """Replace the text of each document by ``out``: array of (start, kind_order, end, kind), sorted.

    Kinds are those of FORMATS and ``random``; a random token that overlaps another secret is not
    listed again.  A null text has none.  All other columns stay as they are.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))

    def listed(spans: Column, order: int, kind: str) -> Column:
        fields = lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("kind_order"), s["end"].alias("end"), F.lit(kind).alias("kind"))
        return F.transform(spans, fields)

    known = F.concat(*[listed(pattern_spans(content, p, least, group), i, kind) for i, (kind, p, least, group) in enumerate(FORMATS)])
    tokens, result = f"__tokens_{out}", [c for c in documents.columns if c not in (text, out)]
    found = documents.select(*result, known.alias(out), random_tokens(content).alias(tokens)).checkpoint()
    limit = evidence_limit(found.select(F.explode(tokens).alias("t")).select("t.bits"))
    free = lambda t: ~F.exists(out, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))
    added = F.filter(tokens, lambda t: (t["bits"] >= limit) & free(t))
    return found.withColumn(out, F.array_sort(F.concat(out, listed(added, len(FORMATS), RANDOM)))).drop(tokens)


def secret_report(documents: DataFrame) -> DataFrame:
    """Per document: secrets of each known format, a digest of their spans, and all spans as text."""
    found = find_secrets(documents.select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] != RANDOM)
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind, *_ in FORMATS],
        F.sha2(written(known).cast("binary"), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
        count(RANDOM),
    )


def run_secret_report(spark: SparkSession, folder: str) -> DataFrame:
    return secret_report(read_table(spark, folder, "documents"))
