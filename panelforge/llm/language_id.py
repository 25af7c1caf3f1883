"""Language identification with error-correcting output codes.

Every language gets a codeword of signs.  For each place of the codewords, one binary classifier
over hashed byte n-grams predicts the sign.  A text gets the language whose codeword costs the least
logistic loss, each place weighing as much as its classifier has proved on rows it was not fitted to;
several places may err before a wrong codeword is nearest.  When two codewords lie almost equally
near, the text is flagged as ambiguous.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.word_hashes import chunks, text_bytes
from panelforge.sources.tables import read_table

UNKNOWN = "und"
FEATURES = 4096
#: Labelled documents of each language that a model is fitted to, about.
SAMPLE_PER_LANGUAGE = 800
#: A text is ambiguous when the runner-up's probability is above this.
AMBIGUOUS = 0.35
_CHUNK_ROWS = 512


def ngram_features(texts: pa.Array):
    """(index of the first text, matrix of unit rows) over byte n-grams of 1 to 3 bytes, in chunks of texts.

    Each n-gram counts in one of FEATURES hashed bins; the counts of a whole text are damped by a
    square root and scaled to length 1.  A null or empty text is a row of zeros.
    """
    flat, bounds = text_bytes(texts)
    for lo, hi in ((i, min(i + _CHUNK_ROWS, b)) for a, b in chunks(bounds) for i in range(a, b, _CHUNK_ROWS)):
        raw = flat[bounds[lo] : bounds[hi]].astype(np.uint32)
        capital = (raw >= 65) & (raw <= 90)
        raw[capital] += 32
        owner = np.repeat(np.arange(hi - lo, dtype=np.int64), np.diff(bounds[lo : hi + 1]))
        counts = np.zeros((hi - lo) * FEATURES, np.float32)
        gram = np.zeros(len(raw), np.uint32)
        for size in range(1, 4):
            gram = (gram[: len(raw) - size + 1] << np.uint32(8)) | raw[size - 1 :]
            if not len(gram):
                break
            bins = ((gram * np.uint32(4) + np.uint32(size)) * np.uint32(2654435761)) >> np.uint32(20)
            same = owner[: len(gram)] == owner[size - 1 :]
            counts += np.bincount((owner[: len(gram)] * FEATURES + bins)[same], minlength=len(counts))
        rows = np.sqrt(counts.reshape(hi - lo, FEATURES))
        yield lo, rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def codewords(classes: int) -> np.ndarray:
    """Signs of shape (classes, places); every two rows differ in about half of the places.

    Up to six classes get every way to split them in two; more get the best of some random codes.
    """
    if classes <= 6:
        splits = range(1, max(2, 1 << (classes - 1)))
        return np.array([[1 if (s << 1 >> c) & 1 else -1 for s in splits] for c in range(classes)], np.float32)
    random = np.random.default_rng(classes)
    places = int(np.ceil(12 * np.log2(classes)))
    options = [np.where(random.random((classes, places)) < 0.5, -1, 1).astype(np.float32) for _ in range(100)]
    return min(options, key=lambda m: (m @ m.T - 2 * places * np.eye(classes)).max())


class LanguageModel:
    """Codewords, one linear classifier for each of their places, and the places' weights."""

    def __init__(self, features: np.ndarray, labels: list[str], steps: int = 200):
        self.languages = sorted(set(labels))
        self.codes = codewords(len(self.languages))
        index = np.array([self.languages.index(x) for x in labels], np.int64)
        signs = self.codes[index]
        check = np.arange(len(labels)) % 5 == 0 if len(labels) >= 50 else np.zeros(len(labels), bool)
        self.weights, self.bias = self._fit(features, signs, index, ~check, steps)
        right = ((features @ self.weights + self.bias) * signs > 0)[check if check.any() else ~check].mean(axis=0)
        self.trust = np.maximum(right - 0.5, 0.01)
        self.trust /= self.trust.mean()

    @staticmethod
    def _fit(x: np.ndarray, signs: np.ndarray, index: np.ndarray, used: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
        """Logistic regressions for all places at once, each language weighing the same, by accelerated descent.

        Rows that are not ``used`` weigh nothing, which spares a copy of the features.
        """
        share = used / np.maximum(np.bincount(index, used), 1)[index]
        share = (share / share.sum())[:, None].astype(np.float32)
        w = previous = np.zeros((x.shape[1] + 1, signs.shape[1]), np.float32)
        for step in range(steps):
            ahead = w + (step / (step + 3)) * (w - previous)
            pull = -signs * share / (1 + np.exp(signs * (x @ ahead[:-1] + ahead[-1])))
            slope = np.vstack([x.T @ pull, pull.sum(axis=0)]) + 1e-5 * ahead
            previous, w = w, ahead - 2 * slope
        return w[:-1], w[-1]

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each row: index of the language, its probability, the runner-up's probability."""
        margins = features @ self.weights + self.bias
        loss = np.stack([(np.logaddexp(0, -code * margins) * self.trust).sum(axis=1) for code in self.codes], axis=1)
        odds = np.exp(loss.min(axis=1, keepdims=True) - loss)
        odds /= odds.sum(axis=1, keepdims=True)
        best = odds.argmax(axis=1)
        top = np.sort(odds, axis=1)
        return best, top[:, -1], top[:, -2] if odds.shape[1] > 1 else np.zeros(len(best))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from fitting: a fifth of all, by a checksum of the id; null ids too."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def fit_language_model(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fit a model to about ``per_language`` labelled documents of each language, chosen by a hash of the id.

    Uses text and lang of rows that are not ``held_out``; None if there are no such rows with text.
    Only features of the chosen rows reach the driver.
    """
    labelled = documents.where(~held_out() & F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.coalesce(*[F.when(F.col("lang") == k, F.lit(min(1.0, per_language / n))) for k, n in counts.items()])
    draw = F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit("language sample")), F.lit(1 << 30)) / float(1 << 30)

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([row.astype(np.float16).tobytes() for _, rows in ngram_features(texts) for row in rows], pa.binary())

    sample = labelled.where(draw < share).select("lang", "doc_id", features(F.col("text")).alias("x")).toArrow()
    if not sample.num_rows:
        return None
    order = pa.compute.sort_indices(sample, [("doc_id", "ascending"), ("lang", "ascending")]).to_pylist()
    x, languages = np.empty((len(order), FEATURES), np.float32), sample["lang"].to_pylist()
    for row, i in enumerate(order):
        x[row] = np.frombuffer(sample["x"][i].as_buffer(), np.float16)
    del sample
    return LanguageModel(x, [languages[i] for i in order])


def has_letter(text: str = "text") -> Column:
    """Whether a text has a letter of any script; a null text has none."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify_language(documents: DataFrame, model: LanguageModel | None, text: str = "text", out: str = "language") -> DataFrame:
    """Add struct ``out`` (lang, score, ambiguous) predicted from the whole text alone.

    A text that is null or has no letter gets lang ``und`` and score 0, as do all texts without a
    model.  All other columns stay as they are.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    if model is None:
        return documents.withColumn(out, unknown)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double,ambiguous:boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores, doubts = [], [], []
        for _, rows in ngram_features(texts):
            best, score, second = shared.value.predict(rows)
            names += [shared.value.languages[i] for i in best]
            scores += score.tolist()
            doubts += (second > AMBIGUOUS).tolist()
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(doubts, pa.bool_())], names=["lang", "score", "ambiguous"]
        )

    guess = predict.asNondeterministic()(F.col(text))
    return documents.withColumn(out, guess).withColumn(out, F.when(has_letter(text), F.col(out)).otherwise(unknown))


def language_report(documents: DataFrame) -> DataFrame:
    """Per document: whether it was held out, the predicted language, its score, and whether it is ambiguous."""
    found = identify_language(documents.select("doc_id", "text"), fit_language_model(documents))
    return found.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.col("language.ambiguous").alias("ambiguous"),
    )


def run_language_report(spark: SparkSession, folder: str) -> DataFrame:
    return language_report(read_table(spark, folder, "documents"))
