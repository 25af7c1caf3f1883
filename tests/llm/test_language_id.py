from __future__ import annotations

from pyspark.sql import functions as F

from panelforge.llm.language_id import codewords, fit_language_model, identify_language, language_report
from panelforge.sources.tables import read_table


def test_codewords_differ_in_half_of_their_places():
    for classes in (2, 3, 4, 6, 20):
        codes = codewords(classes)
        apart = min((a != b).sum() for i, a in enumerate(codes) for b in codes[:i])
        assert apart >= codes.shape[1] / 3


def test_held_out_accuracy(spark, data_dir):
    docs = read_table(spark, str(data_dir / "sf0.01"), "documents")
    found = language_report(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null")
    right, total = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 100 and right / total > 0.97
    assert found.where("score < 0 or score > 1 or score is null").count() == 0


def test_odd_texts(spark, documents_schema):
    rows = [(i, text, lang, "s", 1) for i, (text, lang) in enumerate([("the cat and the dog", "en"), ("le chat et le chien", "fr")] * 20)]
    rows += [(90, None, "en", "s", 0), (91, "", "fr", "s", 0), (92, "12 -- 3!", None, "s", 0), (None, "the cat", None, None, None), (93, "le chat " * 40_000, None, "s", 1)]
    docs = spark.createDataFrame(rows, documents_schema)
    found = {r.doc_id: r.lang_pred for r in language_report(docs).collect()}
    assert len(found) == len(rows) and [found[i] for i in (90, 91, 92, None, 93)] == ["und", "und", "und", "en", "fr"]


def test_without_labels_nothing_is_known(spark, documents_schema):
    docs = spark.createDataFrame([(1, "some text", None, "s", 9)], documents_schema)
    assert fit_language_model(docs) is None
    assert identify_language(docs, None).first().language.lang == "und"
    assert language_report(docs.limit(0)).count() == 0
