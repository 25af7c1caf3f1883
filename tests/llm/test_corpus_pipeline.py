from __future__ import annotations

import random

import corpus_pipeline


def test_stages_drop_copies_leaks_and_texts_without_letters(spark, tmp_path, documents_schema):
    draw = random.Random(9)
    prose = lambda n: " ".join(f"w{draw.randint(0, 5000)}" for _ in range(n))
    leak, original = prose(12), prose(80)
    docs = [(i, prose(60), "en", f"s{i % 3}", 1) for i in range(60)]
    docs += [(100 + i, original, "en", "s0", 1) for i in range(5)] + [(110, original + " end", "en", "s1", 1)]
    docs += [(200, f"{prose(30)} {leak.upper()} {prose(9)}", "en", "s1", 1), (201, None, "en", "s1", 0), (202, "12 34", None, "s2", 5)]
    spark.createDataFrame(docs, documents_schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in rows}
    assert not kept & {101, 102, 103, 104, 110, 200, 201, 202} and kept <= {*range(60), 100}
    assert len(kept) > 50 and {r.shard for r in rows} <= set(range(40)) and set(documents_schema.replace(" long", "").replace(" string", "").split(", ")) <= set(rows[0].asDict())


def test_predicted_languages_fill_gaps_and_taken_names_stay(spark, documents_schema):
    docs = [(i, *(("the old house and the garden", "en") if i % 2 else ("das alte Haus und der Garten", "de")), "s", 20) for i in range(80)]
    frame = spark.createDataFrame([*docs, (100, "the garden and the house", None, "s", 20)], documents_schema)
    named = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, frame, "").collect()}
    assert named[100] == "en" and all(named[i] == lang for i, _, lang, *_ in docs)
    dealt = corpus_pipeline.deal_over_shards(spark, frame.selectExpr("*", "'mine' as Shard", "7 as slot"), "")
    assert dealt.columns[-4:] == ["Shard", "slot", "shard_2", "slot_2"] and {(r.Shard, r.slot) for r in dealt.collect()} == {("mine", 7)}


def test_texts_stay_when_no_language_is_labelled(spark, documents_schema):
    docs = [(1, "some words", None, "s0", 10), (2, None, None, "s0", 0), (3, "12 34", None, "s0", 5), (4, "été", None, "s1", 3)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(docs, documents_schema), "")
    assert {r.doc_id for r in kept.collect()} == {1, 4} and kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
