"""The stages of the corpus pipeline, each on the documents that the last one kept."""

from __future__ import annotations

import corpus_pipeline
from blotter.llm import secrets


def test_every_stage_takes_effect(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    # Made up for the test: rows that single stages must drop or change, and two that all must keep.
    plain = docs.where("lang = 'en'").orderBy("doc_id").first().text
    item = spark.read.parquet(f"{small_dir}/benchmark.parquet").first().text
    added = [(9001, None), (9002, "12 34 !"), (9003, plain), (9004, f"{item} {item}"),
             (9005, "the key is password = hunter2hunter2 and that is all there is")]
    extra = spark.createDataFrame(added, "doc_id long, text string")
    docs = docs.unionByName(extra, allowMissingColumns=True)
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        path = f"{spark.conf.get('spark.checkpoint.dir')}/pipeline-test-{id(docs)}-{name}"
        stage(spark, docs, small_dir).write.parquet(path)
        after = spark.read.parquet(path)
        if name != "packing":
            assert after.columns == docs.columns and after.schema == docs.schema
            seen[name] = {r.doc_id: r.text for r in after.collect()}
        docs = after
    assert not {9001, 9002} & set(seen["language"]) and {9003, 9004, 9005} <= set(seen["language"])
    assert 9003 not in seen["near_duplicates"] and {9004, 9005} <= set(seen["near_duplicates"])
    assert 9004 not in seen["benchmark"] and 9005 in seen["benchmark"]
    assert set(seen["secrets"]) == set(seen["benchmark"])
    assert seen["secrets"][9005] == "the key is [secret] and that is all there is"
    assert {r.doc_id for r in docs.select("doc_id").distinct().collect()} == set(seen["secrets"])
    assert secrets.find_spans(spark.createDataFrame(list(seen["secrets"].items()), "doc_id long, text string")).where(
        "size(spans) > 0").count() == 0


def test_documents_of_unknown_language_stay(spark):
    docs = spark.createDataFrame([(k, f"Text number {k}.", None) for k in range(5)], "doc_id long, text string, lang string")
    assert corpus_pipeline.keep_clear_languages(spark, docs, "").count() == 5


def test_empty_and_repeated_rows(spark, small_dir):
    docs = spark.createDataFrame([(1, "One two three four five six.", "en"), (1, "One two three four five six.", "en"), (2, None, None)],
                                 "doc_id long, text string, lang string")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), small_dir).count() == 0, name
        stage(spark, docs, small_dir).collect()
