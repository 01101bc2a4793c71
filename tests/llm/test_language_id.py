"""Language identification: accuracy on rows that training never saw, and odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from blotter.llm import language_id, queries


def test_held_out_accuracy(spark, small_dir):
    langs = dict(map(tuple, spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang").collect()))
    rows = queries.document_languages(spark, small_dir).where("held_out").collect()
    right = sum(r.lang_pred == langs[r.doc_id] for r in rows)
    assert len(rows) > 20 and right / len(rows) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    model = language_id.train(docs)
    odd = spark.createDataFrame([(1, None, "en"), (2, "", "en"), (3, "12 $%", "en"), (None, "ß", "en"), (3, "the " * 90000, "")],
                                "doc_id long, text string, score string")
    rows = {(r.doc_id, r.lang_pred) for r in language_id.identify(odd, model).collect()}
    assert {(1, "und"), (2, "und"), (3, "und"), (3, "en")} <= rows and len(rows) == 5
    assert language_id.identify(odd.limit(0), model).count() == 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "words", None), (2, None, "en")], "doc_id long, text string, lang string")
    model = language_id.train(docs, learn=F.lit(True))
    assert {r.lang_pred for r in language_id.identify(docs, model).collect()} == {"und"}
