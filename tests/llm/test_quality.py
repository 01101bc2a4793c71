"""Text quality: accuracy on documents that training never saw, the estimated share, and odd rows."""

from __future__ import annotations

import numpy as np

from blotter.llm import quality, queries


def test_held_out_accuracy(spark, medium_dir):
    marks = {r.doc_id: r.quality for r in spark.read.parquet(f"{medium_dir}/labels.parquet").collect()}
    rows = [r for r in queries.document_quality(spark, medium_dir).collect() if r.held_out and r.doc_id in marks]
    good, bad = ([r.score for r in rows if marks[r.doc_id] == mark] for mark in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.99
    assert np.mean(np.array(good) >= 0.3) > 0.98 and np.mean(np.array(bad) < 0.3) > 0.8


def test_share_of_good_texts_is_estimated():
    draw = np.random.default_rng(1)
    for share in (0.3, 0.6, 0.9):
        good, mixed = draw.normal(2, 1, 2000), np.where(draw.random(2000) < share, draw.normal(2, 1, 2000), draw.normal(-2, 1, 2000))
        assert abs(quality.estimated_prior(good, mixed) - share) < 0.08


def test_odd_rows(spark, odd_dir):
    model = quality.train(*(spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("documents", "labels")))
    docs = spark.createDataFrame([(1, None, 5), (1, "", 5), (None, "One plain line.", 5), (2, "$$$ ### !!! " * 50_000, 5)],
                                 "doc_id long, text string, score int")
    rows = quality.score(docs, model).collect()
    assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    assert quality.score(docs.limit(0), model).count() == 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "words"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1), (None, 1)], "doc_id long, quality int")
    assert {r.score for r in quality.score(docs, quality.train(docs, labels)).collect()} == {0.5}
