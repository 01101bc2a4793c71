"""Repeated passages and the language model against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from blotter.llm import interpolated_lm, queries, substring_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def without_repeats(texts: dict[int, str], width: int) -> dict[int, tuple[int, int, str]]:
    seen, out = set(), {}
    for doc in sorted(texts):
        words, gone = WORD.findall(texts[doc]), set()
        for k in range(len(words) - width + 1):
            run = tuple(words[k:k + width])
            if run in seen:
                gone.update(range(k, k + width))
            seen.add(run)
        out[doc] = len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)
    return out


def test_repeats_over_the_whole_table(spark, small_dir):
    texts = dict(map(tuple, spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()))
    rows = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in queries.repeated_passages(spark, small_dir).collect()}
    want = {k: (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for k, (n, gone, kept) in
            without_repeats({k: t or "" for k, t in texts.items()}, 20).items()}
    assert rows == want and sum(gone for _, gone, _ in rows.values()) > 100


def test_repeats_in_odd_rows(spark):
    texts = {1: None, 2: "", 3: "a b c d e f", 4: "x a b c d y a b\tc\x0bd é", 5: "b b b b b b b", 9: "a b c",
             10: "b " * 40000, 11: "q a b c d e"}
    docs = spark.createDataFrame([(k, t, 0) for k, t in texts.items()], "doc_id long, text string, part int")
    rows = {r.doc_id: r for r in substring_dedup.remove_repeats(docs, width=3).collect()}
    want = without_repeats({k: t or "" for k, t in texts.items()}, 3)
    assert {k: (r.n_words, r.n_removed, r.text) for k, r in rows.items()} == want
    assert [tuple(x) for x in rows[11].removed] == [(1, 6)]
    assert substring_dedup.remove_repeats(docs.limit(0)).count() == 0


def tokens(text: str) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["</s>"]


def test_probabilities_over_the_whole_table(spark, small_dir):
    texts = dict(map(tuple, spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()))
    held = {k for k in texts if zlib.crc32(str(k).encode()) % 7 == 2}
    counts = Counter(t for k in texts if k not in held for t in tokens(texts[k]))
    total, rows = sum(counts.values()), queries.document_probabilities(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in held, len(own), total)
        assert r.n_known == sum(counts[t] > 0 for t in own)
        want = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert r.base_score == pytest.approx(want, rel=1e-9)
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_pair_probabilities(spark):
    docs = spark.createDataFrame([(k, "to be or not to be", None) for k in range(30)] + [(90, "to be", "x"), (91, "be to", "x"),
                                 (92, None, ""), (None, "Unseen", "")], "doc_id long, text string, learn string")
    rows = {r.doc_id: r for r in interpolated_lm.score_texts(docs, F.col("doc_id") < 30).collect()}
    assert rows[90].score > rows[91].score and rows[90].base_score == pytest.approx(rows[91].base_score)
    assert rows[92].n_tokens == 1 and rows[None].n_known == 1 and not rows[None].learn
    uniform = interpolated_lm.score_texts(docs, F.lit(False)).collect()
    assert all(r.score == r.base_score == 0 for r in uniform)
    assert interpolated_lm.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_long_words_with_swapped_halves_differ():
    from blotter.llm.word_hash import word_hashes

    a, b = b"x" * 65536 + b"y" * 65536, b"y" * 65536 + b"x" * 65536
    hashes, _ = word_hashes([a + b" " + b, a])
    assert hashes[0] != hashes[1] and hashes[0] == hashes[2]
