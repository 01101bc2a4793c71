"""The operators with production parameters, applied to whole tables.

Each function takes ``(spark, tables_dir)`` and returns one row per document,
vector or piece, with digests in place of long texts and token lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import (bpe, cover_tree, decontamination, interpolated_lm, language_id, minhash, packing, quality,
                         secrets, substring_dedup, token_counts, token_files)
from blotter.sources.tables import read_table


def remainder(divisor: int, column: str = "doc_id"):
    """Which of ``divisor`` equal parts a document falls into, by a checksum of its id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, one row per piece."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = packing.pack(docs, bpe.default_vocabulary("word_bpe_49k.json"), length=4096, end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "continues")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and where a limit of 2048 tokens cuts it."""
    docs = read_table(spark, tables_dir, "documents")
    counts = token_counts.prefix_token_counts(docs, bpe.default_vocabulary("word_bpe_49k.json"), limit=2048)
    return counts.drop("changes")


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files and report what the files hold."""
    docs = read_table(spark, tables_dir, "documents")
    return token_files.round_trip(docs, bpe.default_vocabulary("byte_bpe_50k.json"), end_id=2)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the credentials in every document."""
    found = secrets.find_spans(read_table(spark, tables_dir, "documents"))
    found = found.withColumn("kinds", F.col("spans.kind"))
    kinds = {k: (F.size("kinds") - F.size(F.array_remove("kinds", i))).cast("long").alias(f"n_{k}")
             for i, k in enumerate(secrets.KINDS)}
    base = F.filter("spans", lambda s: s["kind"] < len(secrets.BASE))
    return found.select("doc_id", *(kinds[k] for k in secrets.BASE),
                        F.sha2(secrets.listing(base).cast("binary"), 256).alias("base_sha256"),
                        secrets.listing(F.col("spans")).alias("spans"),
                        *(kinds[k] for k in secrets.KINDS if k not in secrets.BASE))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is never learned from."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.train(docs, learn=remainder(5) != 0)
    return language_id.identify(docs, model).select(
        "doc_id", (remainder(5) == 0).alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document among those at least 80 % similar."""
    return minhash.near_duplicates(read_table(spark, tables_dir, "documents"), threshold=0.8)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps once runs of 20 words that occur earlier are removed."""
    kept = substring_dedup.remove_repeats(read_table(spark, tables_dir, "documents"), width=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"),
                       F.size("removed").alias("n_intervals"))


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document; a seventh of them is never learned from."""
    scores = interpolated_lm.score_texts(read_table(spark, tables_dir, "documents"), learn=remainder(7) != 2)
    return scores.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the same or other numbers, names and units."""
    return decontamination.contaminated(read_table(spark, tables_dir, "documents"),
                                        read_table(spark, tables_dir, "benchmark"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding among those of its label with a cosine of 0.98 or more."""
    return cover_tree.linked_vectors(read_table(spark, tables_dir, "embeddings"), threshold=0.98)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from trusted good ones; a fifth of the documents is never learned from."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality.train(docs, read_table(spark, tables_dir, "labels"), learn=remainder(5) != 0)
    return quality.score(docs, model).select(
        "doc_id", (remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
