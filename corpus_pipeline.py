"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before it kept. All but the last
return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import bpe, decontamination, language_id, minhash, packing, secrets
from blotter.llm.queries import remainder
from blotter.session import fresh_dir
from blotter.sources.tables import read_table

# Below this probability a document has no clear language.
CLEAR_LANGUAGE = 0.5


def keep_clear_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without text, without letters or without a clear language.

    Where no document names its language, nothing can be learned, and all stay.
    """
    model = language_id.train(docs, learn=remainder(5) != 0)
    if not model.languages:
        return docs
    return docs.where(language_id.prediction("text", model)["score"] >= CLEAR_LANGUAGE)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    copies = minhash.near_duplicates(docs, threshold=0.8).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also with other values in it."""
    found = decontamination.contaminated(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts; all documents stay."""
    clean = secrets.redact(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))
    return clean


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, cut into sequences of 4096."""
    return packing.pack(docs, bpe.default_vocabulary("word_bpe_49k.json"), length=4096)


STAGES = [
    ("language", keep_clear_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_texts),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    folder, docs = fresh_dir(spark, "corpus"), read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
