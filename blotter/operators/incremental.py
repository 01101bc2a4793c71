"""Count tables that grow with every arriving export file.

The store is one Parquet table. Each merged file adds the complaint numbers it
brought for the first time, and by how much it raised each count. Both are
written by one job, so a run that fails leaves the store as it was, and merging
the file again counts nothing twice. Earlier files are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.descriptives import descriptive_tables
from blotter.sources.tables import KEY, drop_header_lines

GROUP = ["source_table", "k1", "k2"]
SCHEMA = "key string, source_table string, k1 string, k2 string, n_new long, n_total long, part string, file string"


def stored_rows(store: DataFrame, part: str) -> DataFrame:
    return store.where(F.col("part") == part)


def merge_file(lines: DataFrame, name: str, path: str) -> None:
    """Count the lines of the file ``name`` that no earlier file held.

    ``path`` is the store's folder, which the first call creates. Lines with
    equal complaint numbers are copies, within a file as well as between files.
    """
    spark = lines.sparkSession
    columns = ["cmplnt_fr_dt", "rpt_dt", "cmplnt_fr_tm", "ofns_desc"]
    # An empty append makes the folder readable before the first file is in.
    spark.createDataFrame([], SCHEMA).write.mode("append").parquet(path)
    store = spark.read.schema(SCHEMA).parquet(path)
    seen = stored_rows(store, "key").select(F.col("key").alias(KEY))
    new = drop_header_lines(lines, prune=False).select(KEY, *columns).distinct().join(seen, KEY, "left_anti").checkpoint()

    raised = descriptive_tables(new)
    before = stored_rows(store, "count").groupBy(*GROUP).agg(F.sum("n_new").alias("n_before"))
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in GROUP]
    counts = raised.alias("a").join(before.alias("b"), same, "left").select(
        F.lit(None).cast("string").alias("key"), *(F.col(f"a.{c}") for c in GROUP), F.col("n").alias("n_new"),
        (F.col("n") + F.coalesce("n_before", F.lit(0))).alias("n_total"), F.lit("count").alias("part"))
    keys = new.select(F.col(KEY).alias("key"), F.lit("key").alias("part"))
    rows = counts.unionByName(keys, allowMissingColumns=True).withColumn("file", F.lit(name))
    rows.write.mode("append").parquet(path)


def raised_counts(store: DataFrame) -> DataFrame:
    """By how much each file raised each count, and the count after it."""
    return stored_rows(store, "count").select("file", *GROUP, "n_new", "n_total")
