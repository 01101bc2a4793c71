"""Running complaint counts over lines that arrive as a stream of files.

Lines may arrive in any order and any batches. Header lines are dropped on
arrival. For daily counts, repeated lines count once even across batches:
a streaming de-duplication on the complaint number keeps every number seen so
far in the state store (partitioned by key across executors; use the RocksDB
state store provider at scale), and no watermark is set because arrival order
says nothing about dates.

Each micro-batch appends the counts it changed, tagged with its
``batch_id``. The checkpoint makes a restarted query resume after the last
committed batch, so no line is lost or counted twice; a batch replayed after
a failure produces the same rows for the same ``batch_id`` (its input offsets
and state version are fixed), so a repeated write adds only identical copies.
:func:`latest_counts` reads the table back, keeping each key's value from its
latest batch, which such copies do not change. Nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from blotter.functions import cells
from blotter.functions.rules import Rule
from blotter.sources.tables import KEY, drop_header_lines


def line_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Complaint lines from Parquet files arriving under ``path``, header lines dropped.

    ``path`` may hold wildcards, and what it matches may be files or folders of files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return drop_header_lines(reader.parquet(path), prune=False)


def daily_counts(lines: DataFrame) -> DataFrame:
    """Distinct lines per report date and area (area NULL when missing)."""
    once = lines.dropDuplicates([KEY])
    keyed = once.select(cells.us_date("rpt_dt").alias("report_date"),
                        cells.blank_to_null("boro_nm").alias("area"))
    return (keyed.where(F.col("report_date").isNotNull())
            .groupBy("report_date", "area").agg(F.count(F.lit(1)).alias("n")))


def validity_counts(lines: DataFrame, rules: list[Rule]) -> DataFrame:
    """Cells per column and label over all lines, repeats included."""
    structs = [F.struct(F.lit(r.column).alias("col_name"), r.label().alias("label")) for r in rules]
    return (lines.select(F.inline(F.array(*structs)))
            .groupBy("col_name", "label").agg(F.count(F.lit(1)).alias("n")))


def write_updates(counts: DataFrame, table: str, checkpoint: str,
                  available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Run ``counts`` in update mode, each batch's changed rows into ``table``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("append").partitionBy("batch_id").parquet(table))

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_counts(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """Each key's count from the latest batch that changed it."""
    rows = spark.read.parquet(table)
    return rows.groupBy(*keys).agg(F.max_by("n", "batch_id").cast("bigint").alias("n"))
