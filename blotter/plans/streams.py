"""Streaming jobs over the complaints table, run until the available files are done.

The complaints Parquet files of ``tables_dir`` are the stream's source; new
files matching the table name would be picked up by a running query. The
output table and the checkpoint live under the shared work folder; pass the
same ``out_dir`` again to resume a stopped query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.plans.audit import preset_rules
from blotter.session import fresh_dir
from blotter.sources.tables import read_table
from blotter.streaming import complaints as stream


def _source(spark: SparkSession, tables_dir: str, max_files: int | None):
    schema = read_table(spark, tables_dir, "complaints").schema
    return stream.line_stream(spark, f"{tables_dir.rstrip('/')}/complaints*.parquet", schema, max_files)


def daily_counts_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Running complaint counts per report date and area; repeated lines once."""
    base = out_dir or fresh_dir(spark, "daily_counts_stream")
    counts = stream.daily_counts(_source(spark, tables_dir, max_files))
    q = stream.write_updates(counts, f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    return stream.latest_counts(spark, f"{base}/table", ["report_date", "area"])


def validity_summary_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Running validity counts of the rule preset; repeated lines all counted."""
    base = out_dir or fresh_dir(spark, "validity_summary_stream")
    counts = stream.validity_counts(_source(spark, tables_dir, max_files),
                                    preset_rules(spark, tables_dir))
    q = stream.write_updates(counts, f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    return stream.latest_counts(spark, f"{base}/table", ["col_name", "label"])


# --- DuckDB statements of the same results --------------------------------

DAILY_REPORT_COUNTS_SQL = """
SELECT CAST(strptime(rpt_dt, '%m/%d/%Y') AS DATE) AS report_date,
  CASE WHEN boro_nm <> '' THEN boro_nm END AS area, CAST(count(*) AS BIGINT) AS n
FROM (SELECT DISTINCT * FROM complaints WHERE cmplnt_num <> 'cmplnt_num')
WHERE regexp_full_match(rpt_dt, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
  AND TRY_STRPTIME(rpt_dt, '%m/%d/%Y') IS NOT NULL
GROUP BY ALL"""
