"""Export jobs: the typed complaints table, ordered chunk files and text round trips."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import cells
from blotter.operators import descriptives as D
from blotter.operators import ordering
from blotter.session import fresh_dir
from blotter.sources import csv as csv_io
from blotter.sources import text
from blotter.plans.descriptive import TABLE_COLUMNS
from blotter.sources.tables import (COMPLAINT_COLUMNS, KEY, distinct_lines, is_header_line, read_table, table_path,
                                    unique_complaint_lines)

DATE_COLUMNS = ["cmplnt_fr_dt", "cmplnt_to_dt", "rpt_dt"]
TIME_COLUMNS = ["cmplnt_fr_tm", "cmplnt_to_tm"]
CODE_COLUMNS = ["ky_cd", "pd_cd", "addr_pct_cd", "x_coord_cd", "y_coord_cd"]
COORDINATE_COLUMNS = ["latitude", "longitude"]
NINE_DIGITS = r"^[0-9]{9}\z"
LINES_PER_RANGE = 250_000
# More than the years that a report date can have, so each year of a task has its file open.
OPEN_FILES = 150


def typed_columns(lines: DataFrame) -> DataFrame:
    """Typed complaint columns; values that do not parse become NULL."""
    out = []
    for c in COMPLAINT_COLUMNS:
        if c == "lat_lon":
            continue
        if c == KEY:
            out.append(F.col(c).try_cast("bigint").alias(c))
        elif c in DATE_COLUMNS:
            out.append(F.when(cells.us_date_in_range(c, calendar=True), cells.us_date(c)).alias(c))
        elif c in TIME_COLUMNS:
            out.append(cells.clock_seconds(c).alias(c))
        elif c in CODE_COLUMNS:
            out.append(cells.as_int_digits(c).alias(c))
        elif c in COORDINATE_COLUMNS:
            out.append(cells.as_double(c).alias(c))
        else:
            out.append(cells.blank_to_null(c, cells.MISSING_OR_SPACE).alias(c))
    return lines.select(*out)


def quarantine_reason():
    return (F.when(is_header_line(), F.lit("header"))
            .when(~cells.matches(KEY, NINE_DIGITS), F.lit("bad_key")))


def write_by_year(typed: DataFrame, path: str) -> None:
    """Write one folder per report year without first sorting each task's lines by year.

    That sort would hold or spill whole lines. The session's setting is put back afterwards.
    """
    conf, setting = typed.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, str(OPEN_FILES))
    try:
        typed.write.mode("errorifexists").partitionBy("report_year").parquet(path)
    finally:
        conf.set(setting, before)


def _split_complaints(spark: SparkSession, tables_dir: str, out_dir: str | None) -> tuple[DataFrame, DataFrame]:
    """Write the typed and the quarantined lines and return both as written."""
    base = f"{out_dir.rstrip('/')}/run-{uuid.uuid4().hex[:12]}" if out_dir else fresh_dir(spark, "typed_complaints")
    raw = read_table(spark, tables_dir, "complaints").select(*COMPLAINT_COLUMNS)
    reason = quarantine_reason()
    aside = raw.select("*", reason.alias("reason")).where(F.col("reason").isNotNull())
    aside.write.mode("errorifexists").parquet(f"{base}/quarantine")
    # A header line has no number either, so the number alone tells which lines are kept.
    typed = typed_columns(distinct_lines(raw.where(cells.matches(KEY, NINE_DIGITS)))).withColumn("report_year", F.year("rpt_dt"))
    write_by_year(typed, f"{base}/typed")
    # With the schema given, results without any row can be read back too.
    return (spark.read.schema(typed.schema).parquet(f"{base}/typed").drop("report_year"),
            spark.read.schema(aside.schema).parquet(f"{base}/quarantine"))


def typed_complaints(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed, de-duplicated complaints; unkeyable lines are quarantined.

    Writes ``typed`` partitioned by report year and ``quarantine`` with each
    line's reason. A later run into the same ``out_dir`` writes a complete new
    output in a folder of its own and returns that, so it replaces the earlier
    result for its caller without appending to or deleting what others may read.
    """
    return _split_complaints(spark, tables_dir, out_dir)[0]


def quarantined_complaints(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines that the typed table leaves out, whole and with the reason: ``header`` or ``bad_key``."""
    return _split_complaints(spark, tables_dir, out_dir)[1]


def import_complaints(spark: SparkSession, csv_path: str, tables_dir: str) -> DataFrame:
    """Turn a CSV export into the complaints table that all jobs read.

    ``csv_path`` is a file or folder with a header line; every field stays text.
    The table must not exist in ``tables_dir`` yet.
    """
    path = table_path(tables_dir, "complaints")
    csv_io.csv_scan_raw(spark, csv_path).toDF(*COMPLAINT_COLUMNS).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def weekly_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's and category's last four weeks next to the same weeks a year before."""
    return D.weekly_comparison(typed_complaints(spark, tables_dir))


def chunk_export(spark: SparkSession, tables_dir: str, parts: int = 3,
                 out_dir: str | None = None) -> DataFrame:
    """Cut distinct complaints into ``parts`` consecutive chunks by number.

    Chunks 1..parts-1 hold ``floor(n / parts)`` lines and the last the rest.
    Each chunk's full lines are written as gzip-compressed CSV with a header and
    a row index, one folder per chunk.
    """
    base = out_dir or fresh_dir(spark, "chunk_export")
    lines = unique_complaint_lines(spark, tables_dir).withColumn("k", cells.as_long(KEY)) \
        .where(F.col("k").isNotNull())
    # Ranges of a bounded number of lines are sorted in memory, however long the table.
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                 read_table(spark, tables_dir, "complaints").count() // LINES_PER_RANGE)
    # The number of lines comes with each line, so the stored lines aren't read once more to count them.
    numbered = ordering.numbered(lines.withColumn("one", F.lit(1)), ["k"], buckets=ranges, summed="one")
    size = F.floor(F.col("total") / parts)
    chunk = F.when(size == 0, parts).otherwise(F.least(F.lit(parts), F.floor((F.col("position") - 1) / size) + 1))
    out = (numbered.withColumn("chunk", chunk.cast("int"))
           .withColumn("row_index", (F.col("position") - 1 - (F.col("chunk") - 1) * size).cast("bigint")))
    # Positions derive from the checkpointed ranges inside ``numbered``, so
    # recomputing ``out`` for the files and for the result gives the same rows.
    csv_io.write_csv(out.select("chunk", "row_index", *COMPLAINT_COLUMNS)
                     .sortWithinPartitions("chunk", "row_index"),
                     base, index_col="row_index", partition_by=["chunk"], compression="gzip")
    return out.select(KEY, "position", "chunk", "row_index")


def tuple_text_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the four count tables as printed tuples and parse them back."""
    base = out_dir or fresh_dir(spark, "count_tuples")
    counts = D.descriptive_tables(unique_complaint_lines(spark, tables_dir, TABLE_COLUMNS))
    counts.write.mode("errorifexists").parquet(f"{base}/_counts")
    counts = spark.read.parquet(f"{base}/_counts")
    parsed = None
    for name in text.COUNT_TABLES:
        path = f"{base}/{name}"
        text.write_count_tuples(counts.where(F.col("source_table") == name), name, path)
        back = text.read_count_tuples(spark, path, name)
        parsed = back if parsed is None else parsed.unionByName(back)
    return parsed


# --- DuckDB statements of the same results --------------------------------

CHUNK_POSITIONS_SQL = """
WITH k AS (SELECT cmplnt_num, row_number() OVER (ORDER BY CAST(cmplnt_num AS BIGINT)) AS position
           FROM (SELECT DISTINCT cmplnt_num FROM complaints
                 WHERE regexp_full_match(cmplnt_num, '-?[0-9]+'))),
     n AS (SELECT count(*) // 3 AS size FROM k)
SELECT cmplnt_num, CAST(position AS BIGINT) AS position,
  CAST(CASE WHEN size = 0 THEN 3 ELSE least(3, (position - 1) // size + 1) END AS INT) AS chunk,
  CAST(position - 1 - (CASE WHEN size = 0 THEN 2 ELSE least(3, (position - 1) // size + 1) - 1 END) * size AS BIGINT) AS row_index
FROM k, n"""


def _typed_sql(c: str) -> str:
    if c == KEY:
        return f"CAST({c} AS BIGINT) AS {c}"
    if c in DATE_COLUMNS:
        return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
                f"AND TRY_CAST(substr({c}, 7, 4) AS INT) BETWEEN 1901 AND 2017 "
                f"THEN CAST(TRY_STRPTIME({c}, '%m/%d/%Y') AS DATE) END AS {c}")
    if c in TIME_COLUMNS:
        h, m, s = (f"TRY_CAST(substr({c}, {i}, 2) AS INT)" for i in (1, 4, 7))
        return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') AND {h} BETWEEN 0 AND 24 "
                f"AND {m} BETWEEN 0 AND 59 AND {s} BETWEEN 0 AND 59 THEN ({h} % 24) * 3600 + {m} * 60 + {s} END AS {c}")
    if c in CODE_COLUMNS:
        return f"CASE WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS INT) END AS {c}"
    if c in COORDINATE_COLUMNS:
        return f"CASE WHEN regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?') THEN CAST({c} AS DOUBLE) END AS {c}"
    return f"CASE WHEN {c} IN ('', ' ') THEN NULL ELSE {c} END AS {c}"


TYPED_COMPLAINTS_SQL = ("SELECT " + ", ".join(_typed_sql(c) for c in COMPLAINT_COLUMNS if c != "lat_lon")
                        + " FROM (SELECT DISTINCT * FROM complaints WHERE regexp_full_match(cmplnt_num, '[0-9]{9}'))")


QUARANTINED_SQL = f"""
SELECT * FROM (SELECT *, CASE WHEN {' AND '.join(f"{c} IS NOT DISTINCT FROM '{c}'" for c in COMPLAINT_COLUMNS)} THEN 'header'
    WHEN NOT coalesce(regexp_full_match(cmplnt_num, '[0-9]{{9}}'), false) THEN 'bad_key' END AS reason FROM complaints)
WHERE reason IS NOT NULL"""


WEEKLY_COMPARISON_SQL = f"""
WITH t AS (SELECT rpt_dt, boro_nm AS area, ofns_desc AS category, CAST(date_trunc('week', rpt_dt) AS DATE) + 6 AS week_end
           FROM ({TYPED_COMPLAINTS_SQL}) WHERE rpt_dt IS NOT NULL),
w AS (SELECT CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE) AS week_end FROM t),
g AS (SELECT w.week_end, k.area, k.category, count(t.rpt_dt) AS n_week FROM w CROSS JOIN (SELECT DISTINCT area, category FROM t) k
      LEFT JOIN t ON t.week_end = w.week_end AND t.area IS NOT DISTINCT FROM k.area AND t.category IS NOT DISTINCT FROM k.category
      GROUP BY ALL),
r AS (SELECT *, sum(n_week) OVER (PARTITION BY area, category ORDER BY week_end RANGE BETWEEN INTERVAL 21 DAY PRECEDING AND CURRENT ROW) AS recent,
        sum(n_week) OVER (PARTITION BY area, category ORDER BY week_end RANGE BETWEEN INTERVAL 385 DAY PRECEDING AND INTERVAL 364 DAY PRECEDING) AS ago
      FROM g),
y AS (SELECT *, CASE WHEN week_end - 391 >= (SELECT min(rpt_dt) FROM t) THEN ago END AS n_year_ago FROM r)
SELECT week_end, area, category, n_week, CAST(recent AS BIGINT) AS n_4_weeks, CAST(n_year_ago AS BIGINT) AS n_year_ago,
  CASE WHEN n_year_ago > 0 THEN (recent - n_year_ago) / n_year_ago * 100 END AS change_pct FROM y"""
