"""Descriptive jobs: complaint counts by time, category, area and lag.

Every job de-duplicates repeated lines first (one shuffle on the complaint
number, carrying only the columns the job uses) and then aggregates with a
map-side combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import cells
from blotter.operators import descriptives as D
from blotter.operators import spatial
from blotter.plans.audit import DISTINCT_LINES_SQL as _U
from blotter.session import fresh_dir
from blotter.sources import text
from blotter.sources.tables import read_table, unique_complaint_lines, stored

# Columns the four count tables read.
TABLE_COLUMNS = ["cmplnt_fr_dt", "rpt_dt", "cmplnt_fr_tm", "ofns_desc"]


def counts_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per start year, undated lines as their own group."""
    return D.counts_by_year(unique_complaint_lines(spark, tables_dir, ["cmplnt_fr_dt"]))


def counts_by_hour_minute(spark: SparkSession, tables_dir: str, fold_24: bool = True) -> DataFrame:
    """Lines per start hour and minute, hour 24 folded into 0."""
    return D.counts_by_hour_minute(unique_complaint_lines(spark, tables_dir, ["cmplnt_fr_tm"]),
                                   fold_24=fold_24)


def counts_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per start hour, minutes truncated, hour 24 counted as 0."""
    return D.counts_by_hour(counts_by_hour_minute(spark, tables_dir))


def minute_heaping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares of start times on whole hours, half hours and other minutes."""
    return D.minute_heaping(counts_by_hour_minute(spark, tables_dir))


def counts_by_category_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per category and start year."""
    return D.counts_by_category_year(
        unique_complaint_lines(spark, tables_dir, ["ofns_desc", "cmplnt_fr_dt"]))


def counts_by_year_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per start year and report year."""
    return D.counts_by_year_pair(unique_complaint_lines(spark, tables_dir, ["cmplnt_fr_dt", "rpt_dt"]))


def reporting_lag_histogram(spark: SparkSession, tables_dir: str, min_year: int = 1900) -> DataFrame:
    """Lines per reporting lag in calendar years."""
    return D.reporting_lag_histogram(counts_by_year_pair(spark, tables_dir), min_year)


def century_miscodes(spark: SparkSession, tables_dir: str, gap: int = 100) -> DataFrame:
    """Start and report years exactly a century apart."""
    return D.century_miscodes(counts_by_year_pair(spark, tables_dir), gap)


def category_totals(spark: SparkSession, tables_dir: str, min_year: int = 2006) -> DataFrame:
    """Lines per named category from ``min_year`` on."""
    return D.category_totals(counts_by_category_year(spark, tables_dir), min_year)


def category_shares(spark: SparkSession, tables_dir: str, min_year: int = 2006) -> DataFrame:
    """Each category's share, rank and running share."""
    return D.category_shares(category_totals(spark, tables_dir, min_year))


def top_k_categories(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    """The k largest categories since 2006 with their joint share."""
    return D.top_k_categories(category_shares(spark, tables_dir), k)


def top_category_trends(spark: SparkSession, tables_dir: str, k: int = 6,
                        min_year: int = 2006) -> DataFrame:
    """Yearly counts of the k largest categories."""
    per_year = stored(counts_by_category_year(spark, tables_dir), "category_years")
    top = D.top_k_categories(D.category_shares(D.category_totals(per_year, min_year)), k)
    return D.top_category_trends(per_year, top, min_year)


def category_period_change(spark: SparkSession, tables_dir: str, min_year: int = 2006) -> DataFrame:
    """Change from each category's first to its last year, in percent."""
    return D.category_period_change(counts_by_category_year(spark, tables_dir), min_year)


def counts_by_area_year(spark: SparkSession, tables_dir: str, lo: int = 2005, hi: int = 2015) -> DataFrame:
    """Complete lines per start year and area, the complaint side of the census panel."""
    return D.counts_by_area_year(unique_complaint_lines(spark, tables_dir, ["cmplnt_fr_dt", "boro_nm"]),
                                 read_table(spark, tables_dir, "areas"), lo, hi)


def map_tile_counts(spark: SparkSession, tables_dir: str, zooms: tuple[int, ...] = (11, 13, 16)) -> DataFrame:
    """Lines per web-map tile and start year, for heat maps at several zooms."""
    lines = unique_complaint_lines(spark, tables_dir, ["cmplnt_fr_dt", "latitude", "longitude"])
    points = lines.select(cells.last4_year("cmplnt_fr_dt").alias("year"), cells.as_double("latitude").alias("latitude"),
                          cells.as_double("longitude").alias("longitude"))
    return spatial.tile_counts(points, zooms, by=("year",)).select("zoom", "tile_x", "tile_y", "year", "n")


def descriptive_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The four count tables from one pass, each also written as a text folder.

    The counts are materialised once as Parquet under ``out_dir``; each table
    is then written from there as printed tuples to ``out_dir/<table>``.
    """
    base = out_dir or fresh_dir(spark, "descriptive_tables")
    tables = D.descriptive_tables(unique_complaint_lines(spark, tables_dir, TABLE_COLUMNS))
    tables.write.mode("errorifexists").parquet(f"{base}/_counts")
    counts = spark.read.parquet(f"{base}/_counts")
    for name in text.COUNT_TABLES:
        text.write_count_tuples(counts.where(F.col("source_table") == name), name,
                                f"{base}/{name}")
    return counts


def descriptive_chart_tables(spark: SparkSession, tables_dir: str, k: int = 6,
                             min_year: int = 2006) -> DataFrame:
    """The tables behind the time, category and lag charts, in one long table.

    ``chart`` names the chart; ``series`` and ``x`` its series and axis value;
    ``n`` the count and ``value`` the plotted derived value (log count, share
    or rank). All charts come from one pass over the lines.
    """
    counts = stored(D.descriptive_tables(unique_complaint_lines(spark, tables_dir, TABLE_COLUMNS)), "count_tables")
    year = counts.where("source_table = 'year'").select(
        F.lit("year").alias("chart"), F.lit(None).cast("string").alias("series"),
        F.col("k1").alias("x"), "n", F.log("n").alias("value"))
    hm = counts.where("source_table = 'hour_minute'").select(
        F.col("k1").try_cast("int").alias("hour"), F.col("k2").try_cast("int").alias("minute"), "n")
    hm = hm.select(F.when(F.col("hour") == 24, 0).otherwise(F.col("hour")).alias("hour"), "minute", "n")
    hours = D.counts_by_hour(hm).select(
        F.lit("hour").alias("chart"), F.lit(None).cast("string").alias("series"),
        F.lpad(F.col("hour").cast("string"), 2, "0").alias("x"), "n",
        F.col("rank").cast("double").alias("value"))
    heaping = D.minute_heaping(hm).select(
        F.lit("minute_class").alias("chart"), F.lit(None).cast("string").alias("series"),
        F.col("minute_class").alias("x"), "n", F.col("share").alias("value"))
    cy = counts.where("source_table = 'category_year'").select(
        F.col("k1").alias("category"), F.col("k2").try_cast("int").alias("year"), "n")
    top = D.top_k_categories(D.category_shares(D.category_totals(cy, min_year)), k)
    trends = D.top_category_trends(cy, top, min_year).select(
        F.lit("top_category_trend").alias("chart"), F.col("category").alias("series"),
        F.col("year").cast("string").alias("x"), "n", F.col("rank").cast("double").alias("value"))
    pairs = counts.where("source_table = 'year_pair'").select(
        F.col("k1").try_cast("int").alias("start_year"),
        F.col("k2").try_cast("int").alias("report_year"), "n")
    lag = D.reporting_lag_histogram(pairs).select(
        F.lit("reporting_lag").alias("chart"), F.lit(None).cast("string").alias("series"),
        F.col("lag_years").cast("string").alias("x"), "n", F.col("log_n").alias("value"))
    return year.unionByName(hours).unionByName(heaping).unionByName(trends).unionByName(lag)


# --- DuckDB statements of the same results --------------------------------

_YEAR = "CASE WHEN regexp_matches({c}, '[0-9]{{4}}$') THEN CAST(right({c}, 4) AS INT) END"
_SY = _YEAR.format(c="cmplnt_fr_dt")
_RY = _YEAR.format(c="rpt_dt")

MAP_TILES_SQL = f"""
WITH p AS (SELECT {_SY} AS year, TRY_CAST(latitude AS DOUBLE) AS lat, TRY_CAST(longitude AS DOUBLE) AS lon FROM {_U}
           WHERE regexp_full_match(latitude, '-?[0-9]+([.][0-9]+)?') AND regexp_full_match(longitude, '-?[0-9]+([.][0-9]+)?'))
SELECT CAST(z AS INT) AS zoom, CAST(floor((lon + 180) / 360 * pow(2, z)) AS INT) AS tile_x,
  CAST(floor((1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2 * pow(2, z)) AS INT) AS tile_y,
  year, CAST(count(*) AS BIGINT) AS n
FROM p, (VALUES (11), (13), (16)) zooms(z)
WHERE lat BETWEEN -85 AND 85 AND lon >= -180 AND lon < 180 GROUP BY ALL"""

YEAR_COUNTS_SQL = f"""
SELECT year, CAST(count(*) AS BIGINT) AS n, ln(count(*)) AS log_n
FROM (SELECT {_SY} AS year FROM {_U}) GROUP BY year"""

_HM = """(SELECT CASE WHEN h = 24 THEN 0 ELSE h END AS hour, m AS minute FROM (
  SELECT CASE WHEN cmplnt_fr_tm IS NOT NULL AND cmplnt_fr_tm <> '' AND len(string_split(cmplnt_fr_tm, ':')) >= 3
              THEN TRY_CAST(string_split(cmplnt_fr_tm, ':')[1] AS INT) END AS h,
         CASE WHEN cmplnt_fr_tm IS NOT NULL AND cmplnt_fr_tm <> '' AND len(string_split(cmplnt_fr_tm, ':')) >= 3
              THEN TRY_CAST(string_split(cmplnt_fr_tm, ':')[2] AS INT) END AS m
  FROM """ + _U + "))"

HOUR_MINUTE_COUNTS_SQL = f"""
SELECT hour, minute,
  CASE WHEN hour IS NOT NULL AND minute IS NOT NULL THEN lpad(CAST(hour AS VARCHAR), 2, '0') || ':' || lpad(CAST(minute AS VARCHAR), 2, '0') END AS label,
  CAST(count(*) AS BIGINT) AS n
FROM {_HM} GROUP BY hour, minute"""

HOUR_COUNTS_SQL = f"""
SELECT hour, n, CAST(row_number() OVER (ORDER BY hour) AS INT) AS rank FROM (
  SELECT hour, CAST(count(*) AS BIGINT) AS n FROM {_HM} WHERE hour IS NOT NULL GROUP BY hour)"""

MINUTE_HEAPING_SQL = f"""
SELECT minute_class, n, n / sum(n) OVER () AS share, minutes FROM (
  SELECT CASE WHEN minute = 0 THEN 'Exact Hour (XX:00)' WHEN minute = 30 THEN 'Half-Hour (XX:30)'
              ELSE 'Any Other' END AS minute_class,
         CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT minute) AS INT) AS minutes
  FROM {_HM} WHERE hour IS NOT NULL GROUP BY 1)"""

_CY = f"""(SELECT CASE WHEN y IS NOT NULL AND ofns_desc <> '' THEN ofns_desc END AS category, y AS year
  FROM (SELECT {_SY} AS y, ofns_desc FROM {_U}))"""

CATEGORY_YEAR_COUNTS_SQL = f"SELECT category, year, CAST(count(*) AS BIGINT) AS n FROM {_CY} GROUP BY ALL"

YEAR_PAIR_COUNTS_SQL = f"""
SELECT start_year, report_year, CAST(count(*) AS BIGINT) AS n FROM (
  SELECT {_SY} AS start_year, CASE WHEN {_SY} IS NOT NULL THEN {_RY} END AS report_year FROM {_U})
GROUP BY ALL"""

_PAIRS = f"({YEAR_PAIR_COUNTS_SQL})"

REPORTING_LAG_SQL = f"""
SELECT report_year - start_year AS lag_years, CAST(sum(n) AS BIGINT) AS n, ln(sum(n)) AS log_n
FROM {_PAIRS} WHERE start_year IS NOT NULL AND report_year IS NOT NULL AND start_year > 1900
GROUP BY 1"""

CENTURY_MISCODES_SQL = f"""
SELECT start_year, report_year, n FROM {_PAIRS}
WHERE start_year IS NOT NULL AND report_year IS NOT NULL AND report_year - start_year = 100"""

CATEGORY_TOTALS_SQL = f"""
SELECT category, CAST(count(*) AS BIGINT) AS n FROM {_CY}
WHERE year >= 2006 AND category IS NOT NULL GROUP BY category"""

CATEGORY_SHARES_SQL = f"""
SELECT category, n, total, n / total AS share, CAST(rank AS INT) AS rank,
  sum(n) OVER (ORDER BY rank) / total AS cum_share FROM (
  SELECT category, n, CAST(sum(n) OVER () AS BIGINT) AS total,
         row_number() OVER (ORDER BY n DESC, category) AS rank
  FROM ({CATEGORY_TOTALS_SQL}))"""

TOP_CATEGORIES_SQL = f"SELECT rank, category, n, share, cum_share FROM ({CATEGORY_SHARES_SQL}) WHERE rank <= 6"

TOP_CATEGORY_TRENDS_SQL = f"""
SELECT c.category, c.year, c.n, t.rank FROM ({CATEGORY_YEAR_COUNTS_SQL}) c
JOIN ({TOP_CATEGORIES_SQL}) t ON c.category = t.category WHERE c.year >= 2006"""

CATEGORY_PERIOD_CHANGE_SQL = f"""
SELECT category, min(year) AS first_year, max(year) AS last_year,
  CAST(arg_min(n, year) AS BIGINT) AS n_first, CAST(arg_max(n, year) AS BIGINT) AS n_last,
  (arg_max(n, year) - arg_min(n, year)) / arg_min(n, year) * 100.0 AS change_pct
FROM ({CATEGORY_YEAR_COUNTS_SQL}) WHERE year >= 2006 AND category IS NOT NULL GROUP BY category"""

AREA_YEAR_COUNTS_SQL = f"""
SELECT y AS year, a.area_name AS area, CAST(count(*) AS BIGINT) AS n FROM (
  SELECT TRY_CAST(regexp_extract(cmplnt_fr_dt, '^[^/]*/[^/]*/([0-9]{{4}})', 1) AS INT) AS y, boro_nm
  FROM {_U} WHERE cmplnt_num <> '' AND cmplnt_fr_dt <> '' AND boro_nm <> '') l
JOIN areas a ON upper(trim(l.boro_nm)) = upper(trim(a.area_name))
WHERE y BETWEEN 2005 AND 2015 GROUP BY ALL"""

_ST = "CASE WHEN {c} IS NOT NULL AND {c} <> '' THEN right({c}, 4) END"
_T_OK = "(cmplnt_fr_tm IS NOT NULL AND cmplnt_fr_tm <> '' AND len(string_split(cmplnt_fr_tm, ':')) >= 3)"

DESCRIPTIVE_TABLES_SQL = f"""
WITH l AS (SELECT {_ST.format(c='cmplnt_fr_dt')} AS sy, {_ST.format(c='rpt_dt')} AS ry,
                  cmplnt_fr_tm, ofns_desc FROM {_U})
SELECT source_table, k1, k2, CAST(count(*) AS BIGINT) AS n FROM (
  SELECT 'year' AS source_table, sy AS k1, NULL::VARCHAR AS k2 FROM l
  UNION ALL SELECT 'hour_minute', CASE WHEN {_T_OK} THEN string_split(cmplnt_fr_tm, ':')[1] END,
                   CASE WHEN {_T_OK} THEN string_split(cmplnt_fr_tm, ':')[2] END FROM l
  UNION ALL SELECT 'category_year', CASE WHEN sy IS NOT NULL AND ofns_desc <> '' THEN ofns_desc END, sy FROM l
  UNION ALL SELECT 'year_pair', sy, CASE WHEN sy IS NOT NULL THEN ry END FROM l)
GROUP BY ALL"""
