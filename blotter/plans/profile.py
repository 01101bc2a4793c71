"""Profiling jobs: keys, domains, frequencies, extremes and known anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import dependencies
from blotter.operators import profiling as P
from blotter.operators import spellings
from blotter.plans.audit import DISTINCT_LINES_SQL as _U
from blotter.plans.audit import NON_HEADER_LINES_SQL as _L
from blotter.sources.tables import COMPLAINT_COLUMNS, complaint_lines, stored, unique_complaint_lines

# Columns whose domains the study reviews.
DOMAIN_COLUMNS = ["ofns_desc", "law_cat_cd", "crm_atpt_cptd_cd", "juris_desc", "boro_nm",
                  "loc_of_occur_desc", "prem_typ_desc"]
# Columns that hold numeric codes or coordinates.
NUMERIC_CODE_COLUMNS = ["cmplnt_num", "ky_cd", "pd_cd", "addr_pct_cd", "x_coord_cd",
                        "y_coord_cd", "latitude", "longitude"]
# Columns whose values are texts, chosen from a list or written by hand.
TEXT_COLUMNS = ["ofns_desc", "pd_desc", "crm_atpt_cptd_cd", "law_cat_cd", "juris_desc", "boro_nm", "loc_of_occur_desc",
                "prem_typ_desc", "parks_nm", "hadevelopt"]
# Columns among which rules are searched.
CODED_COLUMNS = ["ky_cd", "pd_cd", "addr_pct_cd", *TEXT_COLUMNS]


def key_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do complaint numbers identify lines? Counts of lines, keys and conflicts."""
    return P.key_uniqueness(complaint_lines(spark, tables_dir))


def missing_value_rows(spark: SparkSession, tables_dir: str, column: str = "ofns_desc",
                       tokens: tuple = (None, "", " ")) -> DataFrame:
    """Distinct lines whose chosen column is missing."""
    lines = unique_complaint_lines(spark, tables_dir, list(P.SHOWN_COLUMNS) + [column])
    return P.missing_value_rows(lines, column, tokens)


def distinct_values(spark: SparkSession, tables_dir: str,
                    columns: list[str] | None = None) -> DataFrame:
    """Distinct exact values of the chosen columns."""
    return P.distinct_values(complaint_lines(spark, tables_dir), columns or DOMAIN_COLUMNS)


def value_frequencies(spark: SparkSession, tables_dir: str, columns: list[str] | None = None,
                      keep_missing: bool = True) -> DataFrame:
    """Lines per value of the chosen columns, with shares of all lines."""
    return P.value_frequencies(complaint_lines(spark, tables_dir), columns or DOMAIN_COLUMNS,
                               keep_missing)


def conditional_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Premises types of complaints naming a park or a housing development."""
    return P.conditional_frequencies(complaint_lines(spark, tables_dir))


def coordinate_co_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One coordinate tabulated where its partner is missing."""
    return P.coordinate_co_missing(complaint_lines(spark, tables_dir))


def column_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest and largest values of the numeric-coded columns."""
    return P.column_extremes(complaint_lines(spark, tables_dir), NUMERIC_CODE_COLUMNS)


def date_year_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest year of each date column, impossible ones included."""
    return P.year_extremes(complaint_lines(spark, tables_dir), ["cmplnt_fr_dt", "cmplnt_to_dt", "rpt_dt"])


def code_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fine offense code's distinct parent codes."""
    return P.code_mapping(unique_complaint_lines(spark, tables_dir, ["pd_cd", "ky_cd"]))


def date_time_component_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct date and time part texts with line counts."""
    return P.component_domains(unique_complaint_lines(
        spark, tables_dir, ["cmplnt_fr_dt", "cmplnt_to_dt", "rpt_dt", "cmplnt_fr_tm", "cmplnt_to_tm"]))


def late_reports(spark: SparkSession, tables_dir: str, years: int = 2) -> DataFrame:
    """Complaints reported more than ``years`` calendar years after the start."""
    return P.late_reports(unique_complaint_lines(spark, tables_dir, ["cmplnt_fr_dt", "rpt_dt"]), years)


def reversed_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaints whose end date is before their start date."""
    return P.reversed_intervals(unique_complaint_lines(spark, tables_dir, ["cmplnt_fr_dt", "cmplnt_to_dt"]))


def anomaly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of six known kinds of bad lines."""
    return P.anomaly_counts(unique_complaint_lines(
        spark, tables_dir, ["cmplnt_fr_dt", "cmplnt_to_dt", "rpt_dt", "cmplnt_fr_tm", "pd_cd", "ky_cd"]))


def missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL, empty and single-space cells of every column; repeated lines all count."""
    return P.missing_counts(complaint_lines(spark, tables_dir), COMPLAINT_COLUMNS)


def approx_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present cells and estimated distinct values of every column."""
    return P.approx_distinct_profile(complaint_lines(spark, tables_dir), COMPLAINT_COLUMNS)


def approx_report_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile reporting lag per category."""
    return P.approx_report_lag_quantiles(
        unique_complaint_lines(spark, tables_dir, ["ofns_desc", "cmplnt_fr_dt", "rpt_dt"]))


def spelling_clusters(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Different spellings of the same text value, with the one to keep."""
    return spellings.spelling_clusters(complaint_lines(spark, tables_dir), columns or TEXT_COLUMNS)


def column_dependencies(spark: SparkSession, tables_dir: str, share: float = 0.01, columns: list[str] | None = None) -> DataFrame:
    """Columns, alone or in pairs, that determine another one; their conflicting values are written."""
    columns = columns or CODED_COLUMNS
    lines = unique_complaint_lines(spark, tables_dir, columns)
    rules, conflicts = dependencies.column_dependencies(lines, columns, share)
    stored(conflicts, "dependency_conflicts")
    return rules


# --- DuckDB statements of the same results --------------------------------

def _cells(source: str, columns: list[str]) -> str:
    return "(" + " UNION ALL ".join(
        f"SELECT '{c}' AS col_name, {c} AS value FROM {source}" for c in columns) + ")"


KEY_UNIQUENESS_SQL = f"""
SELECT CAST(sum(n) AS BIGINT) AS n_lines, CAST(count(*) AS BIGINT) AS n_distinct_keys,
  CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS n_repeated_keys,
  CAST(count(*) FILTER (WHERE v > 1) AS BIGINT) AS n_conflicting_keys,
  count(*) = sum(n) AS is_unique
FROM (SELECT cmplnt_num, count(*) AS n, count(DISTINCT l) AS v FROM
  (SELECT cmplnt_num, row({', '.join(COMPLAINT_COLUMNS)}) AS l FROM {_L}) GROUP BY cmplnt_num)"""

MISSING_CATEGORY_ROWS_SQL = f"""
SELECT cmplnt_num, cmplnt_fr_dt, rpt_dt, ky_cd, pd_cd, ofns_desc AS value FROM {_U}
WHERE ofns_desc IS NULL OR ofns_desc IN ('', ' ')"""

DISTINCT_DOMAIN_VALUES_SQL = f"SELECT DISTINCT col_name, value FROM {_cells(_L, DOMAIN_COLUMNS)}"

DOMAIN_VALUE_FREQUENCIES_SQL = f"""
SELECT col_name, value, CAST(count(*) AS BIGINT) AS n,
  count(*) / (SELECT count(*) FROM {_L}) AS share
FROM {_cells(_L, DOMAIN_COLUMNS)} GROUP BY ALL"""

PREMISES_GIVEN_NAME_SQL = f"""
SELECT given, prem_typ_desc, CAST(count(*) AS BIGINT) AS n,
  count(*) / sum(count(*)) OVER (PARTITION BY given) AS share FROM (
  SELECT 'parks_nm' AS given, prem_typ_desc FROM {_L} WHERE parks_nm NOT IN ('', ' ')
  UNION ALL
  SELECT 'hadevelopt', prem_typ_desc FROM {_L} WHERE hadevelopt NOT IN ('', ' '))
GROUP BY given, prem_typ_desc"""

_M = "({c} IS NULL OR {c} IN ('', ' '))"
COORDINATE_CO_MISSING_SQL = "SELECT a_col, b_col, b_value, CAST(count(*) AS BIGINT) AS n FROM (" + " UNION ALL ".join(
    f"SELECT '{a}' AS a_col, '{b}' AS b_col, {b} AS b_value FROM {_L} WHERE {_M.format(c=a)}"
    for a, b in [("x_coord_cd", "y_coord_cd"), ("y_coord_cd", "x_coord_cd"),
                 ("latitude", "longitude"), ("longitude", "latitude")]) + ") GROUP BY ALL"

COLUMN_EXTREMES_SQL = f"""
SELECT col_name,
  CAST(count(*) FILTER (WHERE regexp_full_match(value, '-?[0-9]+(\\.[0-9]+)?')) AS BIGINT) AS n_numeric,
  min(TRY_CAST(value AS DOUBLE)) FILTER (WHERE regexp_full_match(value, '-?[0-9]+(\\.[0-9]+)?')) AS min_num,
  max(TRY_CAST(value AS DOUBLE)) FILTER (WHERE regexp_full_match(value, '-?[0-9]+(\\.[0-9]+)?')) AS max_num,
  min(value) AS min_text, max(value) AS max_text
FROM {_cells(_L, NUMERIC_CODE_COLUMNS)} GROUP BY col_name"""

FINE_CODE_PARENTS_SQL = f"""
SELECT pd_cd, list_sort(list(DISTINCT ky_cd)) AS parents, CAST(count(DISTINCT ky_cd) AS INT) AS n_parents,
  CAST(count(*) AS BIGINT) AS n_lines
FROM {_U} WHERE pd_cd <> '' AND ky_cd <> '' GROUP BY pd_cd"""

_PARTS = " UNION ALL ".join(
    f"SELECT '{c}' AS col_name, '{name}' AS component, "
    f"CASE WHEN len(string_split({c}, '{sep}')) >= {i + 1} THEN string_split({c}, '{sep}')[{i + 1}] END AS value "
    f"FROM {_U} WHERE {c} <> ''"
    for c, sep, names in [("cmplnt_fr_dt", "/", ("month", "day", "year")),
                          ("cmplnt_to_dt", "/", ("month", "day", "year")),
                          ("rpt_dt", "/", ("month", "day", "year")),
                          ("cmplnt_fr_tm", ":", ("hour", "minute", "second")),
                          ("cmplnt_to_tm", ":", ("hour", "minute", "second"))]
    for i, name in enumerate(names))
COMPONENT_DOMAINS_SQL = (f"SELECT col_name, component, value, CAST(count(*) AS BIGINT) AS n "
                         f"FROM ({_PARTS}) WHERE value IS NOT NULL GROUP BY ALL")

_TY = "CASE WHEN regexp_full_match(substr({c}, 7), '[0-9]+') THEN TRY_CAST(substr({c}, 7) AS INT) END"
LATE_REPORTS_SQL = f"""
SELECT cmplnt_num, cmplnt_fr_dt, rpt_dt, start_year, report_year FROM (
  SELECT cmplnt_num, cmplnt_fr_dt, rpt_dt, {_TY.format(c='cmplnt_fr_dt')} AS start_year,
         {_TY.format(c='rpt_dt')} AS report_year
  FROM {_U} WHERE cmplnt_fr_dt <> '' AND rpt_dt <> '') WHERE report_year > start_year + 2"""

_D = ("CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
      "THEN CAST(TRY_STRPTIME({c}, '%m/%d/%Y') AS DATE) END")
REVERSED_INTERVALS_SQL = f"""
SELECT cmplnt_num, start_date, end_date, CAST(start_date - end_date AS INT) AS days_back FROM (
  SELECT cmplnt_num, {_D.format(c='cmplnt_fr_dt')} AS start_date, {_D.format(c='cmplnt_to_dt')} AS end_date
  FROM {_U}) WHERE end_date < start_date"""

_Y4 = "CASE WHEN regexp_matches({c}, '[0-9]{{4}}$') THEN CAST(right({c}, 4) AS INT) END"
ANOMALY_COUNTS_SQL = f"""
WITH u AS (SELECT * FROM {_U})
SELECT 'late_report' AS check_name, (SELECT count(*) FROM ({LATE_REPORTS_SQL})) AS n
UNION ALL SELECT 'reversed_interval', (SELECT count(*) FROM ({REVERSED_INTERVALS_SQL}))
UNION ALL SELECT 'century_miscode', (SELECT count(*) FROM u
  WHERE {_Y4.format(c='rpt_dt')} - {_Y4.format(c='cmplnt_fr_dt')} = 100)
UNION ALL SELECT 'multi_parent_fine_code', (SELECT count(*) FROM ({FINE_CODE_PARENTS_SQL}) WHERE n_parents > 1)
UNION ALL SELECT 'start_hour_24', (SELECT count(*) FROM u WHERE starts_with(cmplnt_fr_tm, '24:'))
UNION ALL SELECT 'impossible_start_day', (SELECT count(*) FROM u
  WHERE regexp_full_match(cmplnt_fr_dt, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
    AND CAST(substr(cmplnt_fr_dt, 1, 2) AS INT) BETWEEN 1 AND 12
    AND CAST(substr(cmplnt_fr_dt, 4, 2) AS INT) BETWEEN 1 AND 31
    AND TRY_STRPTIME(cmplnt_fr_dt, '%m/%d/%Y') IS NULL)"""

ANOMALY_COUNTS_SQL = f"SELECT check_name, CAST(n AS BIGINT) AS n FROM ({ANOMALY_COUNTS_SQL})"

MISSING_COUNTS_SQL = f"SELECT col_name, n_rows, n_null, n_empty, n_space, n_null + n_empty + n_space AS n_missing FROM (" + \
    " UNION ALL ".join(
        f"SELECT '{c}' AS col_name, CAST(count(*) AS BIGINT) AS n_rows, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_null, "
        f"CAST(count(*) FILTER (WHERE {c} = '') AS BIGINT) AS n_empty, "
        f"CAST(count(*) FILTER (WHERE {c} = ' ') AS BIGINT) AS n_space FROM {_L}"
        for c in COMPLAINT_COLUMNS) + ")"

SPELLING_CLUSTERS_SQL = f"""
WITH v AS (SELECT col_name, value, count(*) AS n,
             regexp_replace(lower(strip_accents(value)), '[^\\p{{L}}\\p{{Nd}}]+', '', 'g') AS key
           FROM {_cells(_L, TEXT_COLUMNS)} WHERE value IS NOT NULL GROUP BY ALL),
g AS (SELECT col_name, key, CAST(count(*) AS INT) AS n_spellings FROM v WHERE key <> '' GROUP BY ALL HAVING count(*) > 1)
SELECT col_name, value, CAST(n AS BIGINT) AS n, n_spellings,
  first_value(value) OVER (PARTITION BY col_name, key ORDER BY n DESC, value) AS preferred
FROM v JOIN g USING (col_name, key)"""

COLUMN_DEPENDENCIES_SQL = f"""
WITH l AS (SELECT row_number() OVER () AS id, * FROM {_U}),
v AS MATERIALIZED ({' UNION ALL '.join(f"SELECT id, '{c}' AS c, {c} AS x FROM l WHERE {c} NOT IN ('', ' ')" for c in CODED_COLUMNS)}),
d AS (SELECT id, c AS determinant, c AS c1, c AS c2, [x] AS x FROM v
      UNION ALL SELECT a.id, a.c || ',' || b.c, a.c, b.c, [a.x, b.x] FROM v a JOIN v b ON a.id = b.id AND a.c < b.c),
n AS (SELECT determinant, c1, c2, t.c AS target, d.x, t.x AS tx, count(*) AS n FROM d JOIN v t ON t.id = d.id AND t.c NOT IN (c1, c2) GROUP BY ALL),
g AS (SELECT determinant, c1, c2, target, x, sum(n) AS n, max(n) AS kept FROM n GROUP BY ALL HAVING sum(n) > 1),
r AS (SELECT determinant, c1, c2, target, sum(n) AS n_lines, count(*) AS n_values, sum(n - kept) AS n_exceptions
      FROM g GROUP BY ALL HAVING sum(n - kept) <= 0.01 * sum(n))
SELECT determinant, target, CAST(n_lines AS BIGINT) AS n_lines, n_values, CAST(n_exceptions AS BIGINT) AS n_exceptions FROM r
WHERE c1 = c2 OR NOT EXISTS (SELECT 1 FROM r s WHERE s.c1 = s.c2 AND s.target = r.target AND s.c1 IN (r.c1, r.c2))"""
