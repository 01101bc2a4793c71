"""Quality-audit jobs over the raw complaints table.

Each job takes ``(spark, tables_dir)``, reads the Parquet tables there and
returns a DataFrame. ``*_SQL`` constants state the same results in DuckDB SQL
over views named like the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.functions import lookups
from blotter.functions.rules import complaint_rules
from blotter.operators import validation
from blotter.session import fresh_dir
from blotter.sources.tables import complaint_lines, read_table, unique_complaint_lines


def preset_rules(spark: SparkSession, tables_dir: str):
    """The complaint rule preset, with area names from the areas lookup."""
    names = lookups.distinct_values(read_table(spark, tables_dir, "areas"), "area_name")
    return complaint_rules(names)


def validity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells per complaints column and label (valid, invalid, null)."""
    return validation.validity_summary(complaint_lines(spark, tables_dir),
                                       preset_rules(spark, tables_dir))


def cell_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ruled cell of every distinct complaint line, labelled."""
    rules = preset_rules(spark, tables_dir)
    return validation.cell_validity(
        unique_complaint_lines(spark, tables_dir, [r.column for r in rules]), rules)


def quality_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile and validate every ruled column; writes the audit as Parquet.

    The audit is written to ``out_dir`` (a fresh folder under the work folder
    by default) and returned as read back from there.
    """
    audit = validation.quality_audit(complaint_lines(spark, tables_dir),
                                     preset_rules(spark, tables_dir))
    path = out_dir or fresh_dir(spark, "quality_audit")
    audit.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# --- DuckDB statements of the same results --------------------------------

# Label of every ruled cell of every line that is not a header line.
_LINES = """(SELECT * FROM complaints WHERE NOT (
  cmplnt_num IS NOT DISTINCT FROM 'cmplnt_num' AND cmplnt_fr_dt IS NOT DISTINCT FROM 'cmplnt_fr_dt'
  AND cmplnt_fr_tm IS NOT DISTINCT FROM 'cmplnt_fr_tm' AND cmplnt_to_dt IS NOT DISTINCT FROM 'cmplnt_to_dt'
  AND cmplnt_to_tm IS NOT DISTINCT FROM 'cmplnt_to_tm' AND rpt_dt IS NOT DISTINCT FROM 'rpt_dt'
  AND ky_cd IS NOT DISTINCT FROM 'ky_cd' AND ofns_desc IS NOT DISTINCT FROM 'ofns_desc'
  AND pd_cd IS NOT DISTINCT FROM 'pd_cd' AND pd_desc IS NOT DISTINCT FROM 'pd_desc'
  AND crm_atpt_cptd_cd IS NOT DISTINCT FROM 'crm_atpt_cptd_cd' AND law_cat_cd IS NOT DISTINCT FROM 'law_cat_cd'
  AND juris_desc IS NOT DISTINCT FROM 'juris_desc' AND boro_nm IS NOT DISTINCT FROM 'boro_nm'
  AND addr_pct_cd IS NOT DISTINCT FROM 'addr_pct_cd' AND loc_of_occur_desc IS NOT DISTINCT FROM 'loc_of_occur_desc'
  AND prem_typ_desc IS NOT DISTINCT FROM 'prem_typ_desc' AND parks_nm IS NOT DISTINCT FROM 'parks_nm'
  AND hadevelopt IS NOT DISTINCT FROM 'hadevelopt' AND x_coord_cd IS NOT DISTINCT FROM 'x_coord_cd'
  AND y_coord_cd IS NOT DISTINCT FROM 'y_coord_cd' AND latitude IS NOT DISTINCT FROM 'latitude'
  AND longitude IS NOT DISTINCT FROM 'longitude' AND lat_lon IS NOT DISTINCT FROM 'lat_lon'))"""

NON_HEADER_LINES_SQL = _LINES
DISTINCT_LINES_SQL = f"(SELECT DISTINCT * FROM {_LINES})"


def _date_ok(c: str) -> str:
    return (f"(regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"AND TRY_CAST(substr({c},1,2) AS INT) BETWEEN 1 AND 12 "
            f"AND TRY_CAST(substr({c},4,2) AS INT) BETWEEN 1 AND 31 "
            f"AND TRY_CAST(substr({c},7,4) AS INT) > 1900 AND TRY_CAST(substr({c},7,4) AS INT) < 2018)")


def _time_ok(c: str) -> str:
    return (f"(regexp_full_match({c}, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"AND TRY_CAST(substr({c},1,2) AS INT) BETWEEN 0 AND 23 "
            f"AND TRY_CAST(substr({c},4,2) AS INT) BETWEEN 0 AND 59 "
            f"AND TRY_CAST(substr({c},7,2) AS INT) BETWEEN 0 AND 59)")


def _int_ok(c: str, lo: int, hi: int) -> str:
    return (f"(regexp_full_match({c}, '-?[0-9]+') AND TRY_CAST({c} AS HUGEINT) BETWEEN {lo} AND {hi})")


def _digits_ok(c: str) -> str:
    return f"regexp_full_match({c}, '[0-9]+')"


def _text_ok(c: str) -> str:
    return f"regexp_matches({c}, '[^0-9]')"


def _float_ok(c: str, lo: float, hi: float) -> str:
    return (f"(regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?') "
            f"AND TRY_CAST({c} AS DOUBLE) > {lo} AND TRY_CAST({c} AS DOUBLE) < {hi})")


def _in(c: str, values) -> str:
    return f"{c} IN (" + ", ".join(f"'{v}'" for v in values) + ")"


# (column, base type, SQL predicate, one space also missing)
_SQL_RULES = [
    ("cmplnt_num", "integer", _int_ok("cmplnt_num", 100000000, 999999999), False),
    ("cmplnt_fr_dt", "timestamp", _date_ok("cmplnt_fr_dt"), False),
    ("cmplnt_fr_tm", "timestamp", _time_ok("cmplnt_fr_tm"), False),
    ("cmplnt_to_dt", "timestamp", _date_ok("cmplnt_to_dt"), False),
    ("cmplnt_to_tm", "timestamp", _time_ok("cmplnt_to_tm"), False),
    ("rpt_dt", "timestamp", _date_ok("rpt_dt"), False),
    ("ky_cd", "integer", _int_ok("ky_cd", 100, 999), False),
    ("ofns_desc", "text", _text_ok("ofns_desc"), False),
    ("pd_cd", "integer", _digits_ok("pd_cd"), False),
    ("pd_desc", "text", _text_ok("pd_desc"), False),
    ("crm_atpt_cptd_cd", "text", _in("crm_atpt_cptd_cd", ["COMPLETED", "ATTEMPTED"]), False),
    ("law_cat_cd", "text", _in("law_cat_cd", ["FELONY", "VIOLATION", "MISDEMEANOR"]), False),
    ("juris_desc", "text", _text_ok("juris_desc"), False),
    ("boro_nm", "text", "boro_nm IN (SELECT area_name FROM areas)", False),
    ("addr_pct_cd", "integer", _digits_ok("addr_pct_cd"), False),
    ("loc_of_occur_desc", "text", _in("loc_of_occur_desc",
                                      ["INSIDE", "OUTSIDE", "FRONT OF", "REAR OF", "OPPOSITE OF"]), True),
    ("prem_typ_desc", "text", _text_ok("prem_typ_desc"), True),
    ("parks_nm", "text", _text_ok("parks_nm"), True),
    ("hadevelopt", "text", _text_ok("hadevelopt"), True),
    ("x_coord_cd", "integer", _digits_ok("x_coord_cd"), True),
    ("y_coord_cd", "integer", _digits_ok("y_coord_cd"), True),
    ("latitude", "float", _float_ok("latitude", 40.477399, 40.917577), True),
    ("longitude", "float", _float_ok("longitude", -74.25909, -73.700009), True),
]


def _labels_over(source: str) -> str:
    parts = []
    for c, base, ok, space in _SQL_RULES:
        missing = f"{c} IS NULL OR {c} = ''" + (f" OR {c} = ' '" if space else "")
        parts.append(
            f"SELECT cmplnt_num, '{c}' AS col_name, {c} AS value, '{base}' AS base_type, "
            f"CASE WHEN {missing} THEN 'null' WHEN coalesce({ok}, false) THEN 'valid' "
            f"ELSE 'invalid' END AS label FROM {source} t")
    return "(" + " UNION ALL ".join(parts) + ")"


CELL_LABELS_SQL = "SELECT cmplnt_num, col_name, value, base_type, label FROM " + _labels_over(DISTINCT_LINES_SQL)

VALIDITY_COUNTS_SQL = ("SELECT col_name, label, CAST(count(*) AS BIGINT) AS n FROM "
                       + _labels_over(_LINES) + " GROUP BY col_name, label")

COLUMN_AUDIT_SQL = f"""
WITH lab AS {_labels_over(_LINES)},
n AS (SELECT count(*) AS n_rows FROM {_LINES})
SELECT col_name, CAST(any_value(n.n_rows) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE value IS NULL OR value = '') AS BIGINT) AS n_missing,
  CAST(count(*) FILTER (WHERE value = ' ') AS BIGINT) AS n_space,
  CAST(count(*) FILTER (WHERE label = 'valid') AS BIGINT) AS n_valid,
  CAST(count(*) FILTER (WHERE label = 'invalid') AS BIGINT) AS n_invalid,
  CAST(count(*) FILTER (WHERE label = 'null') AS BIGINT) AS n_null,
  min(value) FILTER (WHERE value NOT IN ('', ' ')) AS min_text,
  max(value) FILTER (WHERE value NOT IN ('', ' ')) AS max_text,
  CAST(count(DISTINCT value) FILTER (WHERE value NOT IN ('', ' ')) AS BIGINT) AS n_distinct,
  count(DISTINCT value) FILTER (WHERE value NOT IN ('', ' '))
    = any_value(n.n_rows) - count(*) FILTER (WHERE value IS NULL OR value IN ('', ' ')) AS key_unique
FROM lab, n GROUP BY col_name
"""
