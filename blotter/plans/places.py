"""Jobs on where complaints gather."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import cells
from blotter.operators import near_repeats as N
from blotter.plans.exports import NINE_DIGITS, TYPED_COMPLAINTS_SQL
from blotter.sources.tables import KEY, unique_complaint_lines


def near_repeats(spark: SparkSession, tables_dir: str, feet: int = 500, days: int = 14,
                 start: dt.date = dt.date(2006, 1, 1)) -> DataFrame:
    """Per category, whether complaints are followed by others soon and close by more often than by chance."""
    lines = unique_complaint_lines(spark, tables_dir, ["ofns_desc", "x_coord_cd", "y_coord_cd", "cmplnt_fr_dt"])
    incidents = lines.where(cells.matches(KEY, NINE_DIGITS)).select(
        cells.blank_to_null("ofns_desc", cells.MISSING_OR_SPACE).alias("category"),
        cells.as_int_digits("x_coord_cd").alias("x"), cells.as_int_digits("y_coord_cd").alias("y"),
        F.when(cells.us_date_in_range("cmplnt_fr_dt", calendar=True), cells.us_date("cmplnt_fr_dt")).alias("day"))
    return N.near_repeats(incidents.dropna().where(F.col("day") >= F.lit(start)), feet, days)


# --- DuckDB statement of the same result -----------------------------------

NEAR_REPEATS_SQL = f"""
WITH t AS (SELECT cmplnt_num AS k, ofns_desc AS category, CAST(x_coord_cd AS BIGINT) AS x, CAST(y_coord_cd AS BIGINT) AS y, cmplnt_fr_dt AS d
           FROM ({TYPED_COMPLAINTS_SQL})
           WHERE ofns_desc IS NOT NULL AND x_coord_cd IS NOT NULL AND y_coord_cd IS NOT NULL AND cmplnt_fr_dt >= DATE '2006-01-01'),
n AS (SELECT category, count(*) AS n FROM t GROUP BY category),
p AS (SELECT a.category, (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 250000 AS near, abs(a.d - b.d) <= 14 AS soon
      FROM t a JOIN t b ON a.category = b.category AND a.k < b.k),
c AS (SELECT category, count(*) FILTER (near) AS near_pairs, count(*) FILTER (soon) AS soon_pairs,
        count(*) FILTER (near AND soon) AS repeat_pairs FROM p GROUP BY category),
e AS (SELECT *, near_pairs::DOUBLE * soon_pairs / (n::DOUBLE * (n - 1) / 2) AS expected_pairs FROM c JOIN n USING (category))
SELECT category, n, near_pairs, soon_pairs, repeat_pairs, expected_pairs,
  CASE WHEN expected_pairs > 0 THEN repeat_pairs / expected_pairs END AS ratio FROM e"""
