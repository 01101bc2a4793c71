"""Plain-text hand-offs: printed count tuples and fit result lines.

Count tables travel as one printed tuple per line, ``((k1, k2), n)`` or
``(k1, n)``, keys quoted and NULL written as ``None``. Keys are quoted with
single quotes and backslash escapes (backslash, quote, newline, carriage
return), so any key text survives the round trip. Fit results travel as
unquoted comma-separated lines whose category may itself hold commas; the
reader anchors on the first field and the last four, and line breaks in a
category travel as backslash escapes.

Writers fail when the target folder exists. Readers rely on Spark's file
listing, which skips marker files such as ``_SUCCESS``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COUNT_TABLES = ["year", "hour_minute", "category_year", "year_pair"]
SINGLE_KEY_TABLES = {"year"}

# Failed fits are written with this value in place of each missing estimate.
SENTINEL = -99999.0

_QUOTED = r"(None|'(?:[^'\\]|\\.)*')"
_PAIR_LINE = r"^\(\(" + _QUOTED + r", " + _QUOTED + r"\), (-?[0-9]+)\)\z"
_SINGLE_LINE = r"^\(" + _QUOTED + r", (-?[0-9]+)\)\z"


def escape(c: Column) -> Column:
    """Backslashes and line breaks as backslash escapes."""
    body = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(body, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def unescape(c: Column) -> Column:
    """Inverse of :func:`escape`; an escaped quote becomes a quote as well."""
    def decode(piece: Column) -> Column:
        for written, char in (("\\n", "\n"), ("\\r", "\r"), ("\\'", "'")):
            piece = F.replace(piece, F.lit(written), F.lit(char))
        return piece

    return F.array_join(F.transform(F.split(c, r"\\\\", -1), decode), "\\")


def quote_key(c: Column) -> Column:
    """A key as a quoted literal with escapes, or ``None``."""
    body = F.replace(escape(c), F.lit("'"), F.lit("\\'"))
    return F.when(c.isNull(), F.lit("None")).otherwise(F.concat(F.lit("'"), body, F.lit("'")))


def unquote_key(token: Column) -> Column:
    """Inverse of :func:`quote_key`; ``None`` becomes NULL."""
    return F.when(token != "None", unescape(F.regexp_replace(token, r"^'|'\z", "")))


def _parsed(ok: Column) -> Column:
    """True for a line that parses; any other line stops the job instead of vanishing."""
    return F.when(ok, F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("line does not parse: "), F.col("value"))).cast("boolean"))


def write_count_tuples(counts: DataFrame, table: str, path: str) -> None:
    """Write ``(k1, k2, n)`` rows of one count table as printed tuples."""
    n = F.col("n").cast("string")
    if table in SINGLE_KEY_TABLES:
        line = F.concat(F.lit("("), quote_key(F.col("k1")), F.lit(", "), n, F.lit(")"))
    else:
        line = F.concat(F.lit("(("), quote_key(F.col("k1")), F.lit(", "),
                        quote_key(F.col("k2")), F.lit("), "), n, F.lit(")"))
    counts.select(line.alias("value")).write.mode("errorifexists").text(path)


def read_count_tuples(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Parse a folder of printed count tuples back into ``(k1, k2, n)``."""
    lines = spark.read.text(path)
    v = F.col("value")
    if table in SINGLE_KEY_TABLES:
        k1 = unquote_key(F.regexp_extract(v, _SINGLE_LINE, 1))
        k2 = F.lit(None).cast("string")
        n = F.regexp_extract(v, _SINGLE_LINE, 2)
        ok = v.rlike(_SINGLE_LINE)
    else:
        k1 = unquote_key(F.regexp_extract(v, _PAIR_LINE, 1))
        k2 = unquote_key(F.regexp_extract(v, _PAIR_LINE, 2))
        n = F.regexp_extract(v, _PAIR_LINE, 3)
        ok = v.rlike(_PAIR_LINE)
    return lines.where(_parsed(ok)).select(F.lit(table).alias("source_table"), k1.alias("k1"),
                                  k2.alias("k2"), n.try_cast("bigint").alias("n"))


def write_result_lines(fits: DataFrame, path: str) -> None:
    """Write fits as ``radius,category,site,intercept,slope,p`` text lines.

    Floats carry six decimals; a missing estimate is written as the sentinel.
    The category is written with its commas; only backslashes and line breaks are escaped.
    """
    def num(c: str) -> Column:
        return F.when(F.col(c).isNull(), F.lit(str(int(SENTINEL)))).otherwise(F.format_string("%.6f", F.col(c)))

    line = F.concat_ws(",", F.col("radius_m").cast("string"), escape(F.col("category")),
                       F.col("site"), num("intercept"), num("slope"), num("p_slope"))
    fits.select(line.alias("value")).write.mode("errorifexists").text(path)


_RESULT_LINE = r"^(-?[0-9]+),((?s:.*)),([^,]*),([^,]*),([^,]*),([^,]*)\z"


def read_result_lines(spark: SparkSession, path: str, p_lo: float = 0.0, p_hi: float = 1.0) -> DataFrame:
    """Parse result lines; sentinels become NULL and p outside [p_lo, p_hi] too."""
    v = F.col("value")

    def field(i: int) -> Column:
        return F.regexp_extract(v, _RESULT_LINE, i)

    def number(i: int) -> Column:
        x = field(i).try_cast("double")
        return F.when(x != SENTINEL, x)

    p = number(6)
    p = F.when(p.between(p_lo, p_hi), p)
    return (spark.read.text(path).where(_parsed(v.rlike(_RESULT_LINE)))
            .select(field(1).try_cast("int").alias("radius_m"), unescape(field(2)).alias("category"),
                    field(3).alias("site"), number(4).alias("intercept"),
                    number(5).alias("slope"), p.alias("p_value"))
            .withColumn("usable", F.col("p_value").isNotNull()))
