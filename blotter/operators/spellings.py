"""Different spellings of one and the same text value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.profiling import unpivot_cells


def spelling_key(text: Column) -> Column:
    """Letters and digits of a text without case and accents, composed or not; '' without any."""
    plain = F.call_function("reflect", F.lit("org.apache.commons.lang3.StringUtils"), F.lit("stripAccents"), text)
    return F.regexp_replace(F.lower(plain), r"[^\p{L}\p{Nd}]+", "")


def spelling_clusters(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Values that differ from another one of their column only in case, accents, spaces or signs.

    Lines are counted per value first, so keys are built once per distinct
    value, and a value that most lines hold is one row from there on.
    ``preferred`` is the most frequent spelling of each group, the first in
    code-point order among equals.
    """
    counts = unpivot_cells(lines, columns).where(F.col("value").isNotNull()).groupBy("col_name", "value").agg(
        F.count(F.lit(1)).alias("n"))
    keyed = counts.withColumn("key", spelling_key(F.col("value"))).where(F.col("key") != "")
    groups = keyed.groupBy("col_name", "key").agg(
        F.count(F.lit(1)).cast("int").alias("n_spellings"),
        F.min(F.struct((-F.col("n")).alias("rank"), "value"))["value"].alias("preferred")).where("n_spellings > 1")
    return keyed.join(groups, ["col_name", "key"]).select("col_name", "value", "n", "n_spellings", "preferred")


def unified_spellings(lines: DataFrame, clusters: DataFrame, columns: list[str]) -> DataFrame:
    """The lines with every value replaced by its preferred spelling.

    ``clusters`` comes from :func:`spelling_clusters`; all other values stay.
    """
    for column in columns:
        names = clusters.where((F.col("col_name") == column) & (F.col("value") != F.col("preferred"))).select(
            F.col("value").alias(column), F.col("preferred").alias("_preferred"))
        lines = lines.join(names, column, "left").withColumn(column, F.coalesce("_preferred", column)).select(*lines.columns)
    return lines
