"""Significance of many tests at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.ordering import numbered


def adjusted_p_values(tests: DataFrame, p: str = "p_slope", run: int = 100_000) -> DataFrame:
    """Add ``p_adjusted``, the Benjamini-Hochberg adjusted p-value over all rows.

    With m p-values, r(t) of them at most t, a row gets the smallest
    ``m * t / r(t)`` over all t from its own p-value on, at most 1. Equal
    p-values get equal results; NULL ones get NULL and don't count.

    Distinct p-values are ranked by ranges, so neither the ranks nor the running
    minimum from the largest value down pass through one task: it is taken
    within runs of ``run`` values, and the runs' own minima are combined after.
    """
    values = tests.where(F.col(p).isNotNull()).groupBy(F.col(p).alias("t")).agg(F.count(F.lit(1)).alias("n"))
    ranked = numbered(values, ["t"], summed="n").select(
        "t", F.floor(F.col("position") / run).alias("run"), (F.col("total") * F.col("t") / F.col("running")).alias("bound"))
    later = Window.orderBy("run").rowsBetween(1, Window.unboundedFollowing)
    runs = ranked.groupBy("run").agg(F.min("bound").alias("least"))
    beyond = runs.select("run", F.min("least").over(later).alias("beyond"))
    onward = Window.partitionBy("run").orderBy("t").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    adjusted = ranked.join(beyond, "run").select(
        F.col("t").alias(p), F.least(F.min("bound").over(onward), "beyond", F.lit(1.0)).alias("p_adjusted"))
    return tests.join(adjusted, p, "left").select(*tests.columns, "p_adjusted")
