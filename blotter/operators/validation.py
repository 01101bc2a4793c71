"""Cell validation and column audit of raw text tables.

All three operators label cells with the same rule list (see
:mod:`blotter.functions.rules`). Each rule's label is computed once per line,
or once per distinct value where those are needed anyway. Lines are unpivoted
into one row per ruled cell and counted by a single aggregate that combines
map-side before its shuffle, so the number of jobs and shuffles does not grow
with the number of rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import cells
from blotter.functions.rules import INVALID, NULL, VALID, Rule
from blotter.operators.profiling import unpivot_cells


def labelled(df: DataFrame, rules: list[Rule], keep: list[str] | None = None) -> DataFrame:
    """One label column ``_l<i>`` per rule, next to the ``keep`` columns.

    Each rule's expression is built once; later steps refer to it by name,
    which keeps both the plan and the generated code small.
    """
    return df.select(*(keep or []), *[r.label().alias(f"_l{i}") for i, r in enumerate(rules)])


def validity_summary(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Count cells per column and label; labels with no cells are absent.

    Output ``(col_name, label, n)``; per column the counts sum to the row
    count. Each line is unpivoted to one ``(column, label)`` row per rule and
    counted by one aggregate, which combines map-side into at most three
    rows per column and task before the shuffle.
    """
    pairs = F.array(*[F.struct(F.lit(r.column).alias("col_name"), F.col(f"_l{i}").alias("label"))
                      for i, r in enumerate(rules)])
    return (labelled(df, rules).select(F.inline(pairs))
            .groupBy("col_name", "label").agg(F.count(F.lit(1)).alias("n")))


def cell_validity(df: DataFrame, rules: list[Rule], id_col: str = "cmplnt_num") -> DataFrame:
    """One row per line and ruled column: raw value, base type and label.

    A narrow transformation (``inline`` of one struct per rule), so it
    streams through each partition without a shuffle.
    """
    keep = [id_col] + [r.column for r in rules if r.column != id_col]
    structs = [
        F.struct(F.lit(r.column).alias("col_name"), F.col(r.column).alias("value"),
                 F.lit(r.base_type).alias("base_type"), F.col(f"_l{i}").alias("label"))
        for i, r in enumerate(rules)]
    return (labelled(df, rules, keep).select(F.col(id_col), F.inline(F.array(*structs)))
            .select(id_col, "col_name", "value", "base_type", "label"))


def text_extremes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Smallest and largest text per column, skipping NULL, '' and ' '."""
    found = []
    for i, c in enumerate(columns):
        text = F.when(cells.is_present(c, cells.MISSING_OR_SPACE), F.col(c))
        found += [F.min(text).alias(f"lo{i}"), F.max(text).alias(f"hi{i}")]
    return df.agg(*found).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("col_name"), F.col(f"lo{i}").alias("min_text"), F.col(f"hi{i}").alias("max_text"))
        for i, c in enumerate(columns)])))


def quality_audit(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Profile and validate every ruled column, one row per column.

    ``n_missing`` counts NULL or '' cells, ``n_space`` cells of one space;
    ``min_text``/``max_text`` and the exact ``n_distinct`` skip NULL, '' and
    ' '. Each line is unpivoted once into ``(column, value)`` rows, which are
    counted by column and value; the partial aggregation already collapses
    repeated values map-side. A value's label depends only on the value, so
    each distinct value is labelled once, not once per line, and every count
    follows from that one table. The text extremes come from an ungrouped
    aggregate of their own: under a grouping key Spark would sort for them.
    """
    keep = [r.column for r in rules]
    found = unpivot_cells(df, keep).toDF("_name", "_value").groupBy("_name", "_value").agg(F.count(F.lit(1)).alias("_n"))
    # Every rule finds the value under its own column's name; only the label of the column it came from is worked out.
    placed = found.select("*", *[F.col("_value").alias(c) for c in keep])
    label = F.when(F.col("_name") == keep[0], F.col("_l0"))
    for i, c in enumerate(keep[1:], 1):
        label = label.when(F.col("_name") == c, F.col(f"_l{i}"))
    values = labelled(placed, rules, ["_name", "_value", "_n"]).select(
        F.col("_name").alias("col_name"), F.col("_value").alias("value"), F.col("_n").alias("n"), label.alias("label"))
    v, n = F.col("value"), F.col("n")
    present = cells.is_present(v, cells.MISSING_OR_SPACE)

    def total(cond):
        return F.sum(F.when(cond, n).otherwise(0)).cast("bigint")

    out = values.groupBy("col_name").agg(
        F.sum(n).cast("bigint").alias("n_rows"),
        total(cells.is_missing(v, cells.MISSING)).alias("n_missing"),
        total(v == F.lit(" ")).alias("n_space"),
        total(F.col("label") == VALID).alias("n_valid"),
        total(F.col("label") == INVALID).alias("n_invalid"),
        total(F.col("label") == NULL).alias("n_null"),
        F.count_if(present).cast("bigint").alias("n_distinct"))
    # One row per rule on either side.
    out = out.join(F.broadcast(text_extremes(df, keep)), "col_name")
    n_present = F.col("n_rows") - F.col("n_missing") - F.col("n_space")
    return out.select(
        "col_name", "n_rows", "n_missing", "n_space", "n_valid", "n_invalid", "n_null",
        "min_text", "max_text", "n_distinct", (F.col("n_distinct") == n_present).alias("key_unique"))
