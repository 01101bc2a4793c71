"""Which columns determine which: a level-wise search over single columns and pairs.

A rule ``determinant -> target`` is judged by the fewest lines to drop until
each determinant value has one target value. That number can only grow with
more lines, so a rule that a small part of the lines already breaks too often
is out; only the remaining ones are checked on all lines. Lines are counted once
per combination of values over all columns, and every later pass reads these
combinations, of which coded columns have far fewer than lines. All rules of a
level share one pass.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import cells
from blotter.sources.tables import stored

Rule = tuple[tuple[str, ...], str]


def _value_counts(counted_lines: DataFrame, rules: list[Rule]) -> DataFrame:
    """``rule``, determinant values ``d``, target value ``t`` and their lines ``n``."""
    sets = sorted({tuple(sorted((*determinant, target))) for determinant, target in rules})

    def values(k: int, columns: tuple[str, ...]):
        every = F.array(*columns)
        return F.when(~F.exists(every, lambda v: v.isNull()), F.struct(F.lit(k).alias("set"), every.alias("v")))

    counted = (counted_lines.select("n", F.inline(F.array_compact(F.array(*(values(k, s) for k, s in enumerate(sets))))))
               .groupBy("set", "v").agg(F.sum("n").alias("n")))
    # One row per rule: at most a few for every three columns.
    places = [(sets.index(s := tuple(sorted((*determinant, target)))), k, [s.index(c) for c in determinant], s.index(target))
              for k, (determinant, target) in enumerate(rules)]
    table = counted_lines.sparkSession.createDataFrame(places, "set int, rule int, d array<int>, t int")
    return counted.join(F.broadcast(table), "set").select(
        "rule", F.transform("d", lambda i: F.element_at("v", i + 1)).alias("d"), F.element_at("v", F.col("t") + 1).alias("t"), "n")


def _errors(counted_lines: DataFrame, rules: list[Rule]) -> dict[int, tuple[int, int, int]]:
    """Lines, determinant values and exceptions of each rule that has any repeated determinant value."""
    per_value = _value_counts(counted_lines, rules).groupBy("rule", "d").agg(F.sum("n").alias("n"), F.max("n").alias("kept")).where("n > 1")
    found = per_value.groupBy("rule").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v"), F.sum(F.col("n") - F.col("kept")).alias("e"))
    return {r["rule"]: (r["n"], r["v"], r["e"]) for r in found.collect()}  # one row per rule


def column_dependencies(lines: DataFrame, columns: list[str], share: float = 0.01, key: str = "cmplnt_num",
                        part: float = 0.05) -> tuple[DataFrame, DataFrame]:
    """Rules that at most ``share`` of their lines break, and their conflicting values.

    NULL, '' and ' ' are missing: a line counts where determinant and target are present and the
    determinant's value occurs at least twice. A pair is left out where one of
    its columns alone determines the target. ``part`` is the share of lines,
    picked by a hash of ``key``, on which hopeless rules are ruled out.

    The first result has ``determinant``, ``target``, ``n_lines``, ``n_values`` and
    ``n_exceptions``; the second one each determinant value with several target
    values, and their lines.
    """
    picked = F.pmod(F.xxhash64(key), F.lit(10_000)) < int(part * 10_000)
    counted = stored(lines.select(picked.alias("_picked"), *(cells.blank_to_null(c, cells.MISSING_OR_SPACE).alias(c) for c in columns))
                     .groupBy("_picked", *columns).agg(F.count(F.lit(1)).alias("n")), "value_combinations")
    total = counted.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    first = counted.where("_picked")
    holding: dict[Rule, tuple[int, int, int]] = {}
    for size in (1, 2):
        rules = [(d, t) for d in combinations(sorted(columns), size) for t in columns
                 if t not in d and not any(((c,), t) in holding for c in d)]
        if not rules:
            continue
        broken = {k for k, (_, _, e) in _errors(first, rules).items() if e > share * total}
        rules = [rule for k, rule in enumerate(rules) if k not in broken]
        if rules:
            holding |= {rules[k]: found for k, found in _errors(counted, rules).items() if found[2] <= share * found[0]}

    spark, rules = lines.sparkSession, list(holding)
    rows = [(k, ",".join(d), t, *holding[d, t]) for k, (d, t) in enumerate(rules)]
    table = spark.createDataFrame(rows, "rule int, determinant string, target string, n_lines long, n_values long, n_exceptions long")
    if not rules:
        values = spark.createDataFrame([], "rule int, d array<string>, t string, n long")
    else:
        values = _value_counts(counted, rules)
    several = values.groupBy("rule", "d").agg(F.count(F.lit(1)).alias("targets")).where("targets > 1").drop("targets")
    conflicts = values.join(several, ["rule", "d"]).join(F.broadcast(table), "rule").select(
        "determinant", "target", F.col("d").alias("determinant_values"), F.col("t").alias("target_value"), "n")
    return table.drop("rule"), conflicts
