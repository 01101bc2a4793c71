"""Count stores, CSV imports and rules between columns, on parts of the stored tables and on made-up lines."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

from frames import spark_rows
from pyspark.sql import functions as F

from blotter.operators import dependencies, incremental
from blotter.operators.descriptives import descriptive_tables
from blotter.session import fresh_dir
from blotter.sources.tables import complaint_lines, unique_complaint_lines


def test_any_split_of_files_equals_a_full_recount(spark, small_dir):
    lines = complaint_lines(spark, small_dir)
    part = F.pmod(F.xxhash64("cmplnt_num", F.lit(1)), F.lit(3))
    store = fresh_dir(spark, "split_store")
    # The last file overlaps with both others, and the second one arrives twice.
    for name, file in (("a", lines.where(part == 0)), ("b", lines.where(part == 1)), ("b", lines.where(part == 1)),
                       ("c", lines.where(part > 0).unionByName(lines.where(part == 0).limit(50)))):
        incremental.merge_file(file, name, store)
    raised = incremental.raised_counts(spark.read.schema(incremental.SCHEMA).parquet(store))
    total = raised.groupBy("source_table", "k1", "k2").agg(F.sum("n_new").alias("n"), F.max("n_total").alias("last"))
    assert total.where("n <> last").count() == 0
    assert spark_rows(total.drop("last")) == spark_rows(descriptive_tables(unique_complaint_lines(spark, small_dir)))
    assert raised.groupBy("file", "source_table", "k1", "k2").count().where("count > 1").count() == 0


def plain_rules(rows, columns, share):
    """Every rule tested by itself."""
    holding = {}
    for size in (1, 2):
        for d in combinations(sorted(columns), size):
            for t in set(columns) - set(d):
                groups = defaultdict(Counter)
                for row in rows:
                    if all(row[c] not in (None, "", " ") for c in (*d, t)):
                        groups[tuple(row[c] for c in d)][row[t]] += 1
                groups = [g for g in groups.values() if g.total() > 1]
                n, e = sum(g.total() for g in groups), sum(g.total() - max(g.values()) for g in groups)
                if groups and e <= share * n and not any(((c,), t) in holding for c in d if size == 2):
                    holding[d, t] = (n, len(groups), e)
    return {(",".join(d), t, *found) for (d, t), found in holding.items()}


def test_rules_equal_a_test_of_each_pair(spark):
    draw, rows = random.Random(5), []
    for k in range(1500):
        fine, shift = draw.randint(0, 20), draw.randint(0, 3)
        coarse = fine // 5 if draw.random() > 0.004 else 9
        rows.append({"key": str(k), "fine": str(fine), "coarse": str(coarse), "shift": draw.choice([str(shift), None, " "]),
                     "both": f"{fine % 7}-{shift}", "free": draw.choice(["x", "y", ""])})
    columns = ["fine", "coarse", "shift", "both", "free"]
    lines = spark.createDataFrame(rows, "key string, " + ", ".join(f"{c} string" for c in columns))
    for share in (0.01, 0.0):
        rules, conflicts = dependencies.column_dependencies(lines, columns, share, key="key")
        found = {tuple(r) for r in rules.collect()}
        assert found == plain_rules(rows, columns, share)
    rules, conflicts = dependencies.column_dependencies(lines, columns, key="key")
    errors = next(r.n_exceptions for r in rules.collect() if (r.determinant, r.target) == ("fine", "coarse"))
    wrong = conflicts.where("determinant = 'fine' and target = 'coarse' and target_value = '9'").agg(F.sum("n")).first()[0]
    assert errors == wrong > 0
    assert dependencies.column_dependencies(lines.limit(0), columns, key="key")[0].count() == 0


def test_rules_read_the_lines_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    lines = spark.createDataFrame([(k, str(k % 5), str(k % 10), "x") for k in range(200)], "key int, a string, b string, c string")
    rules, _ = dependencies.column_dependencies(lines.mapInArrow(counted, lines.schema), ["a", "b", "c"], key="key")
    assert ("b", "a") in {(r.determinant, r.target) for r in rules.collect()}
    assert read.value == 200
