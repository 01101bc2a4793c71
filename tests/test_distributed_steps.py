"""Row numbering, streaming restarts and approximate profiles."""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from blotter.operators import descriptives, profiling
from blotter.plans import exports, profile
from blotter.session import fresh_dir
from blotter.sources import tables
from blotter.sources.tables import COMPLAINT_COLUMNS, complaint_lines, read_table, unique_complaint_lines
from blotter.streaming import complaints as stream
from frames import spark_rows


def test_categories_are_ranked_in_several_tasks(spark):
    totals = spark.range(0, 4000).select(F.concat(F.lit("c"), "id").alias("category"), (F.col("id") % 90 + 1).alias("n"))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        rows = descriptives.category_shares(totals).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(coalesce, before)
    ordered = sorted(map(tuple, totals.collect()), key=lambda r: (-r[1], r[0]))
    total, running = sum(n for _, n in ordered), 0
    for rank, ((category, n), row) in enumerate(zip(ordered, sorted(rows, key=lambda r: r["rank"]), strict=True), 1):
        running += n
        assert tuple(row)[:-1] == (category, n, total, n / total, rank, running / total)
    tasks = [r.task for r in rows]
    assert max(map(tasks.count, set(tasks))) < len(rows) / 2
    assert descriptives.category_shares(totals.limit(0)).count() == 0


def test_chunks_are_consecutive(spark, small_dir):
    out = exports.chunk_export(spark, small_dir, parts=3)
    rows = out.collect()
    n = len(rows)
    sizes = {}
    for r in rows:
        sizes[r.chunk] = sizes.get(r.chunk, 0) + 1
    assert sizes[1] == sizes[2] == n // 3 and sizes[3] == n - 2 * (n // 3)
    assert sorted(r.position for r in rows) == list(range(1, n + 1))


def test_chunk_files_are_compressed_and_whole(spark, small_dir):
    out = fresh_dir(spark, "chunks")
    rows = exports.chunk_export(spark, small_dir, parts=3, out_dir=out).collect()
    for chunk in (1, 2, 3):
        files = spark.read.option("header", True).csv(f"{out}/chunk={chunk}")
        assert all(name.endswith(".csv.gz") for name in files.inputFiles())
        assert files.columns == ["row_index", *COMPLAINT_COLUMNS]
        written = sorted((int(r.row_index), r.cmplnt_num) for r in files.select("row_index", "cmplnt_num").collect())
        assert written == sorted((r.row_index, r.cmplnt_num) for r in rows if r.chunk == chunk)


def test_chunks_of_few_and_odd_lines(spark):
    # Made-up lines: repeated lines, a header line, numbers that are none, and one number written in two ways.
    numbers = ["12", "7", "7", "007", "-3", "cmplnt_num", "x1", "", None]
    fields = [F.when(F.col("cmplnt_num") == "cmplnt_num", F.lit(c)).alias(c) for c in COMPLAINT_COLUMNS[1:]]
    lines = spark.createDataFrame([(n,) for n in numbers], "cmplnt_num string").select("cmplnt_num", *fields)

    def chunks(kept, parts):
        folder = fresh_dir(spark, "few_lines")
        kept.write.parquet(f"{folder}/complaints.parquet")
        return sorted((r.position, r.chunk, r.row_index, int(r.cmplnt_num)) for r in exports.chunk_export(spark, folder, parts).collect())

    assert chunks(lines, 3) == [(1, 1, 0, -3), (2, 2, 0, 7), (3, 3, 0, 7), (4, 3, 1, 12)]
    assert chunks(lines, 5) == [(1, 5, 0, -3), (2, 5, 1, 7), (3, 5, 2, 7), (4, 5, 3, 12)]
    assert chunks(lines.limit(0), 3) == []


def test_only_lines_with_copies_are_shuffled_whole(spark):
    lines = spark.range(100_000, 105_000).select(
        F.col("id").cast("string").alias("cmplnt_num"), *[F.concat(F.lit(c), "id").alias(c) for c in COMPLAINT_COLUMNS[1:]])
    copied = lines.unionByName(lines.where(F.col("cmplnt_num") < "100020")).unionByName(lines.limit(5))
    single, shared = tables.split_by_copies(copied)
    assert shared.count() < 100 and single.count() + shared.count() == copied.count()
    assert spark_rows(tables.distinct_lines(copied)) == spark_rows(lines)


def _stage(spark, lines, folder, parts):
    """Split lines into files that arrive one per batch."""
    for i in range(parts):
        lines.where(F.abs(F.hash("cmplnt_num")) % parts == i).coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]


def test_stream_resumes_without_double_counting(spark, small_dir):
    raw = read_table(spark, small_dir, "complaints")
    schema = raw.schema
    base = fresh_dir(spark, "stream-test")
    landing = f"{base}/landing"
    os.makedirs(landing.replace("file:", ""), exist_ok=True)
    # Made-up arrival order: the table twice over, so every line also repeats across batches.
    staged = _stage(spark, raw.union(raw), f"{base}/staged", 4)
    out, ck = f"{base}/table", f"{base}/checkpoint"

    def run():
        lines = stream.line_stream(spark, landing, schema, max_files_per_trigger=1)
        q = stream.write_updates(stream.daily_counts(lines), out, ck)
        q.awaitTermination()

    for i, part in enumerate(staged):
        for f in os.listdir(part.replace("file:", "")):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), os.path.join(landing, f"b{i}-{f}"))
        run()  # each run stops after the files present, then resumes from the checkpoint
    got = {(r.report_date, r.area): r.n for r in stream.latest_counts(spark, out, ["report_date", "area"]).collect()}
    lines = unique_complaint_lines(spark, small_dir)
    from blotter.functions import cells
    want = {(r[0], r[1]): r[2] for r in lines.select(
        cells.us_date("rpt_dt").alias("d"), cells.blank_to_null("boro_nm").alias("a"))
        .where("d is not null").groupBy("d", "a").count().collect()}
    assert got == want


def test_approx_distinct_within_ten_percent(spark, small_dir):
    est = {r.col_name: r for r in profile.approx_distinct_profile(spark, small_dir).collect()}
    lines = complaint_lines(spark, small_dir)
    for c in COMPLAINT_COLUMNS:
        present = lines.where(F.col(c).isNotNull() & ~F.col(c).isin("", " "))
        exact = present.select(c).distinct().count()
        assert est[c].n_present == present.count()
        assert abs(est[c].n_distinct_approx - exact) <= 0.1 * exact


def test_lag_quantiles_within_rank_error(spark, small_dir):
    from blotter.functions import cells

    got = {r.category: r for r in profile.approx_report_lag_quantiles(spark, small_dir).collect()}
    lines = unique_complaint_lines(spark, small_dir)
    lags = (lines.where(cells.is_present("ofns_desc"))
            .select(F.col("ofns_desc").alias("c"),
                    F.datediff(cells.us_date("rpt_dt"), cells.us_date("cmplnt_fr_dt")).alias("lag"))
            .where("lag >= 0").groupBy("c").agg(F.sort_array(F.collect_list("lag")).alias("v")).collect())
    for r in lags:
        v, n = r.v, len(r.v)
        assert got[r.c].n == n
        for q, val in ((0.5, got[r.c].q50), (0.9, got[r.c].q90), (0.99, got[r.c].q99)):
            target = math.ceil(q * n)
            tol = math.ceil(0.01 * n)
            positions = [i + 1 for i, x in enumerate(v) if x == val]
            assert positions and min(abs(p - target) for p in positions) <= max(tol, 0)


def test_validity_stream_over_several_files_equals_batch(spark, small_dir):
    from blotter.functions.rules import complaint_rules
    from blotter.functions.lookups import distinct_values
    from blotter.operators import validation

    raw = read_table(spark, small_dir, "complaints")
    rules = complaint_rules(distinct_values(read_table(spark, small_dir, "areas"), "area_name"))
    base = fresh_dir(spark, "stream-validity-test")
    staged = _stage(spark, raw, f"{base}/landing", 3)
    landing = f"{base}/landing"
    # The staged files sit one folder down; the stream reads them through a glob of the parts.
    lines = stream.line_stream(spark, landing + "/part*", raw.schema, max_files_per_trigger=1)
    q = stream.write_updates(stream.validity_counts(lines, rules), f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    got = {(r.col_name, r.label): r.n for r in
           stream.latest_counts(spark, f"{base}/table", ["col_name", "label"]).collect()}
    want = {(r.col_name, r.label): r.n for r in
            validation.validity_summary(complaint_lines(spark, small_dir), rules).collect()}
    assert got == want and len(staged) == 3


def test_command_line_lists_and_runs_jobs(spark, small_dir, capsys):
    from blotter.__main__ import jobs, main

    assert main(["--list"]) == 0
    assert "event_study" in capsys.readouterr().out
    out = fresh_dir(spark, "cli-test")
    assert main(["counts_by_year", small_dir, out]) == 0
    assert spark.read.parquet(out).count() == jobs()["counts_by_year"](spark, small_dir).count()


def test_key_check_shuffles_no_whole_lines(spark):
    rows = [("1", "a", None), ("1", None, "a"), ("2", "", "b"), ("2", None, "b"), ("3", "ab", "c"), ("3", "a", "bc"),
            ("4", "x", "y"), ("4", "x", "y"), ("5", "x", "y"), (None, "x", None), (None, "x", None)]
    found = profiling.key_uniqueness(spark.createDataFrame(rows, "k string, first string, second string"), "k")
    assert tuple(found.first()) == (11, 6, 5, 3, False)
    plan = found._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert shuffles and not any("first#" in line for line in shuffles)


def test_typed_lines_are_not_sorted_for_their_year_folders(spark, small_dir, monkeypatch):
    setting, seen = "spark.sql.maxConcurrentOutputFileWriters", {}
    before, parquet = spark.conf.get(setting), DataFrameWriter.parquet

    def write(writer, path, *args, **kwargs):
        seen[path.rsplit("/", 1)[1]] = int(spark.conf.get(setting))
        return parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write)
    typed = exports.typed_complaints(spark, small_dir)
    years = typed.select(F.year("rpt_dt")).distinct().count()
    assert seen["typed"] > years  # as many files open as there are years, so nothing is sorted or spilled
    assert spark.conf.get(setting) == before
