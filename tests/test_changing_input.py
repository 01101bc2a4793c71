"""Jobs over input that changes, comes as a folder of files, or is processed twice."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from blotter.plans import events, exports, profile, streams
from blotter.session import fresh_dir

LOOKUPS = ["areas", "acs_poverty", "acs_age", "venues", "season_pages", "game_pages"]


def copied(spark, source: str, lines, name: str) -> str:
    """A folder of study tables whose complaints are ``lines``, stored as several files."""
    folder = fresh_dir(spark, name)
    for table in LOOKUPS:
        spark.read.parquet(f"{source}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    lines.repartition(3).write.parquet(f"{folder}/complaints.parquet")
    return folder


def rows(df) -> Counter:
    return Counter(map(str, df.collect()))


def test_streams_read_a_folder_of_files(spark, small_dir):
    folder = copied(spark, small_dir, spark.read.parquet(f"{small_dir}/complaints.parquet"), "files")
    for job in (streams.daily_counts_stream, streams.validity_summary_stream):
        assert rows(job(spark, folder, max_files=2)) == rows(job(spark, small_dir)), job.__name__


def test_typed_complaints_twice_into_one_folder(spark, small_dir):
    out = fresh_dir(spark, "typed_twice")
    first = exports.typed_complaints(spark, small_dir, out)
    second = exports.typed_complaints(spark, small_dir, out)
    assert second.count() == first.count() == second.select("cmplnt_num").distinct().count()


def test_quarantine_names_the_reason(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/complaints.parquet").where("cmplnt_num != 'cmplnt_num'").limit(5)
    header = lines.select(*[F.lit(c).alias(c) for c in lines.columns]).limit(1)
    # Made up for the test: a number with a line break behind it is no complaint number.
    broken = lines.limit(1).withColumn("cmplnt_num", F.lit("123456789\n"))
    out = fresh_dir(spark, "quarantine")
    exports.typed_complaints(spark, copied(spark, small_dir, lines.union(header).union(broken), "broken"), out)
    reasons = spark.read.parquet(f"{out}/*/quarantine").select("reason").collect()
    assert sorted(r.reason for r in reasons) == ["bad_key", "header"]


def test_subsets_flagged_by_games_of_any_site(spark, small_dir):
    own, any_site = events.event_subsets(spark, small_dir), events.event_subsets_any_site(spark, small_dir)
    keys = [c for c in own.columns if c != "is_event_day"]
    assert rows(own.select(*keys)) == rows(any_site.select(*keys).distinct())
    games = Counter(r.game_date for r in events.schedule(spark, small_dir).collect())
    repeats = any_site.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.max("is_event_day").alias("game")).collect()
    assert all(r.n == max(1, games[r.start_date]) and r.game == (r.start_date in games) for r in repeats)
    assert any(r.n > 1 for r in repeats)


def test_daily_series_adds_up_to_the_subsets(spark, small_dir):
    series = events.daily_event_series(spark, small_dir)
    totals = {(r.radius_m, r.site): r.y for r in series.where("category = 'all'").groupBy("radius_m", "site").agg(
        F.sum("y").alias("y")).collect()}
    days = F.col("start_date").between(F.lit("2009-01-01"), F.lit("2015-12-31"))
    subsets = events.event_subsets(spark, small_dir).where(days).groupBy("radius_m", "site").count().collect()
    assert {k: n for k, n in totals.items() if n} == {(r.radius_m, r.site): r["count"] for r in subsets}
    sizes = {r["count"] for r in series.groupBy("radius_m", "site", "category").count().collect()}
    assert sizes == {2556}


def test_date_year_extremes(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/complaints.parquet")
    found = {r.col_name: (r.min_year, r.max_year) for r in profile.date_year_extremes(spark, small_dir).collect()}
    for c in ("cmplnt_fr_dt", "cmplnt_to_dt", "rpt_dt"):
        years = [int(r[0][6:10]) for r in lines.select(c).collect() if r[0] and r[0][6:10].isdigit()]
        assert found[c] == (min(years), max(years))


def test_a_line_that_does_not_parse_stops_the_job(spark):
    from blotter.sources import text

    path = fresh_dir(spark, "lines")
    spark.createDataFrame([("no tuple",)], "value string").write.text(path)
    with pytest.raises(Exception, match="does not parse"):
        text.read_count_tuples(spark, path, "year").collect()


def test_every_line_quarantined_or_none(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/complaints.parquet").where("cmplnt_num <> 'cmplnt_num'").limit(50)
    bad = copied(spark, small_dir, lines.withColumn("cmplnt_num", F.concat("cmplnt_num", F.lit(" "))), "bad_keys")
    assert exports.typed_complaints(spark, bad).count() == 0
    assert {r.reason for r in exports.quarantined_complaints(spark, bad).collect()} == {"bad_key"}
    good = copied(spark, small_dir, lines, "good_keys")
    aside = exports.quarantined_complaints(spark, good)
    assert aside.count() == 0 and aside.columns[-1] == "reason" and len(aside.columns) == 25


def test_study_takes_radii_dates_and_categories(spark, small_dir):
    import datetime as dt

    every = {(r.radius_m, r.site, r.category): r for r in events.event_study(spark, small_dir).collect()}
    some = events.event_study(spark, small_dir, radii=(500, 1500), categories=["PETTY THEFT"]).collect()
    assert {(r.radius_m, r.category) for r in some} == {(r, c) for r in (500, 1500) for c in ("PETTY THEFT", "all")}
    assert all(r == every[r.radius_m, r.site, r.category] for r in some if r.radius_m == 500)
    year = events.event_study(spark, small_dir, start=dt.date(2012, 1, 1), end=dt.date(2012, 12, 31)).first()
    assert year.n_days == 366
    fits = events.event_study(spark, small_dir, radii=(250, 500)).collect()
    want = {(r.site, r.category) for r in fits if all(
        any(f.site == r.site and f.category == r.category and f.radius_m == m and f.p_slope is not None and f.p_slope <= 0.9 for f in fits)
        for m in (250, 500))}
    robust = events.robust_categories(spark, small_dir, alpha=0.9, radii=(250, 500)).collect()
    assert want and {(r.site, r.category) for r in robust} == want
