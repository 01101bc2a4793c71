"""Fits from sums against known values, Spark ML and a dense series."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.operators import event_study as ES
from blotter.operators import spatial


def test_fit_from_sums_known_regression(spark):
    # y = 3, 5, 0 on flagged days and 1, 0, 2, 1 on other days.
    sums = spark.createDataFrame([(7, 3, 8, 4, 9 + 25 + 0 + 1 + 0 + 4 + 1)], "n int, n1 int, s1 long, s0 long, q long")
    r = ES.fit_from_sums(sums).collect()[0]
    assert r.status == "ok"
    assert r.intercept == pytest.approx(1.0)
    assert r.slope == pytest.approx(1.666667, abs=1e-6)
    assert r.p_slope == pytest.approx(0.258629, abs=1e-6)
    assert r.p_intercept == pytest.approx(0.295559, abs=1e-6)
    assert r.explained_variance == pytest.approx(0.680272, abs=1e-6)


def test_fit_matches_spark_ml(spark):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    ys = [(1.0, 4), (1.0, 2), (1.0, 7), (0.0, 1), (0.0, 0), (0.0, 3), (0.0, 2), (0.0, 1), (0.0, 5)]
    df = spark.createDataFrame(ys, "x double, y long")
    model = LinearRegression(featuresCol="f", labelCol="y", regParam=0.0, solver="normal").fit(
        VectorAssembler(inputCols=["x"], outputCol="f").transform(df.withColumn("y", F.col("y").cast("double"))))
    s = df.agg(F.count("*").alias("n"), F.sum("x").cast("int").alias("n1"),
               F.sum(F.when(F.col("x") == 1, F.col("y")).otherwise(0)).alias("s1"),
               F.sum(F.when(F.col("x") == 0, F.col("y")).otherwise(0)).alias("s0"),
               F.sum(F.col("y") * F.col("y")).alias("q"))
    r = ES.fit_from_sums(s).collect()[0]
    assert r.slope == pytest.approx(model.coefficients[0])
    assert r.intercept == pytest.approx(model.intercept)
    assert r.p_slope == pytest.approx(model.summary.pValues[0], abs=1e-9)
    assert r.p_intercept == pytest.approx(model.summary.pValues[1], abs=1e-9)


def test_statuses(spark):
    rows = [(10, 3, 0, 0, 0), (10, 0, 0, 5, 9), (10, 2, 4, 0, 8), (10, 3, 3, 7, 20)]
    sums = spark.createDataFrame(rows, "n int, n1 int, s1 long, s0 long, q long")
    got = [(r.status, r.slope is None, r.p_slope is None) for r in ES.fit_from_sums(sums).collect()]
    # zero_residual: y is 2 on both flagged days and 0 elsewhere.
    assert got[0] == ("no_incidents", True, True)
    assert got[1] == ("constant_flag", True, True)
    assert got[2] == ("zero_residual", False, True)
    assert got[3][0] == "ok"


def _tiny_study(spark):
    start, end = dt.date(2010, 1, 1), dt.date(2010, 1, 10)
    boxes = spark.createDataFrame([("N", 250, 0.0, 1.0, 0.0, 1.0), ("N", 500, -1.0, 2.0, -1.0, 2.0)],
                                  "site string, radius_m int, lat_min double, lat_max double, "
                                  "lon_min double, lon_max double")
    subsets = spark.createDataFrame(
        [(250, "N", "1", dt.date(2010, 1, 2), "A"), (250, "N", "2", dt.date(2010, 1, 2), "B"),
         (500, "N", "1", dt.date(2010, 1, 2), "A"), (500, "N", "3", dt.date(2010, 1, 5), "A"),
         (500, "N", "4", dt.date(2010, 1, 5), "A")],
        "radius_m int, site string, cmplnt_num string, start_date date, category string")
    days = spark.createDataFrame([("N", dt.date(2010, 1, 2)), ("N", dt.date(2010, 1, 9))], "site string, day date")
    cats = spark.createDataFrame([("A",), ("B",), ("C",)], "category string")
    grid = ES.cell_grid(boxes, cats)
    counts = ES.daily_counts(subsets)
    return grid, counts, days, start, end


def test_sparse_fits_equal_dense_series(spark):
    grid, counts, days, start, end = _tiny_study(spark)
    series = ES.daily_series(grid, counts, days, start, end)
    assert series.count() == 2 * 4 * 10
    total = {(r.radius_m, r.day): r.y for r in series.where("category = 'all'").collect()}
    parts = {}
    for r in series.where("category <> 'all'").collect():
        parts[(r.radius_m, r.day)] = parts.get((r.radius_m, r.day), 0) + r.y
    assert total == parts
    sparse = {(r.radius_m, r.category): r for r in ES.event_study(grid, counts, days, start, end).collect()}
    dense = {(r.radius_m, r.category): r for r in ES.event_study_dense(series).collect()}
    assert set(sparse) == set(dense)
    for k, r in sparse.items():
        d = dense[k]
        assert r.n_days == d.n_days == 10 and r.n_event_days == d.n_event_days == 2
        if r.status == "ok":
            assert r.slope == pytest.approx(d.slope) and r.intercept == pytest.approx(d.intercept)
    assert sparse[(250, "C")].status == "no_incidents"


def test_original_flagging_weights_and_flags(spark):
    grid, counts, _, start, end = _tiny_study(spark)
    schedule = spark.createDataFrame([("N", dt.date(2010, 1, 2)), ("S", dt.date(2010, 1, 2)),
                                      ("N", dt.date(2010, 1, 9))], "site string, game_date date")
    fits = {(r.radius_m, r.category): r for r in
            ES.event_study_original_flagging(grid, counts, schedule, start, end).collect()}
    # Jan 2 has two games; only cells with complaints that day are flagged.
    assert fits[(500, "A")].n_event_days == 1
    assert fits[(500, "A")].intercept == pytest.approx(2 / 9)
    assert fits[(500, "A")].slope == pytest.approx(2 - 2 / 9)


def test_grid_join_equals_a_test_of_every_box(spark):
    boxes = spatial.radius_boxes(spark.createDataFrame([("N", 40.8, -73.9), ("S", 40.75, -73.85)],
                                                       "site string, latitude double, longitude double"))
    pts = spark.range(0, 4000).select(
        F.col("id").cast("string").alias("cmplnt_num"),
        (40.70 + (F.col("id") % 97) * 0.0015).alias("latitude"),
        (-73.95 + (F.col("id") % 89) * 0.0015).alias("longitude"))
    a = sorted(map(tuple, spatial.points_in_boxes(pts, boxes).collect()))
    every_box = boxes.collect()
    b = sorted((*p, x.site, x.radius_m) for p in pts.collect() for x in every_box
               if x.lat_min < p.latitude < x.lat_max and x.lon_min < p.longitude < x.lon_max)
    assert a == b and len(a) > 0


def test_boxes_nest_and_edges_are_open(spark):
    boxes = spark.createDataFrame([("N", 250, 0.0, 1.0, 0.0, 1.0)],
                                  "site string, radius_m int, lat_min double, lat_max double, "
                                  "lon_min double, lon_max double")
    pts = spark.createDataFrame([("in", 0.5, 0.5), ("edge", 1.0, 0.5), ("corner", 0.0, 0.0)],
                                "cmplnt_num string, latitude double, longitude double")
    assert [r.cmplnt_num for r in spatial.points_in_boxes(pts, boxes).collect()] == ["in"]
    real = spatial.radius_boxes(spark.createDataFrame([("N", 40.8, -73.9)],
                                                      "site string, latitude double, longitude double"))
    rows = sorted(real.collect(), key=lambda r: r.radius_m)
    for small, big in zip(rows, rows[1:]):
        assert big.lat_min < small.lat_min < small.lat_max < big.lat_max
    # A degree of latitude is about 111.05 km long there.
    assert rows[0].lat_max - 40.8 == pytest.approx(0.25 / 111.05, rel=1e-3)


def test_summaries_read_a_written_fit_table(spark, small_dir):
    from blotter.plans import events

    written = events.event_study(spark, small_dir)
    path = written.inputFiles()[0].rsplit("/", 1)[0]
    a = sorted(map(str, events.ranked_effects(spark, small_dir).collect()))
    b = sorted(map(str, events.ranked_effects(spark, small_dir, fits_path=path).collect()))
    assert a == b
