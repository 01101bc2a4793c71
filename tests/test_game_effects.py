"""Closer game-effect models against dense calculations with made-up counts, and odd inputs."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.operators import event_study as ES
from blotter.operators import game_effects as G
from blotter.operators import spatial
from blotter.operators.significance import adjusted_p_values

START, END = dt.date(2012, 1, 10), dt.date(2012, 6, 20)
DAYS = [START + dt.timedelta(k) for k in range((END - START).days + 1)]


@pytest.fixture(scope="module")
def made_up(spark):
    """Counts of two categories at one site, and its games; ``shift`` is the first with May raised by 5."""
    draw = np.random.default_rng(6)
    games = [d for d in DAYS if d.month >= 3 and draw.random() < 0.4]
    y = {"few": draw.poisson(0.3, len(DAYS)), "many": draw.poisson(6, len(DAYS))}
    y["shift"] = y["few"] + np.array([5 * (d.month == 5) for d in DAYS])
    y["level"] = np.array([3 + (d in games) + d.month for d in DAYS])
    y["none"] = np.zeros(len(DAYS), int)
    rows = [(250, "N", c, d, int(n)) for c, ns in y.items() for d, n in zip(DAYS, ns) if n]
    counts = spark.createDataFrame(rows, "radius_m int, site string, category string, day date, y long")
    grid = spark.createDataFrame([(250, "N", c) for c in y], "radius_m int, site string, category string")
    return y, games, grid, counts, spark.createDataFrame([("N", d) for d in games], "site string, day date")


def test_season_adjustment_equals_a_fit_with_month_columns(made_up):
    y, games, grid, counts, days = made_up
    got = {r.category: r for r in G.season_adjusted_effects(grid, counts, days, START, END).collect()}
    flag = np.array([d in games for d in DAYS], float)
    x = np.column_stack([flag] + [[d.month == m for d in DAYS] for m in range(1, 7)]).astype(float)
    for c in ("few", "many", "shift"):
        fit, (sse,), _, _ = np.linalg.lstsq(x, y[c], rcond=None)
        error = np.sqrt(sse / (len(DAYS) - 7) * np.linalg.inv(x.T @ x)[0, 0])
        assert got[c].slope == pytest.approx(fit[0]) and got[c].status == "ok"
        assert (got[c].p_slope < 0.05) == (abs(fit[0] / error) > 1.9755)
    assert got["shift"].slope == pytest.approx(got["few"].slope) and got["shift"].p_slope == pytest.approx(got["few"].p_slope)
    assert got["level"].status == "zero_residual" and got["level"].slope == pytest.approx(1) and got["level"].p_slope is None
    assert got["none"].status == "no_incidents" and got["none"].n_months == 4


def test_no_games_at_all(made_up):
    _, _, grid, counts, days = made_up
    none = days.limit(0)
    assert {r.status for r in G.season_adjusted_effects(grid, counts, none, START, END).collect()} == {"constant_flag", "no_incidents"}
    crowds = none.select("site", F.col("day").alias("game_date"), F.lit(1).alias("attendance"))
    assert {(r.n_days, r.visitors, r.p_slope) for r in G.attendance_effects(grid, counts, crowds, START, END).collect()} == {(0, 0, None)}
    assert G.day_dependence_errors(grid, counts, none, 7, START, END).count() == 5


def test_attendance_equals_a_dense_fit(spark, made_up):
    y, games, grid, counts, _ = made_up
    draw = random.Random(2)
    crowd = {d: draw.randint(9_000, 40_000) for d in games}
    unknown = games[3]
    rows = [("N", d, None if d == unknown else n) for d, n in crowd.items()] + [("N", games[5], 1000)]
    crowd[games[5]] += 1000
    found = G.attendance_effects(grid, counts, spark.createDataFrame(rows, "site string, game_date date, attendance int"), START, END)
    got = {r.category: r for r in found.collect()}
    counted = [k for k, d in enumerate(DAYS) if d in crowd and d != unknown]
    a = np.array([crowd[DAYS[k]] for k in counted], float)
    usual = [k for k, d in enumerate(DAYS) if d not in crowd]
    for c in ("few", "many"):
        assert got[c].n_days == len(counted) and got[c].visitors == a.sum()
        assert got[c].slope_per_10000 == pytest.approx(1e4 * np.polyfit(a, y[c][counted], 1)[0])
        extra = y[c][counted].sum() - len(counted) * y[c][usual].mean()
        assert got[c].extra_per_10000 == pytest.approx(1e4 * extra / a.sum())
    assert got["none"].p_slope is None and got["none"].slope_per_10000 == 0


def test_dependent_days_equal_a_dense_calculation(made_up):
    y, games, grid, counts, days = made_up
    flag = np.array([d in games for d in DAYS])
    for lags in (1, 7):
        got = {r.category: r for r in G.day_dependence_errors(grid, counts, days, lags, START, END).collect()}
        for c in ("few", "many", "shift"):
            e = y[c] - np.where(flag, y[c][flag].mean(), y[c][~flag].mean())
            u = np.where(flag, e / flag.sum(), -e / (~flag).sum())
            total = u @ u + sum(2 * (1 - k / (lags + 1)) * (u[k:] @ u[:-k]) for k in range(1, lags + 1))
            assert got[c].robust_se == pytest.approx(np.sqrt(max(total, 0)))


def test_adjusted_p_values_with_ties_and_short_runs(spark):
    draw = random.Random(9)
    p = [draw.choice([None, 0.0, 1.0, round(draw.random() ** 3, 2)]) for _ in range(400)]
    rows = spark.createDataFrame(list(enumerate(p)), "id int, p double")
    known = sorted(v for v in p if v is not None)
    want = {t: min(1.0, min(len(known) * s / sum(v <= s for v in known) for s in known if s >= t)) for t in set(known)}
    for run in (7, 100_000):
        got = {r.id: r.p_adjusted for r in adjusted_p_values(rows, "p", run).collect()}
        assert len(got) == 400 and all(got[k] == (None if v is None else pytest.approx(want[v])) for k, v in enumerate(p))
    assert adjusted_p_values(rows.where("p is null"), "p").count() == p.count(None)


def test_nearest_of_hundreds_of_sites(spark):
    draw = random.Random(1)
    places = [(f"s{k:03}", draw.gauss(40, 0.4), draw.gauss(-74, 0.4)) for k in range(300)]
    places += [("pole", 89.9, 10.0), ("date line", 0.0, 179.99), ("twin", places[0][1], places[0][2])]
    points = [(draw.gauss(40, 0.5), draw.gauss(-74, 0.5)) for _ in range(500)]
    points += [(0.0, -179.99), (89.9, -170.0), (-90.0, 0.0), (places[0][1], places[0][2]), (12.0, 100.0)]
    sites = spark.createDataFrame(places, "site string, latitude double, longitude double")
    rows = spark.createDataFrame([(k, *p) for k, p in enumerate(points)], "id int, latitude double, longitude double")
    every = rows.crossJoin(sites.toDF("site", "a", "b")).groupBy("id").agg(F.min(F.struct(
        spatial.sphere_distance(F.col("latitude"), F.col("longitude"), F.col("a"), F.col("b")).alias("distance"), "site")).alias("m"))
    want = {r.id: (r.m.site, r.m.distance) for r in every.collect()}
    got = {r.id: (r.site, r.distance) for r in spatial.nearest_site(rows, sites).collect()}
    assert got == want and got[500][0] == "date line" and got[501][0] == "pole"
    assert spatial.nearest_site(rows, sites.limit(0)).count() == 0


def test_grid_has_every_category(spark):
    boxes = spark.createDataFrame([("N", 250), ("S", 250)], "site string, radius_m int")
    assert ES.cell_grid(boxes, spark.createDataFrame([("A",), ("B",)], "category string")).count() == 6
