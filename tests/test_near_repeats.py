"""Near repeats against a count over all pairs, on made-up incidents."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pandas as pd

from blotter.operators.near_repeats import _partners, near_repeats


def pair_counts(points: list, feet: int, days: int) -> tuple:
    near = [((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 <= feet * feet, abs(a[2] - b[2]).days <= days)
            for a, b in combinations(points, 2)]
    return len(points), sum(s for s, _ in near), sum(t for _, t in near), sum(s and t for s, t in near)


def test_equals_all_pairs(spark):
    draw, day = random.Random(4), dt.date(2012, 2, 20)
    groups = {
        "spread": [(draw.randrange(-900, 900), draw.randrange(900), day + dt.timedelta(draw.randrange(60))) for _ in range(150)],
        "one place": [(7, 7, day + dt.timedelta(draw.randrange(200))) for _ in range(80)],
        "one day": [(draw.randrange(5) * 100, 0, day) for _ in range(60)],
        "apart": [(0, 0, day), (10**9, 2 * 10**9, day + dt.timedelta(900))],
        "edge": [(0, 0, day), (60, 80, day + dt.timedelta(14)), (61, 80, day + dt.timedelta(15))],
        "single": [(1, 1, day)],
    }
    rows = [(c, *p) for c, points in groups.items() for p in points]
    incidents = spark.createDataFrame(rows, "category string, x int, y int, day date").repartition(5)
    for feet, days in ((100, 14), (0, 0)):
        got = {r.category: r for r in near_repeats(incidents, feet, days).collect()}
        assert {c: tuple(r[1:5]) for c, r in got.items()} == {
            c: pair_counts(p, feet, days) for c, p in groups.items() if len(p) > 1}
        assert got["apart"].expected_pairs == 0 and got["apart"].ratio is None
    assert near_repeats(incidents.limit(0)).count() == 0


def test_few_pairs_are_held_at_a_time():
    draw = random.Random(5)
    rows = pd.DataFrame([(draw.randrange(300), draw.randrange(300), draw.randrange(40), draw.randrange(1, 4), draw.random() < 0.7)
                         for _ in range(300)], columns=["x", "y", "day", "n", "home"])
    points = list(rows.itertuples(index=False))
    want = sum(a.n * b.n for a in points if a.home for b in points
               if (a.x - b.x) ** 2 + (a.y - b.y) ** 2 <= 50 ** 2 and abs(a.day - b.day) <= 7)
    assert [_partners(rows, 50, 7, most) for most in (1, 100, 1 << 20)] == [want] * 3
