"""Fit summaries on made-up fit tables, against brute-force computations."""

from __future__ import annotations

import numpy as np
import pytest

from blotter.operators import effects as E


def _fits(spark):
    # Made-up fits: two sites, four radii, three categories plus "all".
    rows = []
    rng = np.random.default_rng(7)
    for site in ("North", "South"):
        for radius in (250, 500, 1000, 2000):
            for cat in ("A", "B, with comma", "C", "all"):
                p = 0.01 if cat in ("A", "all") or (cat == "C" and site == "North") else 0.2
                if cat == "C" and radius == 2000:
                    p = 0.3
                slope = float(rng.normal(1.0, 2.0))
                rows.append((radius, site, cat, 2556, 500, 0.5, slope, 0.01, p, 0.001, "ok"))
    rows.append((250, "South", "D", 2556, 500, None, None, None, None, None, "no_incidents"))
    return spark.createDataFrame(rows, "radius_m int, site string, category string, n_days int, "
                                       "n_event_days int, intercept double, slope double, "
                                       "explained_variance double, p_slope double, p_intercept double, "
                                       "status string")


def test_robust_categories(spark):
    got = {(r.site, r.category): r for r in E.robust_categories(_fits(spark), 4).collect()}
    assert set(got) == {("North", "A"), ("South", "A"), ("North", "all"), ("South", "all")}
    assert all(r.n_radii == 4 and r.min_slope <= r.max_slope for r in got.values())


def _box(values):
    v = np.sort(np.array(values))
    q1, med, q3 = (float(np.quantile(v, q)) for q in (0.25, 0.5, 0.75))
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    return (len(v), q1, med, q3, float(v[v >= lo].min()), float(v[v <= hi].max()),
            int(((v < lo) | (v > hi)).sum()))


def test_effect_box_summary_matches_numpy(spark):
    fits = _fits(spark)
    out = E.effect_box_summary(fits, E.robust_categories(fits, 4))
    pdf = fits.toPandas()
    vals = pdf[(pdf.p_slope <= 0.05) & (pdf.category != "all") & (pdf.category == "A")]
    want = {}
    for site, g in vals.groupby("site"):
        want[("site", site, None, None)] = _box(g.slope)
    for (site, radius), g in vals.groupby(["site", "radius_m"]):
        want[("site_radius", site, radius, None)] = _box(g.slope)
    for (site, cat), g in vals.groupby(["site", "category"]):
        want[("site_category", site, None, cat)] = _box(g.slope)
    got = {(r.grouping_set, r.site, r.radius_m, r.category):
           (r.n, r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker, r.n_outliers)
           for r in out.collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k])


def test_measures_counts_and_comparison(spark):
    fits = _fits(spark)
    m = E.effect_measures(fits)
    assert m.count() == 32
    counts = {(r.site, r.radius_m): r for r in E.significant_counts(fits).collect()}
    assert counts[("South", 250)].n_fits == 4 and counts[("South", 250)].n_with_p == 3
    cmp = E.site_comparison(m, "North", "South").collect()
    assert len(cmp) == 16
    for r in cmp:
        assert r.slope_gap == pytest.approx(r.north_slope - r.south_slope)
    ranks = E.ranked_effects(fits).where("radius_m = 250 and site = 'South'").orderBy("rank").collect()
    assert [r.rank for r in ranks] == [1, 2, 3, 4, 5] and ranks[-1].slope is None
