"""Summaries of event-study fits: effects, rankings, significance and spreads.

Fit tables have one row per radius, site and category (hundreds of rows), so
windows and small joins here run on tiny inputs; only
:func:`significant_points` touches complaint rows, through a semi-join to the
short list of significant categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.event_study import ALL


def effect_measures(fits: DataFrame) -> DataFrame:
    """Event-day mean, difference and relative effect of each usable fit."""
    usable = fits.where(F.col("p_slope").between(0.0, 1.0))
    return usable.select(
        "radius_m", "site", "category", "intercept",
        (F.col("intercept") + F.col("slope")).alias("event_day_mean"),
        F.col("slope").alias("difference"),
        F.when(F.col("intercept") != 0, F.try_divide(F.col("slope"), F.col("intercept")))
        .alias("relative_effect"),
        "p_slope")


def site_comparison(measures: DataFrame, north_site: str, south_site: str) -> DataFrame:
    """Both sites' effects side by side per radius and category."""
    n = measures.where(F.col("site") == north_site).select(
        "radius_m", "category", F.col("difference").alias("north_slope"),
        F.col("relative_effect").alias("north_relative"), F.col("p_slope").alias("north_p"))
    s = measures.where(F.col("site") == south_site).select(
        "radius_m", "category", F.col("difference").alias("south_slope"),
        F.col("relative_effect").alias("south_relative"), F.col("p_slope").alias("south_p"))
    both = n.join(s, ["radius_m", "category"], "full_outer")
    return both.select(
        "radius_m", "category", F.lit(north_site).alias("north_site"),
        F.lit(south_site).alias("south_site"), "north_slope", "south_slope",
        "north_relative", "south_relative",
        (F.col("north_slope") - F.col("south_slope")).alias("slope_gap"), "north_p", "south_p")


def ranked_effects(fits: DataFrame) -> DataFrame:
    """Rank within radius and site by slope, largest first, NULL slopes last."""
    w = Window.partitionBy("radius_m", "site").orderBy(F.desc_nulls_last("slope"), F.asc("category"))
    return fits.select("radius_m", "site", "category", "slope", "p_slope",
                       F.row_number().over(w).alias("rank"))


def significant_fits(fits: DataFrame, alpha: float = 0.05, categories=None) -> DataFrame:
    """Fits with ``p_slope <= alpha``, optionally for listed categories."""
    out = fits.where(F.col("p_slope") <= alpha)
    if categories is not None:
        out = out.where(F.col("category").isin(*list(categories)))
    return out


def robust_categories(fits: DataFrame, n_radii: int, alpha: float = 0.05) -> DataFrame:
    """Per site, categories whose slope is significant at every radius."""
    sig = F.col("p_slope") <= alpha
    per = fits.groupBy("site", "category").agg(
        F.count_if(F.coalesce(sig, F.lit(False))).alias("n_sig"),
        F.count_distinct("radius_m").alias("n_r"),
        F.min("slope").alias("min_slope"), F.max("slope").alias("max_slope"))
    return per.where((F.col("n_sig") == n_radii) & (F.col("n_r") == n_radii)).select(
        "site", "category", F.lit(n_radii).cast("int").alias("n_radii"), "min_slope", "max_slope")


def significant_counts(fits: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Fits, fits with a p-value, significant and significant positive, per site and radius."""
    rows = fits.where(F.col("category") != ALL)
    sig = F.coalesce(F.col("p_slope") <= alpha, F.lit(False))
    return rows.groupBy("site", "radius_m").agg(
        F.count(F.lit(1)).alias("n_fits"),
        F.count("p_slope").alias("n_with_p"),
        F.count_if(sig).alias("n_significant"),
        F.count_if(sig & (F.col("slope") > 0)).alias("n_positive"))


def box_summary(values: DataFrame, value: str, sets: dict[str, list[str]],
                all_keys: list[str]) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier counts per group of each grouping set.

    ``sets`` maps a grouping-set name to its key columns; keys absent from a
    set are NULL in its rows. Quartiles are exact with linear interpolation.
    """
    out = None
    for name, keys in sets.items():
        q = values.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile(value, [0.25, 0.5, 0.75]).alias("qs"))
        q = q.select(*keys, "n", F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("median"),
                     F.col("qs")[2].alias("q3"))
        iqr = F.col("q3") - F.col("q1")
        lo, hi = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
        v = F.col(value)
        stats = (values.join(q, keys, "inner").groupBy(*keys, "n", "q1", "median", "q3")
                 .agg(F.min(F.when(v >= lo, v)).alias("lower_whisker"),
                      F.max(F.when(v <= hi, v)).alias("upper_whisker"),
                      F.count_if((v < lo) | (v > hi)).alias("n_outliers")))
        filled = stats.select(F.lit(name).alias("grouping_set"), *[
            (F.col(k) if k in keys else F.lit(None)).alias(k) for k in all_keys],
            "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers")
        out = filled if out is None else out.unionByName(filled, allowMissingColumns=True)
    return out


def effect_box_summary(fits: DataFrame, robust: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Box statistics of significant slopes of robust categories."""
    cats = robust.where(F.col("category") != ALL).select("category").distinct()
    vals = (fits.where((F.col("p_slope") <= alpha) & (F.col("category") != ALL))
            .join(cats, "category", "left_semi"))
    sets = {"site": ["site"], "site_radius": ["site", "radius_m"],
            "site_category": ["site", "category"]}
    out = box_summary(vals, "slope", sets, ["site", "radius_m", "category"])
    return out.select("grouping_set", "site", F.col("radius_m").cast("int").alias("radius_m"),
                      F.col("category").cast("string").alias("category"),
                      "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers")


def significant_points(subsets: DataFrame, fits: DataFrame, radius: int = 250,
                       alpha: float = 0.05) -> DataFrame:
    """Subset rows at ``radius`` whose category is significant there at either site."""
    cats = (fits.where((F.col("radius_m") == radius) & (F.col("p_slope") < alpha)
                       & (F.col("category") != ALL)).select("category").distinct())
    rows = subsets.where(F.col("radius_m") == radius)
    return (rows.join(cats, "category", "left_semi")
            .select("site", "cmplnt_num", "start_date", "category", "latitude", "longitude",
                    "is_event_day"))
