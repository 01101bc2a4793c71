"""Event study: do complaints near a site rise on its home-game days?

For every radius, site and category (plus ``all``) the model is the least
squares fit ``y = a + b * flag`` over the days of a window, where ``y`` is the
day's complaint count in the site's box and ``flag`` marks home-game days.
With a 0/1 regressor the fit reduces to sums: the totals ``S1`` and ``S0`` on
flagged and other days, the number of such days ``n1`` and ``n0``, and
``sum(y^2)``. Days without complaints add nothing to any sum, so the fits
never need the dense day grid: one grouped aggregate over the sparse daily
counts gives every fit at once, and the grid of cells is joined only to keep
a row for each cell. Sums are integers, so results do not depend on how the
rows are partitioned.

Two-sided p-values use the Student t distribution through the regularized
incomplete beta function of the Commons Math library that ships with Spark,
called with ``reflect`` on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import cells

ALL = "all"
WINDOW_START = dt.date(2009, 1, 1)
WINDOW_END = dt.date(2015, 12, 31)


# --- inputs ------------------------------------------------------------------

def located_lines(lines: DataFrame, start: dt.date = WINDOW_START,
                  envelope: tuple[float, float, float, float] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Dated, categorised, located lines: ``(cmplnt_num, start_date, category, latitude, longitude)``.

    ``keep`` names further columns to carry along.
    Filters run cheapest first: coordinates (and the optional ``(lat_min,
    lat_max, lon_min, lon_max)`` envelope, open bounds), then the category,
    then the calendar parse of the start date, so the parse only runs for
    lines near a site.
    """
    lat, lon = cells.as_double("latitude"), cells.as_double("longitude")
    located = lines.select("cmplnt_num", "cmplnt_fr_dt", F.col("ofns_desc").alias("category"),
                           lat.alias("latitude"), lon.alias("longitude"), *(keep or []))
    near = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    if envelope:
        near = near & ((F.col("latitude") > envelope[0]) & (F.col("latitude") < envelope[1])
                       & (F.col("longitude") > envelope[2]) & (F.col("longitude") < envelope[3]))
    return (located.where(near).where(cells.is_present("category"))
            .select("cmplnt_num", cells.us_date("cmplnt_fr_dt").alias("start_date"), "category",
                    "latitude", "longitude", *(keep or []))
            .where(F.col("start_date") >= F.lit(start)))


def tag_event_days(tagged: DataFrame, days: DataFrame) -> DataFrame:
    """Add ``is_event_day``: the row's site had a game on its start date.

    ``days`` holds distinct ``(site, day)`` pairs, bounded by sites times
    days; the planner broadcasts it from its size estimate, and adaptive
    execution re-checks the measured size.
    """
    flags = days.select("site", F.col("day").alias("start_date"), F.lit(True).alias("_game"))
    out = tagged.join(flags, ["site", "start_date"], "left")
    return out.withColumn("is_event_day", F.coalesce(F.col("_game"), F.lit(False))).drop("_game")


def subset_counts(subsets: DataFrame) -> DataFrame:
    """Rows, distinct days and distinct categories per radius, site and flag."""
    return subsets.groupBy("radius_m", "site", "is_event_day").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("start_date").alias("n_days"),
        F.count_distinct("category").alias("n_categories"))


def daily_counts(subsets: DataFrame) -> DataFrame:
    """Complaints per radius, site, day and category, and for ``all`` categories.

    One aggregate with two grouping sets; ``grouping()`` marks the ``all`` rows.
    """
    keyed = subsets.select("radius_m", "site", F.col("start_date").alias("day"), "category")
    sets = [["radius_m", "site", "day", "category"], ["radius_m", "site", "day"]]
    counted = (keyed.groupingSets(sets, "radius_m", "site", "day", "category")
               .agg(F.count(F.lit(1)).alias("y"), F.grouping("category").alias("rolled")))
    return counted.select(
        "radius_m", "site", "day",
        F.when(F.col("rolled") == 1, F.lit(ALL)).otherwise(F.col("category")).alias("category"),
        F.col("y").cast("bigint").alias("y"))


def cell_grid(boxes: DataFrame, categories: DataFrame) -> DataFrame:
    """Every ``(radius_m, site, category)``: boxes times categories plus ``all``.

    The result itself is this product; each category carries the short list of
    boxes along and unfolds it.
    """
    # One row, bounded by the short lookup of sites.
    pairs = F.broadcast(boxes.select(F.lit(1).alias("one"), "radius_m", "site").groupBy("one").agg(
        F.collect_set(F.struct("radius_m", "site")).alias("pairs")))
    cats = categories.select("category").unionByName(
        categories.sparkSession.range(1).select(F.lit(ALL).alias("category"))).distinct()
    return cats.withColumn("one", F.lit(1)).join(pairs, "one").select(F.inline("pairs"), "category")


def window_days(start: dt.date, end: dt.date) -> Column:
    return F.sequence(F.lit(start), F.lit(end))


def daily_series(grid: DataFrame, counts: DataFrame, days: DataFrame,
                 start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> DataFrame:
    """Zero-filled daily counts for every grid cell and every day of the window."""
    dense = grid.select("radius_m", "site", "category", F.explode(window_days(start, end)).alias("day"))
    flags = days.where(F.col("day").between(F.lit(start), F.lit(end))).select(
        "site", "day", F.lit(True).alias("_game"))
    out = (dense.join(counts, ["radius_m", "site", "category", "day"], "left")
           .join(flags, ["site", "day"], "left"))
    return out.select("radius_m", "site", "category", "day",
                      F.coalesce(F.col("_game"), F.lit(False)).alias("flag"),
                      F.coalesce(F.col("y"), F.lit(0)).cast("bigint").alias("y"))


# --- fits ----------------------------------------------------------------------

def t_pvalue(t: Column, df: Column) -> Column:
    """Two-sided Student-t p-value: I_{df/(df+t^2)}(df/2, 1/2)."""
    x = df / (df + t * t)
    beta = F.call_function("reflect", F.lit("org.apache.commons.math3.special.Beta"),
                           F.lit("regularizedBeta"), x, df / 2.0, F.lit(0.5))
    return F.when(t.isNotNull() & df.isNotNull() & (df > 0), beta.try_cast("double"))


def fit_from_sums(sums: DataFrame) -> DataFrame:
    """Least-squares estimates from per-cell sums.

    ``sums`` has ``n`` (days), ``n1`` (flagged days), ``s1``, ``s0`` (totals on
    flagged and other days) and ``q`` (sum of squares). The residual sum of
    squares is decided exactly with decimal arithmetic before it is turned
    into a double, so a perfect fit is recognised as one.
    """
    n, n1 = F.col("n").cast("long"), F.col("n1").cast("long")
    n0 = n - n1
    s1, s0, q = F.col("s1").cast("long"), F.col("s0").cast("long"), F.col("q").cast("long")
    dec = "decimal(38,0)"
    sse_num = (q.cast(dec) * n0.cast(dec) * n1.cast(dec)
               - s1.cast(dec) * s1.cast(dec) * n0.cast(dec)
               - s0.cast(dec) * s0.cast(dec) * n1.cast(dec))
    status = (F.when((s0 + s1) == 0, F.lit("no_incidents"))
              .when((n0 == 0) | (n1 == 0), F.lit("constant_flag"))
              .when(sse_num == 0, F.lit("zero_residual"))
              .otherwise(F.lit("ok")))
    estimable = F.col("status").isin("zero_residual", "ok")
    a = F.when(estimable, F.try_divide(s0.cast("double"), n0.cast("double")))
    b = F.when(estimable, F.try_divide(s1.cast("double"), n1.cast("double"))
               - F.try_divide(s0.cast("double"), n0.cast("double")))
    sse = F.try_divide(sse_num.cast("double"), (n0 * n1).cast("double"))
    dfree = (n - 2).cast("double")
    s2 = F.try_divide(sse, dfree)
    se_b = F.sqrt(s2 * (F.try_divide(F.lit(1.0), n0.cast("double"))
                        + F.try_divide(F.lit(1.0), n1.cast("double"))))
    se_a = F.sqrt(F.try_divide(s2, n0.cast("double")))
    tested = F.col("status") == "ok"
    ev = F.when(estimable, F.col("slope") * F.col("slope") * n0 * n1 / (n * n).cast("double"))
    return (sums.withColumn("status", status)
            .withColumn("intercept", a).withColumn("slope", b)
            .withColumn("p_slope", F.when(tested, t_pvalue(F.try_divide(F.col("slope"), se_b), dfree)))
            .withColumn("p_intercept", F.when(tested, t_pvalue(F.try_divide(F.col("intercept"), se_a), dfree)))
            .withColumn("explained_variance", ev))


FIT_COLUMNS = ["radius_m", "site", "category", "n_days", "n_event_days", "intercept", "slope",
               "explained_variance", "p_slope", "p_intercept", "status"]


def event_study(grid: DataFrame, counts: DataFrame, days: DataFrame,
                start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> DataFrame:
    """One fit per grid cell from sparse daily counts and the game calendar.

    ``counts`` holds ``(radius_m, site, category, day, y)`` for days with
    complaints; ``days`` the distinct ``(site, day)`` game days.
    """
    n_days = (end - start).days + 1
    in_window = days.where(F.col("day").between(F.lit(start), F.lit(end)))
    flags = in_window.select("site", "day", F.lit(True).alias("flag"))
    per_site = in_window.groupBy("site").agg(F.count(F.lit(1)).alias("n1"))
    flagged = (counts.where(F.col("day").between(F.lit(start), F.lit(end)))
               .join(flags, ["site", "day"], "left"))
    is_game = F.coalesce(F.col("flag"), F.lit(False))
    sums = flagged.groupBy("radius_m", "site", "category").agg(
        F.sum(F.when(is_game, F.col("y")).otherwise(0)).alias("s1"),
        F.sum(F.when(is_game, 0).otherwise(F.col("y"))).alias("s0"),
        F.sum(F.col("y") * F.col("y")).alias("q"))
    cellsums = (grid.join(sums, ["radius_m", "site", "category"], "left")
                .join(per_site, "site", "left")
                .select("radius_m", "site", "category", F.lit(n_days).alias("n"),
                        F.coalesce("n1", F.lit(0)).alias("n1"),
                        F.coalesce("s1", F.lit(0)).alias("s1"),
                        F.coalesce("s0", F.lit(0)).alias("s0"),
                        F.coalesce("q", F.lit(0)).alias("q")))
    return _fits(cellsums)


def _fits(cellsums: DataFrame) -> DataFrame:
    fitted = fit_from_sums(cellsums)
    return fitted.select(
        F.col("radius_m").cast("int"), "site", "category",
        F.col("n").cast("int").alias("n_days"), F.col("n1").cast("int").alias("n_event_days"),
        "intercept", "slope", "explained_variance", "p_slope", "p_intercept", "status")


def event_study_original_flagging(grid: DataFrame, counts: DataFrame, schedule: DataFrame,
                               start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> DataFrame:
    """The event study with the original flagging rules.

    A date is a game date when any site has a game; ``g`` counts those games
    (doubleheaders and both sites included). On a game date a cell's count is
    multiplied by ``g`` and the day is flagged only if the cell has a
    complaint that day, so ``n_event_days`` differs per cell.
    """
    n_days = (end - start).days + 1
    games = (schedule.where(F.col("game_date").between(F.lit(start), F.lit(end)))
             .groupBy(F.col("game_date").alias("day")).agg(F.count(F.lit(1)).alias("g")))
    withg = (counts.where(F.col("day").between(F.lit(start), F.lit(end)))
             .join(games, "day", "left"))
    is_game = F.col("g").isNotNull()
    y = F.when(is_game, F.col("y") * F.col("g")).otherwise(F.col("y"))
    sums = withg.groupBy("radius_m", "site", "category").agg(
        F.count_if(is_game & (F.col("y") > 0)).alias("n1"),
        F.sum(F.when(is_game, y).otherwise(0)).alias("s1"),
        F.sum(F.when(is_game, 0).otherwise(y)).alias("s0"),
        F.sum(y * y).alias("q"))
    cellsums = (grid.join(sums, ["radius_m", "site", "category"], "left")
                .select("radius_m", "site", "category", F.lit(n_days).alias("n"),
                        F.coalesce("n1", F.lit(0)).alias("n1"),
                        F.coalesce("s1", F.lit(0)).alias("s1"),
                        F.coalesce("s0", F.lit(0)).alias("s0"),
                        F.coalesce("q", F.lit(0)).alias("q")))
    return _fits(cellsums)


def event_study_dense(series: DataFrame) -> DataFrame:
    """The same fits from a dense daily series, by Spark's regression aggregates.

    A slower cross-check of :func:`event_study` for small inputs.
    """
    x = F.col("flag").cast("double")
    y = F.col("y").cast("double")
    return series.groupBy("radius_m", "site", "category").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count_if("flag").alias("n_event_days"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_slope(y, x).alias("slope"))
