"""Closer looks at the home-game effect: by season, by crowd and with dependent days.

Like the plain fits, these models need only sums over days with complaints.
What days without any complaint add comes from the calendar of each site, which
has one row per day, whatever the number of complaints.

``grid`` has a row per ``(radius_m, site, category)``, ``counts`` the sparse
daily counts ``y`` of each, and ``days`` the distinct ``(site, day)`` game days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.event_study import WINDOW_END, WINDOW_START, event_study, t_pvalue, window_days

CELL = ["radius_m", "site", "category"]


def site_calendar(grid: DataFrame, days: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every day of the window per site, with ``flag`` for game days."""
    flags = days.select("site", "day", F.lit(True).alias("_game"))
    return (grid.select("site").distinct().select("site", F.explode(window_days(start, end)).alias("day"))
            .join(flags, ["site", "day"], "left")
            .select("site", "day", F.coalesce("_game", F.lit(False)).alias("flag")))


def season_adjusted_effects(grid: DataFrame, counts: DataFrame, days: DataFrame, start: dt.date = WINDOW_START,
                            end: dt.date = WINDOW_END) -> DataFrame:
    """The game-day effect next to a constant for every calendar month.

    With one constant per month, least squares compares game days only with
    other days of their month. All it needs are each month's totals, so the
    months never become columns. A fit counts as exact when, in every month, all
    game days are equal, all other days are equal, and their difference is the
    same in all months.
    """
    month = F.trunc("day", "month").alias("month")
    calendar = site_calendar(grid, days, start, end).groupBy("site", month).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("flag").alias("f"))
    mixed = (F.col("f") > 0) & (F.col("f") < F.col("n"))
    sites = calendar.groupBy("site").agg(
        F.sum("n").alias("days"), F.sum("f").alias("games"), F.count(F.lit(1)).alias("months"),
        F.count_if(mixed).alias("n_months"), F.sum(F.col("f") - F.col("f") * F.col("f") / F.col("n")).alias("sxx"))

    flags = days.select("site", "day", F.lit(True).alias("game"))
    y, game = F.col("y"), F.col("game").isNotNull()
    monthly = (counts.where(F.col("day").between(F.lit(start), F.lit(end))).join(flags, ["site", "day"], "left")
               .groupBy(*CELL, month).agg(
                   F.sum(F.when(game, y).otherwise(0)).alias("s1"), F.sum(F.when(game, 0).otherwise(y)).alias("s0"),
                   F.sum(F.when(game, y * y).otherwise(0)).alias("q1"), F.sum(F.when(game, 0).otherwise(y * y)).alias("q0")))
    n, f, s1, s0, q1, q0 = (F.col(c) for c in ("n", "f", "s1", "s0", "q1", "q0"))
    total = s1 + s0
    # Equal differences are equal as doubles too, since both are one rounded quotient of whole numbers.
    difference = F.when(mixed, F.try_divide(s1 * (n - f) - s0 * f, f * (n - f)))
    cells = monthly.join(calendar, ["site", "month"]).groupBy(*CELL).agg(
        F.sum("s1").alias("s1"), F.sum("s0").alias("s0"), F.sum(s1 - f * total / n).alias("sxy"),
        F.sum(q1 + q0 - total * total / n).alias("syy"), F.count_if(mixed).alias("seen"),
        F.min(difference).alias("low"), F.max(difference).alias("high"),
        F.min((f * q1 == s1 * s1) & ((n - f) * q0 == s0 * s0)).alias("level"))

    # Months without complaints have a difference of 0.
    quiet = F.col("n_months") > F.col("seen")
    exact = F.col("level") & (F.when(quiet, F.least("low", F.lit(0.0))).otherwise(F.col("low"))
                              == F.when(quiet, F.greatest("high", F.lit(0.0))).otherwise(F.col("high")))
    status = (F.when(F.coalesce(F.col("s1") + F.col("s0"), F.lit(0)) == 0, "no_incidents")
              .when(F.col("n_months") == 0, "constant_flag").when(exact, "zero_residual").otherwise("ok"))
    free = (F.col("days") - F.col("months") - 1).cast("double")
    slope = F.try_divide("sxy", "sxx")
    error = F.sqrt(F.try_divide(F.greatest(F.col("syy") - slope * F.col("sxy"), F.lit(0.0)), free * F.col("sxx")))
    usable = F.col("status").isin("ok", "zero_residual")
    raw = F.try_divide("s1", "games") - F.try_divide("s0", F.col("days") - F.col("games"))
    return (grid.join(cells, CELL, "left").join(sites, "site").withColumn("status", status).select(
        F.col("radius_m").cast("int").alias("radius_m"), "site", "category", F.col("n_months").cast("int").alias("n_months"),
        F.when(usable, raw).alias("raw_slope"),
        F.when(usable, F.when(F.abs(slope) < 1e-9, 0.0).otherwise(slope)).alias("slope"),
        F.when(F.col("status") == "ok", t_pvalue(F.try_divide(slope, error), free)).alias("p_slope"), "status"))


def attendance_effects(grid: DataFrame, counts: DataFrame, schedule: DataFrame, start: dt.date = WINDOW_START,
                       end: dt.date = WINDOW_END) -> DataFrame:
    """Extra complaints per 10,000 visitors of home games.

    A game day counts when every game of the day has an attendance; ``schedule``
    has ``site``, ``game_date`` and ``attendance``. ``extra_per_10000`` sets the
    complaints of those days against the mean of days without a game;
    ``slope_per_10000`` tells whether a larger crowd brings more of them.
    """
    games = (schedule.where(F.col("game_date").between(F.lit(start), F.lit(end))).groupBy("site", F.col("game_date").alias("day"))
             .agg((F.count("attendance") == F.count(F.lit(1))).alias("counted"), F.sum("attendance").alias("a")))
    a, y, counted = F.col("a"), F.col("y"), F.col("counted")
    crowds = games.groupBy("site").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(counted).alias("n"), F.sum(F.when(counted, a).otherwise(0)).alias("sa"),
        F.sum(F.when(counted, (a * a).cast("decimal(38,0)"))).alias("saa"))
    sums = (counts.where(F.col("day").between(F.lit(start), F.lit(end))).join(games, ["site", "day"], "left")
            .groupBy(*CELL).agg(
                F.sum(F.when(counted.isNull(), y).otherwise(0)).alias("free"), F.sum(F.when(counted, y).otherwise(0)).alias("sy"),
                F.sum(F.when(counted, (y * y).cast("decimal(38,0)"))).alias("syy"),
                F.sum(F.when(counted, (a * y).cast("decimal(38,0)"))).alias("say")))
    rows = grid.join(sums, CELL, "left").join(crowds, "site", "left").select(*CELL, *(
        F.coalesce(c, F.lit(0)).cast("decimal(19,0)").alias(c)
        for c in ("games", "n", "sa", "saa", "free", "sy", "syy", "say")))

    def product(x, z):
        return F.col(x) * F.col(z)

    # Whole numbers up to here, so that an exact line is recognised.
    rows = rows.select(*CELL, "games", "n", "sa", "free", "sy", (product("n", "saa") - product("sa", "sa")).alias("xx"),
                       (product("n", "syy") - product("sy", "sy")).alias("yy"),
                       (product("n", "say") - product("sa", "sy")).alias("xy"))
    xx, yy, xy, n = (F.col(c).cast("double") for c in ("xx", "yy", "xy", "n"))
    free_days = F.lit(float((end - start).days + 1)) - F.col("games").cast("double")
    extra = F.col("sy").cast("double") - n * F.try_divide(F.col("free").cast("double"), free_days)
    slope = F.when(F.col("xx") > 0, xy / xx)
    # Residuals as a whole number too, where it fits.
    whole = F.try_subtract(F.try_multiply("xx", "yy"), F.try_multiply("xy", "xy"))
    left = F.try_divide(F.coalesce(whole.cast("double"), xx * yy - xy * xy), xx)
    exact = left <= 0
    error = F.sqrt(F.try_divide(left, (n - 2) * xx))
    return rows.select(
        F.col("radius_m").cast("int").alias("radius_m"), "site", "category", F.col("n").cast("int").alias("n_days"),
        F.col("sa").cast("bigint").alias("visitors"),
        F.try_divide(10000 * extra, F.col("sa").cast("double")).alias("extra_per_10000"), (10000 * slope).alias("slope_per_10000"),
        F.when((n >= 3) & slope.isNotNull() & ~exact, t_pvalue(F.try_divide(slope, error), n - 2)).alias("p_slope"))


def day_dependence_errors(grid: DataFrame, counts: DataFrame, days: DataFrame, lags: int = 7, start: dt.date = WINDOW_START,
                          end: dt.date = WINDOW_END) -> DataFrame:
    """Standard errors of the game-day effect that allow for neighbouring days being alike (Newey-West).

    The products of neighbouring residuals split into products of two counts,
    which a window over the few days before each count sums up; of a count and
    a mean, for which it matters only how many neighbours are game days; and of
    two means, which the calendar alone decides. So days without complaints are
    never listed.
    """
    calendar = site_calendar(grid, days, start, end).withColumn("t", F.datediff("day", F.lit(start)))
    game = F.col("flag").cast("int")

    def near(after: int):
        """Weighted number of game days and of all days within ``lags`` days, before or after."""
        at = Window.partitionBy("site").orderBy("t")
        games, others = F.lit(0.0), F.lit(0.0)
        for k in range(1, lags + 1):
            neighbour = F.lag(game, k * after).over(at)
            weight = 1 - k / (lags + 1)
            games = games + F.coalesce(weight * neighbour, F.lit(0.0))
            others = others + F.coalesce(weight * (1 - neighbour), F.lit(0.0))
        return games, others

    (g_before, o_before), (g_after, o_after) = near(1), near(-1)
    calendar = calendar.select("site", "day", "t", "flag", g_before.alias("gb"), o_before.alias("ob"),
                               (g_before + g_after).alias("g"), (o_before + o_after).alias("o"))
    # Weighted pairs of neighbouring days in the whole window: two game days, two others, one of each.
    pairs = calendar.groupBy("site").agg(
        F.sum(F.when(F.col("flag"), F.col("gb")).otherwise(0.0)).alias("n11"),
        F.sum(F.when(F.col("flag"), 0.0).otherwise(F.col("ob"))).alias("n00"),
        F.sum(F.when(F.col("flag"), F.col("ob")).otherwise(F.col("gb"))).alias("n10"))

    y, flag, t = F.col("y"), F.col("flag"), F.col("t")
    before = Window.partitionBy(*CELL).orderBy("t").rangeBetween(-lags, -1)

    def earlier(of_game: bool):
        """Sum of ``(1 - distance / (lags + 1)) * y`` over earlier counts, as the weight is linear in the day."""
        part = F.when(flag == F.lit(of_game), y).otherwise(0)
        plain, timed = F.sum(part).over(before), F.sum(part * t).over(before)
        return F.coalesce(plain - (t * plain - timed) / (lags + 1), F.lit(0.0))

    seen = (counts.join(calendar, ["site", "day"]).select(*CELL, "y", "flag", "g", "o", earlier(True).alias("e1"),
                                                          earlier(False).alias("e0")))

    def when(of_game: bool, value):
        return F.sum(F.when(flag == F.lit(of_game), value).otherwise(0.0))

    sums = seen.groupBy(*CELL).agg(
        when(True, y * y).alias("q1"), when(False, y * y).alias("q0"), when(True, y * F.col("e1")).alias("y11"),
        when(False, y * F.col("e0")).alias("y00"), (when(True, y * F.col("e0")) + when(False, y * F.col("e1"))).alias("y10"),
        when(True, y * F.col("g")).alias("yg1"), when(True, y * F.col("o")).alias("yo1"),
        when(False, y * F.col("g")).alias("yg0"), when(False, y * F.col("o")).alias("yo0"))
    fits = event_study(grid, counts, days, start, end)
    rows = fits.join(sums, CELL, "left").join(pairs, "site")

    n1 = F.col("n_event_days").cast("double")
    n0 = F.col("n_days") - n1
    m1, m0 = F.col("intercept") + F.col("slope"), F.col("intercept")
    c = {name: F.col(name) for name in ("q1", "q0", "y11", "y00", "y10", "yg1", "yo1", "yg0", "yo0", "n11", "n00", "n10")}
    squares = ((c["q1"] - n1 * m1 * m1) / (n1 * n1) + (c["q0"] - n0 * m0 * m0) / (n0 * n0))
    # Products of neighbouring residuals: of two game days, two others, and one of each.
    both_games = c["y11"] - m1 * c["yg1"] + m1 * m1 * c["n11"]
    both_others = c["y00"] - m0 * c["yo0"] + m0 * m0 * c["n00"]
    one_each = c["y10"] - m0 * c["yo1"] - m1 * c["yg0"] + m1 * m0 * c["n10"]
    variance = squares + 2 * (both_games / (n1 * n1) + both_others / (n0 * n0) - one_each / (n1 * n0))
    s2 = (c["q1"] + c["q0"] - n1 * m1 * m1 - n0 * m0 * m0) / (n1 + n0 - 2)
    ok = F.col("status") == "ok"
    out = rows.select(*CELL, "slope", "status", "n_days", F.when(ok, F.sqrt(s2 * (1 / n0 + 1 / n1))).alias("plain_se"),
                      F.when(ok, F.sqrt(F.greatest(variance, F.lit(0.0)))).alias("robust_se"))
    return out.select(*CELL, "slope", "plain_se", "robust_se", t_pvalue(
        F.try_divide("slope", "robust_se"), (F.col("n_days") - 2).cast("double")).alias("p_robust"), "status")
