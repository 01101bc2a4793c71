"""Descriptive count tables of complaints by time, category and lag.

The line-level tables are one ``groupBy`` each over de-duplicated lines; every
aggregate combines map-side first, so a hot category (a tenth of all lines)
costs one partial row per task, not a skewed shuffle. Roll-ups (shares, ranks,
top-k, lag histograms) run on the aggregated tables; an unpartitioned window
is used only over hours and minutes, which are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import cells
from blotter.operators.ordering import numbered


def counts_by_year(lines: DataFrame, date_col: str = "cmplnt_fr_dt") -> DataFrame:
    """Lines per start year; undated lines form the NULL group."""
    return (lines.groupBy(cells.last4_year(date_col).alias("year"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select("year", "n", cells.log_count("n").alias("log_n")))


def counts_by_hour_minute(lines: DataFrame, time_col: str = "cmplnt_fr_tm",
                          fold_24: bool = True) -> DataFrame:
    """Lines per start hour and minute, the NULL group included."""
    hour, minute = cells.time_parts(time_col, fold_24=fold_24)
    return (lines.groupBy(hour.alias("hour"), minute.alias("minute"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select("hour", "minute",
                    cells.hour_minute_label(F.col("hour"), F.col("minute")).alias("label"), "n"))


def counts_by_hour(hour_minute: DataFrame) -> DataFrame:
    """Sum minute counts into hours (minutes truncate); rank in hour order."""
    hours = (hour_minute.where(F.col("hour").isNotNull())
             .groupBy("hour").agg(F.sum("n").cast("bigint").alias("n")))
    return hours.select("hour", "n", F.row_number().over(Window.orderBy("hour")).alias("rank"))


def minute_heaping(hour_minute: DataFrame) -> DataFrame:
    """How start times heap on whole and half hours.

    ``share`` is the class's lines over all lines with an hour; ``minutes``
    is the number of distinct minute values in the class.
    """
    timed = hour_minute.where(F.col("hour").isNotNull())
    by_class = (timed.groupBy(cells.minute_class(F.col("minute")).alias("minute_class"))
                .agg(F.sum("n").cast("bigint").alias("n"),
                     F.count_distinct("minute").cast("int").alias("minutes")))
    total = F.sum("n").over(Window.partitionBy())
    return by_class.select("minute_class", "n", (F.col("n") / total).alias("share"), "minutes")


def counts_by_category_year(lines: DataFrame, category_col: str = "ofns_desc",
                            date_col: str = "cmplnt_fr_dt") -> DataFrame:
    """Lines per category and start year; an undated line blanks both keys."""
    year = cells.last4_year(date_col)
    category = F.when(year.isNotNull(), cells.blank_to_null(category_col))
    return (lines.groupBy(category.alias("category"), year.alias("year"))
            .agg(F.count(F.lit(1)).alias("n")))


def counts_by_year_pair(lines: DataFrame, start_col: str = "cmplnt_fr_dt",
                        report_col: str = "rpt_dt") -> DataFrame:
    """Lines per start year and report year; a missing start blanks both."""
    start = cells.last4_year(start_col)
    report = F.when(start.isNotNull(), cells.last4_year(report_col))
    return (lines.groupBy(start.alias("start_year"), report.alias("report_year"))
            .agg(F.count(F.lit(1)).alias("n")))


def reporting_lag_histogram(pairs: DataFrame, min_year: int = 1900) -> DataFrame:
    """Sum year-pair counts by report year minus start year (start > min_year)."""
    lag = (F.col("report_year") - F.col("start_year")).alias("lag_years")
    return (pairs.where(F.col("start_year").isNotNull() & F.col("report_year").isNotNull()
                        & (F.col("start_year") > min_year))
            .groupBy(lag).agg(F.sum("n").cast("bigint").alias("n"))
            .select("lag_years", "n", cells.log_count("n").alias("log_n")))


def century_miscodes(pairs: DataFrame, gap: int = 100) -> DataFrame:
    """Year pairs exactly ``gap`` years apart: likely century typing errors."""
    return (pairs.where(F.col("start_year").isNotNull() & F.col("report_year").isNotNull()
                        & ((F.col("report_year") - F.col("start_year")) == gap))
            .select("start_year", "report_year", "n"))


def category_totals(category_year: DataFrame, min_year: int = 2006) -> DataFrame:
    """Summed yearly counts per non-NULL category from ``min_year`` on."""
    return (category_year.where((F.col("year") >= min_year) & F.col("category").isNotNull())
            .groupBy("category").agg(F.sum("n").cast("bigint").alias("n")))


def category_shares(totals: DataFrame) -> DataFrame:
    """Share of all categorised lines, rank by falling count, running share.

    Ties rank by category text. Categories may be free text, so they are ranked
    and summed by ranges, not in one task.
    """
    ranked = numbered(totals.select("category", "n"), [F.desc("n"), "category"], name="rank", summed="n")
    return ranked.select("category", "n", "total", (F.col("n") / F.col("total")).alias("share"),
                         F.col("rank").cast("int").alias("rank"), (F.col("running") / F.col("total")).alias("cum_share"))


def top_k_categories(shares: DataFrame, k: int = 6) -> DataFrame:
    return shares.where(F.col("rank") <= k).select("rank", "category", "n", "share", "cum_share")


def top_category_trends(category_year: DataFrame, top: DataFrame, min_year: int = 2006) -> DataFrame:
    """Yearly counts of the top categories; ``top`` has at most k rows."""
    return (category_year.where(F.col("year") >= min_year)
            .join(F.broadcast(top.select("category", "rank")), "category")
            .select("category", "year", "n", "rank"))


def category_period_change(category_year: DataFrame, min_year: int = 2006) -> DataFrame:
    """Change from a category's first to its last year with lines, in percent."""
    rows = category_year.where((F.col("year") >= min_year) & F.col("category").isNotNull())
    per = rows.groupBy("category").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.min_by("n", "year").cast("bigint").alias("n_first"),
        F.max_by("n", "year").cast("bigint").alias("n_last"))
    change = (F.col("n_last") - F.col("n_first")) / F.col("n_first") * 100.0
    return per.select("category", "first_year", "last_year", "n_first", "n_last",
                      change.alias("change_pct"))


def counts_by_area_year(lines: DataFrame, areas: DataFrame, lo: int = 2005, hi: int = 2015,
                        date_col: str = "cmplnt_fr_dt", area_col: str = "boro_nm", by: tuple[str, ...] = ()) -> DataFrame:
    """Complete lines per start year and area, ``lo <= year <= hi``, and per column of ``by``.

    The area matches ``areas.area_name`` ignoring case and surrounding spaces;
    ``areas`` is a fixed lookup of a few rows; the planner broadcasts it by size.
    """
    year = F.regexp_extract(F.col(date_col), r"^[^/]*/[^/]*/([0-9]{4})", 1)
    complete = (cells.is_present("cmplnt_num") & cells.is_present(date_col)
                & cells.is_present(area_col))
    keyed = (lines.where(complete)
             .select(F.when(year != "", year.try_cast("int")).alias("year"),
                     F.upper(F.trim(F.col(area_col))).alias("area_key"), *by)
             .where(F.col("year").between(lo, hi)))
    lookup = areas.select(F.upper(F.trim("area_name")).alias("area_key"),
                          F.col("area_name").alias("area"))
    # Only one row per year and area text is left to look up.
    counts = keyed.groupBy("year", "area_key", *by).agg(F.count(F.lit(1)).alias("n"))
    return (counts.join(lookup, "area_key")
            .groupBy("year", "area", *by).agg(F.sum("n").cast("bigint").alias("n")))


# --- the four tables in one pass --------------------------------------------

def _start_year_text(c: str):
    return F.when(cells.is_present(c), F.substring(F.col(c), -4, 4))


def descriptive_tables(lines: DataFrame) -> DataFrame:
    """Year, hour-minute, category-year and year-pair tables from one scan.

    Each line yields one ``(source_table, k1, k2)`` row per table through
    ``inline``; a single aggregate then counts all four tables at once.
    """
    start = _start_year_text("cmplnt_fr_dt")
    report = _start_year_text("rpt_dt")
    tm = F.col("cmplnt_fr_tm")
    parts = F.split(tm, ":")
    timed = cells.is_present(tm) & (F.size(parts) >= 3)
    hour = F.when(timed, F.element_at(parts, 1))
    minute = F.when(timed, F.element_at(parts, 2))
    category = F.when(start.isNotNull(), cells.blank_to_null("ofns_desc"))
    def row(table, k1, k2):
        return F.struct(F.lit(table).alias("source_table"), k1.alias("k1"), k2.alias("k2"))

    rows = F.array(
        row("year", start, F.lit(None).cast("string")),
        row("hour_minute", hour, minute),
        row("category_year", category, start),
        row("year_pair", start, F.when(start.isNotNull(), report)),
    )
    return (lines.select(F.inline(rows))
            .groupBy("source_table", "k1", "k2").agg(F.count(F.lit(1)).alias("n")))


# --- weeks ------------------------------------------------------------------

def weekly_comparison(complaints: DataFrame, weeks: int = 4, date_col: str = "rpt_dt", area_col: str = "boro_nm",
                      category_col: str = "ofns_desc") -> DataFrame:
    """Complaints of the last ``weeks`` weeks next to those of the same weeks a year (52 weeks) before.

    One row per week (Monday to Sunday), area and category for every week of the
    data and every combination that occurs. Complaints are counted per week
    first, so the windows only run over weeks. ``n_year_ago`` is NULL where those
    weeks begin before the first report.
    """
    keys = ["area", "category"]
    dated = complaints.where(F.col(date_col).isNotNull()).select(
        F.col(date_col).alias("day"), F.date_add(F.trunc(date_col, "week"), 6).alias("week_end"),
        F.col(area_col).alias("area"), F.col(category_col).alias("category"))
    counts = dated.groupBy("week_end", *keys).agg(F.count(F.lit(1)).alias("n"), F.min("day").alias("first"))
    span = counts.agg(F.min("first").alias("begin"), F.min("week_end").alias("low"), F.max("week_end").alias("high"))
    every = (counts.select(*keys).distinct().crossJoin(F.broadcast(span))  # one row
             .select(*keys, "begin", F.explode(F.expr("sequence(low, high, interval 7 days)")).alias("week_end")))
    same = (F.col("a.week_end") == F.col("b.week_end")) & F.col("a.area").eqNullSafe(F.col("b.area")) \
        & F.col("a.category").eqNullSafe(F.col("b.category"))
    weekly = every.alias("a").join(counts.alias("b"), same, "left").select(
        "a.week_end", "a.area", "a.category", "begin", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_week"))
    line = Window.partitionBy(*keys).orderBy("week_end")
    recent = weekly.withColumn("n_recent", F.sum("n_week").over(line.rowsBetween(1 - weeks, 0)))
    compared = recent.withColumn("n_year_ago", F.when(
        F.date_sub("week_end", 52 * 7 + 7 * weeks - 1) >= F.col("begin"), F.lag("n_recent", 52).over(line)))
    change = F.try_divide((F.col("n_recent") - F.col("n_year_ago")) * 100.0, F.col("n_year_ago"))
    return compared.select("week_end", *keys, "n_week", F.col("n_recent").alias(f"n_{weeks}_weeks"), "n_year_ago",
                           change.alias("change_pct"))
