"""Column profiles and anomaly listings of raw complaint lines.

Profiles over many columns unpivot each line into ``(col_name, value)`` rows
with ``inline`` and aggregate once, so one job covers every column. Listings
(late reports, reversed intervals, missing cells) are plain filters that
stream through the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import cells


def unpivot_cells(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """One ``(col_name, value)`` row per line and listed column."""
    keep = keep or []
    pairs = F.array(*[F.struct(F.lit(c).alias("col_name"), F.col(c).alias("value"))
                      for c in columns])
    return df.select(*keep, F.inline(pairs))


def key_uniqueness(lines: DataFrame, key: str = "cmplnt_num") -> DataFrame:
    """Do key values identify lines?

    A key conflicts when its lines are not identical in every column (NULL
    equals NULL, '' differs from NULL). Lines are compared by their SHA-256
    digest, so only that and the key are shuffled. Grouping by both gives the
    distinct lines with their multiplicity; grouping those by key gives each
    key's line count and its number of distinct lines. Both steps are hash
    aggregates whose map-side combine absorbs keys with many copies.
    """
    # Each cell with its length before it, so that text can't move between cells unseen.
    texts = [F.col(c).cast("string") for c in lines.columns]
    whole = F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))
    digests = lines.select(key, F.unhex(F.sha2(whole.cast("binary"), 256)).alias("_line"))
    per_line = digests.groupBy(key, "_line").agg(F.count(F.lit(1)).alias("_m"))
    per_key = per_line.groupBy(key).agg(F.sum("_m").alias("n"), F.count(F.lit(1)).alias("v"))
    return per_key.agg(
        F.sum("n").cast("bigint").alias("n_lines"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct_keys"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("n_repeated_keys"),
        F.count_if(F.col("v") > 1).cast("bigint").alias("n_conflicting_keys"),
    ).select("*", (F.col("n_distinct_keys") == F.col("n_lines")).alias("is_unique"))


SHOWN_COLUMNS = ("cmplnt_num", "cmplnt_fr_dt", "rpt_dt", "ky_cd", "pd_cd")


def missing_value_rows(lines: DataFrame, column: str = "ofns_desc",
                       tokens: tuple = (None, "", " "), show: tuple = SHOWN_COLUMNS) -> DataFrame:
    """Lines whose cell equals one of ``tokens`` exactly (``None`` is NULL)."""
    c = F.col(column)
    texts = tuple(t for t in tokens if t is not None)
    hit = c.isin(*texts) if texts else F.lit(False)
    if None in tokens:
        hit = c.isNull() | hit
    return lines.where(hit).select(*show, c.alias("value"))


def distinct_values(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct exact cell values per column; NULL is one value."""
    return unpivot_cells(lines, columns).distinct()


def _share_within(counts: DataFrame, group: str) -> DataFrame:
    """Add ``share``: n over the group's total, from a small per-group aggregate.

    The totals have one row per group, so they are broadcast back; no window
    gathers a whole group into one task.
    """
    totals = counts.groupBy(group).agg(F.sum("n").alias("_total"))
    return counts.join(F.broadcast(totals), group).withColumn(
        "share", F.col("n") / F.col("_total")).drop("_total")


def value_frequencies(lines: DataFrame, columns: list[str], keep_missing: bool = True) -> DataFrame:
    """Lines per column and exact value; share is over all input lines."""
    counts = unpivot_cells(lines, columns).groupBy("col_name", "value").agg(
        F.count(F.lit(1)).alias("n"))
    # Every line has one value per column, so a column's counts sum to the line count.
    out = _share_within(counts, "col_name")
    if not keep_missing:
        out = out.where(cells.is_present("value", cells.MISSING_OR_SPACE))
    return out.select("col_name", "value", "n", "share")


def conditional_frequencies(lines: DataFrame, givens: list[str] | None = None,
                            col: str = "prem_typ_desc") -> DataFrame:
    """Tabulate ``col`` over lines where each ``given`` column is present."""
    givens = givens or ["parks_nm", "hadevelopt"]
    tagged = lines.select(F.col(col).alias(col), F.inline(F.array(*[
        F.struct(F.lit(g).alias("given"),
                 cells.is_present(g, cells.MISSING_OR_SPACE).alias("present"))
        for g in givens]))).where("present")
    counts = tagged.groupBy("given", col).agg(F.count(F.lit(1)).alias("n"))
    return _share_within(counts, "given").select("given", col, "n", "share")


def coordinate_co_missing(lines: DataFrame, pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """Per ordered pair (a, b): lines where a is missing, counted by exact b."""
    pairs = pairs or [("x_coord_cd", "y_coord_cd"), ("y_coord_cd", "x_coord_cd"),
                      ("latitude", "longitude"), ("longitude", "latitude")]
    rows = lines.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("a_col"), F.lit(b).alias("b_col"),
                 cells.is_missing(a, cells.MISSING_OR_SPACE).alias("a_missing"),
                 F.col(b).alias("b_value"))
        for a, b in pairs]))).where("a_missing")
    return rows.groupBy("a_col", "b_col", "b_value").agg(F.count(F.lit(1)).alias("n"))


def column_extremes(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Smallest and largest value per column, as numbers and as raw text.

    One ungrouped aggregate over the lines computes every column's figures
    (string minima and maxima need no sort without grouping keys); the row is
    then stacked into one row per column.
    """
    aggs = []
    for i, c in enumerate(columns):
        num = cells.as_double(c)
        aggs += [F.count(num).cast("bigint").alias(f"k{i}"), F.min(num).alias(f"a{i}"),
                 F.max(num).alias(f"b{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    wide = lines.agg(*aggs)
    rows = ", ".join(f"'{c}', k{i}, a{i}, b{i}, lo{i}, hi{i}" for i, c in enumerate(columns))
    return wide.selectExpr(
        f"stack({len(columns)}, {rows}) as (col_name, n_numeric, min_num, max_num, min_text, max_text)")


def year_extremes(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Smallest and largest year, the characters 7 to 10, of each date column.

    One ungrouped aggregate gives all columns; other cells than four digits
    there are skipped, and a column without a year has NULLs.
    """
    years = {c: F.when(F.substring(c, 7, 4).rlike("^[0-9]{4}\\z"), F.substring(c, 7, 4)).cast("int") for c in columns}
    found = lines.agg(*(F.struct(F.lit(c).alias("col_name"), F.min(y).alias("min_year"), F.max(y).alias("max_year"))
                        .alias(c) for c, y in years.items()))
    return found.select(F.inline(F.array(*columns)))


def code_mapping(lines: DataFrame, key: str = "pd_cd", parent: str = "ky_cd") -> DataFrame:
    """Each fine code's distinct parent codes; more than one breaks the dependency."""
    both = lines.where(cells.is_present(key) & cells.is_present(parent))
    return (both.groupBy(key).agg(
        F.array_sort(F.collect_set(parent)).alias("parents"),
        F.count(F.lit(1)).alias("n_lines"))
        .select(key, "parents", F.size("parents").alias("n_parents"), "n_lines"))


def component_domains(lines: DataFrame,
                      date_cols: tuple = ("cmplnt_fr_dt", "cmplnt_to_dt", "rpt_dt"),
                      time_cols: tuple = ("cmplnt_fr_tm", "cmplnt_to_tm")) -> DataFrame:
    """Distinct month/day/year and hour/minute/second texts, with line counts."""
    specs = [(c, "/", ("month", "day", "year")) for c in date_cols]
    specs += [(c, ":", ("hour", "minute", "second")) for c in time_cols]
    structs = []
    for c, sep, names in specs:
        parts = F.split(F.col(c), "/" if sep == "/" else ":")
        usable = cells.is_present(c)
        for i, name in enumerate(names):
            structs.append(F.struct(
                F.lit(c).alias("col_name"), F.lit(name).alias("component"),
                F.when(usable, F.try_element_at(parts, F.lit(i + 1))).alias("value")))
    rows = lines.select(F.inline(F.array(*structs))).where(F.col("value").isNotNull())
    return rows.groupBy("col_name", "component", "value").agg(F.count(F.lit(1)).alias("n"))


def late_reports(lines: DataFrame, years: int = 2, start: str = "cmplnt_fr_dt",
                 reported: str = "rpt_dt") -> DataFrame:
    """Lines reported more than ``years`` calendar years after the start year."""
    sy, ry = cells.tail_year(start), cells.tail_year(reported)
    return (lines.where(cells.is_present(start) & cells.is_present(reported))
            .select("cmplnt_num", start, reported, sy.alias("start_year"), ry.alias("report_year"))
            .where(F.col("report_year") > F.col("start_year") + years))


def reversed_intervals(lines: DataFrame, start: str = "cmplnt_fr_dt", end: str = "cmplnt_to_dt") -> DataFrame:
    """Lines whose end date is before the start date (clock times ignored)."""
    return (lines.select("cmplnt_num", cells.us_date(start).alias("start_date"),
                         cells.us_date(end).alias("end_date"))
            .where(F.col("end_date") < F.col("start_date"))
            .select("cmplnt_num", "start_date", "end_date",
                    F.datediff("start_date", "end_date").alias("days_back")))


def impossible_day(c: str | Column) -> Column:
    """``MM/dd/yyyy`` with month 01-12 and day 01-31 naming no calendar day."""
    shaped = cells.us_date_in_range(c, min_year=-1, max_year=100000, calendar=False)
    return shaped & cells.us_date(c).isNull()


def anomaly_counts(lines: DataFrame, late_years: int = 2, gap: int = 100) -> DataFrame:
    """Counts of six kinds of bad lines, always six rows.

    Lines are counted once per pair of fine and parent code, then per fine
    code, which tells the codes with several parents, then in total. All three
    steps sum integers, so none sorts, and the lines are read once.
    """
    sy, ry = cells.tail_year("cmplnt_fr_dt"), cells.tail_year("rpt_dt")
    dated = cells.is_present("cmplnt_fr_dt") & cells.is_present("rpt_dt")
    late = dated & (ry > sy + late_years)
    s_date, e_date = cells.us_date("cmplnt_fr_dt"), cells.us_date("cmplnt_to_dt")
    y1, y2 = cells.last4_year("cmplnt_fr_dt"), cells.last4_year("rpt_dt")
    century = y1.isNotNull() & y2.isNotNull() & ((y2 - y1) == gap)
    hour24 = F.coalesce(F.col("cmplnt_fr_tm").startswith("24:"), F.lit(False))
    checks = {"late_report": late, "reversed_interval": e_date < s_date, "century_miscode": century,
              "start_hour_24": hour24, "impossible_start_day": impossible_day("cmplnt_fr_dt")}

    def summed():
        return [F.sum(name).alias(name) for name in checks]

    pairs = lines.groupBy("pd_cd", "ky_cd").agg(*[
        F.count_if(F.coalesce(check, F.lit(False))).alias(name) for name, check in checks.items()])
    codes = pairs.groupBy("pd_cd").agg(
        *summed(), F.count_if(cells.is_present("pd_cd") & cells.is_present("ky_cd")).alias("parents"))
    counts = codes.agg(*summed(), F.count_if(F.col("parents") > 1).alias("multi_parent_fine_code"))
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias("n"))
        for name in [*checks, "multi_parent_fine_code"]])))


def missing_counts(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: lines, NULL cells, empty cells and single-space cells.

    One ungrouped aggregate with integer counters for every column, stacked
    into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(columns):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"z{i}"), F.count_if(F.col(c) == "").alias(f"e{i}"),
                 F.count_if(F.col(c) == " ").alias(f"s{i}")]
    rows = ", ".join(f"'{c}', n_rows, z{i}, e{i}, s{i}" for i, c in enumerate(columns))
    out = lines.agg(*aggs).selectExpr(
        f"stack({len(columns)}, {rows}) as (col_name, n_rows, n_null, n_empty, n_space)")
    return out.select("col_name", *[F.col(c).cast("bigint").alias(c)
                                    for c in ("n_rows", "n_null", "n_empty", "n_space")],
                      (F.col("n_null") + F.col("n_empty") + F.col("n_space")).cast("bigint").alias("n_missing"))


def approx_distinct_profile(lines: DataFrame, columns: list[str], rsd: float = 0.02) -> DataFrame:
    """Exact present-cell counts and HyperLogLog++ distinct estimates per column.

    ``rsd`` is the relative standard deviation of the sketch; 0.02 keeps the
    estimate well inside a 10% error for every column. Sketches merge
    map-side, so a column with billions of values costs one sketch per task.
    """
    cell = unpivot_cells(lines, columns).where(cells.is_present("value", cells.MISSING_OR_SPACE))
    return cell.groupBy("col_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_present"),
        F.approx_count_distinct("value", rsd).cast("bigint").alias("n_distinct_approx"))


def approx_report_lag_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of start-to-report days per category.

    ``percentile_approx`` keeps a mergeable summary per group, so a category
    holding a large share of all lines is still summarised map-side; its
    rank error is at most ``1/accuracy`` of the group size.
    """
    start, report = cells.us_date("cmplnt_fr_dt"), cells.us_date("rpt_dt")
    lags = (lines.where(cells.is_present("ofns_desc"))
            .select(F.col("ofns_desc").alias("category"),
                    F.datediff(report, start).alias("lag"))
            .where(F.col("lag") >= 0))
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return (lags.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("category", "n", F.col("q")[0].cast("int").alias("q50"),
                    F.col("q")[1].cast("int").alias("q90"), F.col("q")[2].cast("int").alias("q99")))
