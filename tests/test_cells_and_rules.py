"""Edge cases of cell parsing and validation rules, on small hand-made frames."""

from __future__ import annotations

from pyspark.sql import functions as F

from blotter.functions import cells
from blotter.functions.rules import Rule, clock_time, complaint_rules, digits, float_range, int_range, us_date
from blotter.operators import descriptives as D
from blotter.operators import profiling as P
from blotter.operators import validation as V
from blotter.sources.tables import COMPLAINT_COLUMNS, drop_header_lines


def one_col(spark, values, name="c"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def labels(spark, rule_pred, values, missing=("",)):
    df = one_col(spark, values)
    rule = Rule("c", "text", rule_pred, missing)
    return [r[0] for r in df.select(rule.label()).collect()]


def test_missing_tokens_are_exact(spark):
    got = labels(spark, digits(), [None, "", " ", "12"], missing=("",))
    assert got == ["null", "null", "invalid", "valid"]
    got = labels(spark, digits(), [None, "", " ", "12"], missing=("", " "))
    assert got == ["null", "null", "null", "valid"]


def test_year_bounds_are_exclusive(spark):
    dates = ["01/01/1015", "01/01/1900", "01/01/1901", "01/01/2017", "01/01/2018", "01/01/2090"]
    assert labels(spark, us_date(), dates) == ["invalid", "invalid", "valid", "valid", "invalid", "invalid"]


def test_calendar_check_is_optional(spark):
    assert labels(spark, us_date(), ["02/31/2015"]) == ["valid"]
    assert labels(spark, us_date(calendar=True), ["02/31/2015"]) == ["invalid"]
    df = one_col(spark, ["02/31/2015", "02/28/2015", "2/3/2015"])
    assert [r[0] for r in df.select(cells.us_date("c")).collect()][0] is None
    assert [r[0] for r in df.select(cells.us_date("c")).collect()][2] is None


def test_hour_24_is_invalid_but_counts_as_hour_0(spark):
    assert labels(spark, clock_time(), ["24:00:00", "23:59:59", "12:60:00"]) == ["invalid", "valid", "invalid"]
    lines = spark.createDataFrame([("24:00:00",), ("00:30:00",), ("7:5",), (None,)], "cmplnt_fr_tm string")
    rows = {(r.hour, r.minute): r.n for r in D.counts_by_hour_minute(lines).collect()}
    assert rows[(0, 0)] == 1 and rows[(0, 30)] == 1 and rows[(None, None)] == 2


def test_digits_rule_rejects_decimal_text(spark):
    assert labels(spark, digits(), ["29.2", "44", "-3"]) == ["invalid", "valid", "invalid"]
    assert labels(spark, digits(strict=False), ["29.2"]) == ["valid"]


def test_numeric_ranges(spark):
    assert labels(spark, int_range(100, 999), ["100", "999", "1000", "abc", "99"]) == \
        ["valid", "valid", "invalid", "invalid", "invalid"]
    assert labels(spark, float_range(40.0, 41.0), ["40.0", "40.5", "41", "4e1"]) == \
        ["invalid", "valid", "invalid", "invalid"]


def test_undated_line_blanks_both_keys(spark):
    lines = spark.createDataFrame([(None, "THEFT"), ("", "THEFT"), ("01/02/2010", "")],
                                  "cmplnt_fr_dt string, ofns_desc string")
    got = {(r.category, r.year): r.n for r in D.counts_by_category_year(lines).collect()}
    assert got == {(None, None): 2, (None, 2010): 1}


def test_late_report_needs_more_than_the_gap(spark):
    lines = spark.createDataFrame([("1", "01/01/2010", "12/31/2012"), ("2", "01/01/2010", "01/01/2013")],
                                  "cmplnt_num string, cmplnt_fr_dt string, rpt_dt string")
    assert [r.cmplnt_num for r in P.late_reports(lines).collect()] == ["2"]


def test_header_lines_are_dropped_anywhere(spark):
    header = tuple(COMPLAINT_COLUMNS)
    data = tuple("x" for _ in COMPLAINT_COLUMNS)
    half = tuple(c if i % 2 else "y" for i, c in enumerate(COMPLAINT_COLUMNS))
    schema = ", ".join(f"{c} string" for c in COMPLAINT_COLUMNS)
    df = spark.createDataFrame([data, header, half, header], schema)
    assert drop_header_lines(df).count() == 2


def test_validity_summary_counts_sum_to_rows(spark):
    schema = ", ".join(f"{c} string" for c in COMPLAINT_COLUMNS)
    # Made-up lines for the test, one of them fully blank.
    rows = [tuple(None for _ in COMPLAINT_COLUMNS), tuple("" for _ in COMPLAINT_COLUMNS),
            tuple(" " for _ in COMPLAINT_COLUMNS)]
    df = spark.createDataFrame(rows, schema)
    out = V.validity_summary(df, complaint_rules(["NORTH"]))
    per_col = {}
    for r in out.collect():
        per_col[r.col_name] = per_col.get(r.col_name, 0) + r.n
    assert set(per_col.values()) == {3} and len(per_col) == 23


def test_time_parts_and_labels(spark):
    df = one_col(spark, ["07:05:00", "24:10:00", "9:1:2", "12:30"])
    h, m = cells.time_parts("c", fold_24=True)
    got = [tuple(r) for r in df.select(h, m, cells.hour_minute_label(h, m)).collect()]
    assert got == [(7, 5, "07:05"), (0, 10, "00:10"), (9, 1, "09:01"), (None, None, None)]


def test_clock_seconds_folds_hour_24(spark):
    df = one_col(spark, ["24:00:01", "01:00:00", "25:00:00"])
    assert [r[0] for r in df.select(cells.clock_seconds("c")).collect()] == [1, 3600, None]


def test_labelled_number(spark):
    df = one_col(spark, ["Attendance: 41,233", "Attendance: TBD", None])
    assert [r[0] for r in df.select(cells.labelled_number(F.col("c"), "Attendance: ")).collect()] == \
        [41233, None, None]


def test_digit_range_pattern_matches_exactly():
    import re

    for lo, hi, width in [(1901, 2017, 4), (0, 23, 2), (0, 24, 2), (5, 5, 1), (123, 4567, 4), (30, 20, 2)]:
        pattern = re.compile("^" + cells.digit_range_pattern(lo, hi, width) + "$")
        for v in range(10 ** width):
            assert bool(pattern.match(f"{v:0{width}d}")) == (lo <= v <= hi)


def test_audit_labels_each_distinct_value_once(spark):
    tested = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def short(text):
        tested.add(1)
        return text is not None and len(text) < 3

    lines = spark.range(0, 1000, 1, 4).select(F.repeat(F.lit("x"), (F.col("id") % 5 + 1).cast("int")).alias("c"))
    audit = V.quality_audit(lines, [Rule("c", "text", short)]).collect()
    assert [(r.n_valid, r.n_invalid, r.n_distinct) for r in audit] == [(400, 600, 5)]
    assert 5 <= tested.value < 100


def test_audit_keeps_the_rules_of_columns_with_equal_values_apart(spark):
    # Made-up cells: missing ones, a space, and the same texts in columns with different rules.
    rows = [("7", "7"), ("7", "7"), ("ab", "ab"), (" ", " "), ("", ""), (None, None), (None, "ab")]
    lines = spark.createDataFrame(rows, "value string, n string")
    rules = [Rule("value", "integer", digits()), Rule("n", "text", lambda c: c == "ab", cells.MISSING_OR_SPACE)]
    assert sorted(map(tuple, V.quality_audit(lines, rules).collect())) == [
        ("n", 7, 2, 1, 2, 2, 3, "7", "ab", 2, False), ("value", 7, 3, 1, 2, 2, 3, "7", "ab", 2, False)]
    assert V.quality_audit(lines.limit(0), rules).collect() == []
