"""Column expressions over raw text cells.

Every expression here is a built-in Spark expression, so it runs inside
whole-stage code generation. Casts use ``try_cast`` and ``try_to_date``:
ANSI mode turns a failed cast into an error, while raw exports are full of
text that is not a number or a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text patterns of the raw export.
DIGITS = r"^[0-9]+\z"
INTEGER = r"^-?[0-9]+\z"
DECIMAL_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"
US_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
CLOCK_TIME = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z"

MISSING = ("",)
MISSING_OR_SPACE = ("", " ")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column, tokens: tuple[str, ...] = MISSING) -> Column:
    """NULL, or exactly one of ``tokens`` (no trimming)."""
    c = col(c)
    return c.isNull() | c.isin(*tokens) if tokens else c.isNull()


def is_present(c: str | Column, tokens: tuple[str, ...] = MISSING) -> Column:
    return ~is_missing(c, tokens)


def blank_to_null(c: str | Column, tokens: tuple[str, ...] = MISSING) -> Column:
    c = col(c)
    return F.when(~is_missing(c, tokens), c)


def matches(c: str | Column, pattern: str) -> Column:
    """Regex match that is False (not NULL) on a NULL cell."""
    return F.coalesce(col(c).rlike(pattern), F.lit(False))


def as_long(c: str | Column) -> Column:
    """An integer text as bigint, else NULL (out-of-range numbers too)."""
    c = col(c)
    return F.when(matches(c, INTEGER), c.try_cast("bigint"))


def as_int_digits(c: str | Column) -> Column:
    """Text of digits only as int, else NULL."""
    c = col(c)
    return F.when(matches(c, DIGITS), c.try_cast("int"))


def as_double(c: str | Column) -> Column:
    """A plain decimal number (optional '-', digits, optional fraction) as double."""
    c = col(c)
    return F.when(matches(c, DECIMAL_NUMBER), c.try_cast("double"))


def last4_year(c: str | Column) -> Column:
    """The last four characters as an integer year; NULL unless they are digits."""
    c = col(c)
    return F.when(matches(c, r"[0-9]{4}\z"), F.substring(c, -4, 4).try_cast("int"))


def tail_year(c: str | Column) -> Column:
    """The text after the sixth character as an integer; NULL unless all digits."""
    tail = F.expr("substring({}, 7)".format(_sql(c))) if isinstance(c, str) else F.substring(c, 7, 1 << 20)
    return F.when(matches(tail, DIGITS), tail.try_cast("int"))


def _sql(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def us_date(c: str | Column) -> Column:
    """``MM/dd/yyyy`` naming a real calendar day, as a date; else NULL."""
    c = col(c)
    return F.when(matches(c, US_DATE), F.try_to_date(c, "MM/dd/yyyy"))


def date_part_texts(c: str | Column) -> tuple[Column, Column, Column]:
    """Month, day and year texts of a ``MM/dd/yyyy`` string, by offset."""
    c = col(c)
    return F.substring(c, 1, 2), F.substring(c, 4, 2), F.substring(c, 7, 4)


def digit_range_pattern(lo: int, hi: int, width: int) -> str:
    """A regex for the zero-padded ``width``-digit integers ``lo..hi``.

    Ranges are written as digit classes (1901-2017 becomes
    ``19(?:0[1-9]|[1-9][0-9])|20(?:0[0-9]|1[0-7])``-like alternatives), so one
    regex match replaces a substring, a cast and two comparisons per value.
    A range with no value gives a pattern that matches nothing.
    """
    lo, hi = max(lo, 0), min(hi, 10 ** width - 1)
    if lo > hi:
        return "(?!)"

    def build(a: str, b: str) -> str:
        if a == b:
            return a
        if set(a) == {"0"} and set(b) == {"9"}:
            return "[0-9]" if len(a) == 1 else f"[0-9]{{{len(a)}}}"
        if len(a) == 1:
            return f"[{a}-{b}]"
        if a[0] == b[0]:
            return a[0] + "(?:" + build(a[1:], b[1:]) + ")"
        rest = len(a) - 1
        parts = [a[0] + "(?:" + build(a[1:], "9" * rest) + ")"]
        if int(b[0]) - int(a[0]) > 1:
            parts.append(f"[{int(a[0]) + 1}-{int(b[0]) - 1}]" + "[0-9]" * rest)
        parts.append(b[0] + "(?:" + build("0" * rest, b[1:]) + ")")
        return "(?:" + "|".join(parts) + ")"

    return "(?:" + build(f"{lo:0{width}d}", f"{hi:0{width}d}") + ")"


MONTH = "(?:0[1-9]|1[0-2])"
DAY = "(?:0[1-9]|[12][0-9]|3[01])"
SIXTY = "[0-5][0-9]"


def us_date_in_range(c: str | Column, min_year: int = 1900, max_year: int = 2018,
                     calendar: bool = False) -> Column:
    """Month 01-12, day 01-31 and ``min_year < year < max_year``.

    With ``calendar`` the text must also name a real day (no 31 February).
    """
    c = col(c)
    years = digit_range_pattern(min_year + 1, max_year - 1, 4)
    ok = matches(c, f"^{MONTH}/{DAY}/{years}\\z")
    if calendar:
        ok = ok & F.coalesce(F.try_to_date(c, "MM/dd/yyyy").isNotNull(), F.lit(False))
    return ok


def clock_time_valid(c: str | Column, max_hour: int = 23) -> Column:
    """``HH:mm:ss`` with hour 00..max_hour and minute and second 00-59."""
    hours = digit_range_pattern(0, max_hour, 2)
    return matches(c, f"^{hours}:{SIXTY}:{SIXTY}\\z")


def clock_seconds(c: str | Column) -> Column:
    """Seconds after midnight of ``HH:mm:ss``; hour 24 counts as 0; else NULL."""
    c = col(c)
    h, m, s = (F.substring(c, 1, 2).try_cast("int"), F.substring(c, 4, 2).try_cast("int"),
               F.substring(c, 7, 2).try_cast("int"))
    return F.when(clock_time_valid(c, max_hour=24), (h % 24) * 3600 + m * 60 + s)


def time_parts(c: str | Column, fold_24: bool = False) -> tuple[Column, Column]:
    """Hour and minute: the first two ':' parts as integers.

    Both are NULL when the cell is NULL or '' or has fewer than three parts.
    With ``fold_24`` hour 24 becomes 0 and the date is not moved.
    """
    c = col(c)
    parts = F.split(c, ":")
    usable = is_present(c) & (F.size(parts) >= 3)
    hour = F.when(usable, F.try_element_at(parts, F.lit(1)).try_cast("int"))
    minute = F.when(usable, F.try_element_at(parts, F.lit(2)).try_cast("int"))
    if fold_24:
        hour = F.when(hour == 24, F.lit(0)).otherwise(hour)
    return hour, minute


def hour_minute_label(hour: Column, minute: Column) -> Column:
    """Zero-padded ``HH:mm``; NULL when either part is NULL."""
    return F.when(hour.isNotNull() & minute.isNotNull(),
                  F.concat(F.lpad(hour.cast("string"), 2, "0"), F.lit(":"),
                           F.lpad(minute.cast("string"), 2, "0")))


def minute_class(minute: Column) -> Column:
    """Label a minute as exact hour, half hour or other, to expose rounding."""
    return (F.when(minute == 0, F.lit("Exact Hour (XX:00)"))
            .when(minute == 30, F.lit("Half-Hour (XX:30)"))
            .otherwise(F.lit("Any Other")))


def strip_chars(c: str | Column, chars: str) -> Column:
    """Delete every listed character."""
    return F.translate(col(c), chars, "")


def clean_text(c: str | Column) -> Column:
    """Delete tabs and newlines (not replaced), then trim surrounding spaces."""
    return F.trim(F.regexp_replace(col(c), r"[\t\r\n]", ""))


def labelled_number(c: str | Column, label: str) -> Column:
    """Strip a leading label and thousands commas, then read a whole number."""
    body = F.regexp_replace(F.regexp_replace(col(c), "^" + _re_escape(label), ""), ",", "")
    return F.when(matches(body, DIGITS), body.try_cast("int"))


def _re_escape(text: str) -> str:
    import re
    return re.escape(text)


def keyword_flags(c: str | Column, keywords: dict[str, str]) -> list[Column]:
    """One boolean column per ``name: keyword``, true where the text contains it (case-sensitive)."""
    c = col(c)
    return [c.contains(word).alias(name) for name, word in keywords.items()]


def log_count(c: str | Column) -> Column:
    """Natural log of a count; NULL for zero."""
    c = col(c)
    return F.when(c > 0, F.ln(c.cast("double")))
