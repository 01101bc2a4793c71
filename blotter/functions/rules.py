"""Validation rules: one Column predicate per complaint column.

A cell is ``null`` when it is missing (NULL or one of the rule's missing
tokens, compared exactly), otherwise ``valid`` when the predicate is true and
``invalid`` when it is false or NULL. Nothing is trimmed and case matters.

``complaint_rules`` is the study's preset; every part of it is a parameter.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions import cells

VALID, INVALID, NULL = "valid", "invalid", "null"
LABELS = (VALID, INVALID, NULL)


@dataclass(frozen=True)
class Rule:
    column: str
    base_type: str
    predicate: Callable[[Column], Column]
    missing: tuple[str, ...] = cells.MISSING

    def label(self) -> Column:
        c = F.col(self.column)
        return (F.when(cells.is_missing(c, self.missing), F.lit(NULL))
                .when(F.coalesce(self.predicate(c), F.lit(False)), F.lit(VALID))
                .otherwise(F.lit(INVALID)))


def int_range(lo: int, hi: int) -> Callable[[Column], Column]:
    """An integer within closed bounds."""
    return lambda c: cells.as_long(c).between(lo, hi)


def float_range(lo: float, hi: float) -> Callable[[Column], Column]:
    """A decimal number strictly between the bounds."""
    return lambda c: (cells.as_double(c) > lo) & (cells.as_double(c) < hi)


def us_date(min_year: int = 1900, max_year: int = 2018, calendar: bool = False):
    """``MM/dd/yyyy``, month 01-12, day 01-31, ``min_year < year < max_year``."""
    return lambda c: cells.us_date_in_range(c, min_year, max_year, calendar)


def clock_time():
    """``HH:mm:ss`` with hour 00-23 and minute and second 00-59."""
    return lambda c: cells.clock_time_valid(c, max_hour=23)


def domain(values) -> Callable[[Column], Column]:
    """A member of a case-sensitive list."""
    values = list(values)
    return lambda c: c.isin(*values)


def digits(strict: bool = True) -> Callable[[Column], Column]:
    """Only digits; ``strict=False`` accepts any present value."""
    if not strict:
        return lambda c: F.lit(True)
    return lambda c: cells.matches(c, cells.DIGITS)


def text() -> Callable[[Column], Column]:
    """Any text that holds at least one non-digit."""
    return lambda c: cells.matches(c, "[^0-9]")


# Domain lists of the study's preset.
ATTEMPT_CODES = ["COMPLETED", "ATTEMPTED"]
LAW_CATEGORIES = ["FELONY", "VIOLATION", "MISDEMEANOR"]
OCCURRENCE_PLACES = ["INSIDE", "OUTSIDE", "FRONT OF", "REAR OF", "OPPOSITE OF"]
# Bounds of the study area, in decimal degrees.
LATITUDE_BOUNDS = (40.477399, 40.917577)
LONGITUDE_BOUNDS = (-74.25909, -73.700009)


def complaint_rules(area_names) -> list[Rule]:
    """The preset for the 23 ruled complaint columns, in file order.

    ``area_names`` is the list of valid area names (the areas lookup).
    Columns from ``loc_of_occur_desc`` on also treat one space as missing.
    """
    m, ms = cells.MISSING, cells.MISSING_OR_SPACE
    return [
        Rule("cmplnt_num", "integer", int_range(100000000, 999999999), m),
        Rule("cmplnt_fr_dt", "timestamp", us_date(), m),
        Rule("cmplnt_fr_tm", "timestamp", clock_time(), m),
        Rule("cmplnt_to_dt", "timestamp", us_date(), m),
        Rule("cmplnt_to_tm", "timestamp", clock_time(), m),
        Rule("rpt_dt", "timestamp", us_date(), m),
        Rule("ky_cd", "integer", int_range(100, 999), m),
        Rule("ofns_desc", "text", text(), m),
        Rule("pd_cd", "integer", digits(), m),
        Rule("pd_desc", "text", text(), m),
        Rule("crm_atpt_cptd_cd", "text", domain(ATTEMPT_CODES), m),
        Rule("law_cat_cd", "text", domain(LAW_CATEGORIES), m),
        Rule("juris_desc", "text", text(), m),
        Rule("boro_nm", "text", domain(area_names), m),
        Rule("addr_pct_cd", "integer", digits(), m),
        Rule("loc_of_occur_desc", "text", domain(OCCURRENCE_PLACES), ms),
        Rule("prem_typ_desc", "text", text(), ms),
        Rule("parks_nm", "text", text(), ms),
        Rule("hadevelopt", "text", text(), ms),
        Rule("x_coord_cd", "integer", digits(), ms),
        Rule("y_coord_cd", "integer", digits(), ms),
        Rule("latitude", "float", float_range(*LATITUDE_BOUNDS), ms),
        Rule("longitude", "float", float_range(*LONGITUDE_BOUNDS), ms),
    ]
