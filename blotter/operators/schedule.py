"""Home-game schedules rebuilt from stored season and game pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import cells
from blotter.sources import html

# English month abbreviations, January to December.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
_MONTH_DAY = r"\b(" + "|".join(MONTHS) + r") ([0-9]{1,2})\b"

# Words of a result phrase that mark a win and a loss.
RESULT_WORDS = {"win": "beat", "lost": "lost"}

# Positions of the score box's child blocks that the schedule uses.
SCOREBOX_FIELDS = {"date_text": 1, "attendance_text": 3, "venue_text": 4}


def season_list_items(season_pages: DataFrame) -> DataFrame:
    """Every game item of the latest good fetch of each season page."""
    return html.list_items(html.latest_successful(season_pages), "li", "result")


def game_page_fields(game_pages: DataFrame) -> DataFrame:
    """Date, attendance and venue blocks of each game page's score box."""
    pages = html.latest_successful(game_pages)
    blocks = html.child_blocks(pages, "scorebox_meta", "div")
    return html.fields_by_position(blocks, SCOREBOX_FIELDS)


def schedule_date(text: F.Column, year: F.Column) -> F.Column:
    """The first ``Mon d`` in ``text`` as a date in ``year`` (all twelve months)."""
    month_name = F.regexp_extract(text, _MONTH_DAY, 1)
    day = F.regexp_extract(text, _MONTH_DAY, 2)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), month_name).cast("int")
    return F.when(month_name != "", F.try_to_date(
        F.format_string("%04d-%02d-%02d", year, month, day.try_cast("int")), "yyyy-MM-dd"))


def schedule_table(items: DataFrame, fields: DataFrame, venues: DataFrame) -> DataFrame:
    """Home games per site: date, venue, attendance and result.

    A game is kept when its venue is one of the team's own venues; the site
    comes from that venue row. ``venues`` is a fixed lookup that the planner
    broadcasts by size.
    """
    linked = items.where(F.col("href").isNotNull())
    team = F.regexp_extract("page_url", r"/teams/([^/]+)/([0-9]+)\.html", 1)
    season = F.regexp_extract("page_url", r"/teams/([^/]+)/([0-9]+)\.html", 2).try_cast("int")
    games = linked.select(
        team.alias("team_code"), season.alias("season"),
        html.resolve_url(F.col("page_url"), F.col("href")).alias("url"),
        F.regexp_extract("text", r"^\s*([0-9]+)\.", 1).try_cast("int").alias("game_no"),
        "text")
    games = games.select(
        "team_code", "season", "url", "game_no",
        schedule_date(F.col("text"), F.col("season")).alias("game_date"),
        *cells.keyword_flags("text", RESULT_WORDS))
    detail = fields.select(
        "url",
        F.regexp_replace("venue_text", r"^Venue: ", "").alias("venue"),
        cells.labelled_number(F.col("attendance_text"), "Attendance: ").alias("attendance"))
    home = venues.select("team_code", F.col("venue_name").alias("venue"), "site").distinct()
    return (games.join(detail, "url", "inner")
            .join(home, ["team_code", "venue"], "inner")
            .select("site", "team_code", "season", "game_no", "game_date", "venue",
                    "attendance", "win", "lost", "url"))


def game_days(schedule: DataFrame) -> DataFrame:
    """Distinct ``(site, day)`` pairs with a home game."""
    return schedule.where(F.col("game_date").isNotNull()).select(
        "site", F.col("game_date").alias("day")).distinct()
