"""Text hand-offs and page extraction on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import uuid

from blotter.operators import schedule as S
from blotter.session import fresh_dir
from blotter.sources import html, text

TRICKY_KEYS = ["A, B", "it's", 'say "hi"', "(open", "back\\slash", "two\nlines", "café", "", None,
               "\\'", "None", "'quoted'"]


def test_count_tuples_round_trip(spark):
    rows = [("category_year", k, "2015", i + 1) for i, k in enumerate(TRICKY_KEYS)]
    df = spark.createDataFrame(rows, "source_table string, k1 string, k2 string, n bigint")
    path = fresh_dir(spark, "tuples-test")
    text.write_count_tuples(df, "category_year", path)
    back = text.read_count_tuples(spark, path, "category_year")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_year_tuples_round_trip(spark):
    rows = [("year", "2015", None, 3), ("year", None, None, 2)]
    df = spark.createDataFrame(rows, "source_table string, k1 string, k2 string, n bigint")
    path = fresh_dir(spark, "tuples-test")
    text.write_count_tuples(df, "year", path)
    assert sorted(map(tuple, text.read_count_tuples(spark, path, "year").collect()), key=str) == \
        sorted(rows, key=str)


def test_result_lines_keep_commas_and_sentinels(spark):
    rows = [(250, "HARASSMENT, NON-PHYSICAL", "North", 1.5, 0.25, 0.01),
            (250, "two\r\nlines, back\\slash and \\n", "North", 1.0, 0.5, 0.2),
            (500, "OTHER LAWS (NON PENAL", "South", None, None, None),
            (250, 'SAY "X", Y', "North", 2.0, -1.0, 1.5)]
    df = spark.createDataFrame(rows, "radius_m int, category string, site string, intercept double, "
                                     "slope double, p_slope double")
    path = fresh_dir(spark, "results-test")
    text.write_result_lines(df, path)
    back = {r.category: r for r in text.read_result_lines(spark, path).collect()}
    assert set(back) == {r[1] for r in rows}
    assert back["OTHER LAWS (NON PENAL"].intercept is None and not back["OTHER LAWS (NON PENAL"].usable
    assert back['SAY "X", Y'].p_value is None
    assert back["HARASSMENT, NON-PHYSICAL"].slope == 0.25


# Made-up pages for the tests: a comment, a script string, tabs, a missing link.
SEASON = """<html><head><script>var s = '<li class="result">x</li>';</script></head><body>
<!-- <li class="result"><a href="/old">Draft</a></li> -->
<ul><li class="nav"><a href="/">Home</a></li>
<li class="result"><span>1.</span> <a href="/boxes/T/1.html">Apr 2</a>, Cats beat Dogs 3-1</li>
<li class="result"><span>2.</span>
\t<a href="/boxes/T/2.html">Oct 30</a>, Cats lost to Dogs<br> 1-2</li>
<li class="result"><span></span> May 5, postponed</li>
<li class="results"><a href="/x">not an item</a></li></ul></body></html>"""

GAME = """<html><body><div class="scorebox"><div class="scorebox_meta"><div>Sunday, April 2, 2006</div>
<div>Start Time: 1:05</div><div>Attendance: 41,233</div><div>Venue: Cat Park</div></div></div>
<div class="other"><div>x</div></div></body></html>"""


def test_list_items_skip_comments_scripts_and_other_classes(spark):
    pages = spark.createDataFrame([("https://s.example/teams/CAT/2006.html", SEASON)], "url string, html string")
    items = html.list_items(pages).orderBy("item_no").collect()
    assert [(r.item_no, r.text, r.href) for r in items] == [
        (1, "1. Apr 2, Cats beat Dogs 3-1", "/boxes/T/1.html"),
        (2, "2.Oct 30, Cats lost to Dogs 1-2", "/boxes/T/2.html"),
        (3, "May 5, postponed", None)]


def test_score_box_children_by_position(spark):
    pages = spark.createDataFrame([("u1", GAME), ("u2", "<html></html>")], "url string, html string")
    got = {r.url: r for r in S.game_page_fields(
        pages.selectExpr("url", "timestamp'2020-01-01 00:00:00' as fetched_at", "200 as http_status", "html"))
        .collect()}
    assert (got["u1"].date_text, got["u1"].attendance_text, got["u1"].venue_text) == \
        ("Sunday, April 2, 2006", "Attendance: 41,233", "Venue: Cat Park")
    assert got["u2"].date_text is None


def test_latest_successful_fetch_wins(spark):
    rows = [("u", dt.datetime(2020, 1, 1), 200, "old"), ("u", dt.datetime(2020, 1, 2), 200, "new"),
            ("u", dt.datetime(2020, 1, 3), 503, "failed")]
    pages = spark.createDataFrame(rows, "url string, fetched_at timestamp, http_status int, html string")
    assert html.latest_successful(pages).collect()[0].html == "new"


def test_schedule_date_reads_all_months(spark):
    df = spark.createDataFrame([("1. Jan 3, x", 2010), ("2. Dec 31, y", 2010), ("3. Feb 30, z", 2010),
                                ("4. none", 2010)], "t string, y int")
    got = [r[0] for r in df.select(S.schedule_date(df.t, df.y)).collect()]
    assert got == [dt.date(2010, 1, 3), dt.date(2010, 12, 31), None, None]


def test_resolve_url(spark):
    df = spark.createDataFrame([("https://h.example/teams/A/1.html", "/b/1.html"),
                                ("https://h.example/teams/A/1.html", "2.html"),
                                ("https://h.example/teams/A/1.html", "http://o.example/3.html")],
                               "base string, href string")
    got = [r[0] for r in df.select(html.resolve_url(df.base, df.href)).collect()]
    assert got == ["https://h.example/b/1.html", "https://h.example/teams/A/2.html", "http://o.example/3.html"]


def test_fresh_dirs_differ(spark):
    assert fresh_dir(spark, "x") != fresh_dir(spark, "x")
    assert uuid.UUID(int=0)


def test_attributes_that_only_end_like_class_and_href(spark):
    page = """<ul><li data-class="result">no item</li>
    <li id="a" class="result"><a data-href="/wrong" href="/right">Apr 2</a></li><li class='result'><a data-href="/x">May 1</a></li></ul>"""
    items = html.list_items(spark.createDataFrame([("u", page)], "url string, html string")).orderBy("item_no").collect()
    assert [(r.item_no, r.text, r.href) for r in items] == [(1, "Apr 2", "/right"), (2, "May 1", None)]


def test_child_elements_with_headings_and_nested_blocks(spark):
    page = """<div class="scorebox_meta"><h3>Final</h3> loose text <div>Monday</div><br><div class="time">Start <div>7:05</div> p.m.</div>
    <p>aside</p><div>Attendance: 1<b>2</b></div></div><div>outside</div>"""
    blocks = html.child_blocks(spark.createDataFrame([("u", page)], "url string, html string")).first().blocks
    assert blocks == ["Monday", "Start 7:05 p.m.", "Attendance: 12"]
