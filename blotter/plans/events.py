"""Event-study jobs: schedules from pages, site boxes, tagged subsets and fits.

The chain is::

    season_pages, game_pages -> schedule_table -> (site, day) game days
    venues -> radius_boxes
    complaints -> located lines -> point-in-box join -> event_subsets
    event_subsets -> daily counts (with an ``all`` grouping set)
    daily counts + game days + grid -> event_study (one aggregate for all fits)

Only lines inside the overall envelope of the boxes are de-duplicated and
joined, so the shuffle carries the few nearby lines, not the whole table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import cells
from blotter.operators import effects as E
from blotter.operators import event_study as ES
from blotter.operators import schedule as S
from blotter.operators import spatial
from blotter.session import fresh_dir
from blotter.sources import csv as csv_io
from blotter.sources import text
from blotter.sources.tables import complaint_lines, read_table, stored

RADII = spatial.DEFAULT_RADII

SUBSET_COLUMNS = ["radius_m", "site", "cmplnt_num", "start_date", "category", "latitude", "longitude", "is_event_day"]


def _materialise(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and continue from the written copy."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # The schema is given, as a partitioned table without rows has no file to read it from.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site centres from the venues lookup."""
    return read_table(spark, tables_dir, "venues").select("site", "latitude", "longitude")


def radius_boxes(spark: SparkSession, tables_dir: str, radii=RADII) -> DataFrame:
    """The latitude-longitude box of each site and radius."""
    return spatial.radius_boxes(sites(spark, tables_dir), radii)


def season_list_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Game items of the stored team-season pages."""
    return S.season_list_items(read_table(spark, tables_dir, "season_pages"))


def game_page_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date, attendance and venue blocks of the stored game pages."""
    return S.game_page_fields(read_table(spark, tables_dir, "game_pages"))


def schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home games per site, rebuilt from the stored pages."""
    return S.schedule_table(season_list_items(spark, tables_dir),
                            game_page_fields(spark, tables_dir),
                            read_table(spark, tables_dir, "venues"))


def schedule_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Home games per site; also written as CSV with a header."""
    base = out_dir or fresh_dir(spark, "schedule_table")
    games = _materialise(schedule(spark, tables_dir), f"{base}/parquet")
    csv_io.write_csv(games, f"{base}/csv")
    return games


def _complaints_in_boxes(spark: SparkSession, tables_dir: str, radii=RADII,
                         start: dt.date = ES.WINDOW_START) -> DataFrame:
    boxes = radius_boxes(spark, tables_dir, radii)
    points = ES.located_lines(complaint_lines(spark, tables_dir), start, spatial.envelope(boxes))
    inside = spatial.points_in_boxes(points, boxes)
    # Copies of a line are identical rows here; keep one per box.
    return inside.distinct()


def _subsets(spark: SparkSession, tables_dir: str, days: DataFrame | None = None, radii=RADII,
             start: dt.date = ES.WINDOW_START) -> DataFrame:
    if days is None:
        days = S.game_days(schedule(spark, tables_dir))
    return ES.tag_event_days(_complaints_in_boxes(spark, tables_dir, radii, start), days).select(*SUBSET_COLUMNS)


def event_subsets(spark: SparkSession, tables_dir: str, out_dir: str | None = None, radii=RADII) -> DataFrame:
    """Complaints inside each site's box per radius, flagged by home-game day.

    Written as Parquet partitioned by radius and returned from the written copy.
    """
    path = out_dir or fresh_dir(spark, "event_subsets")
    return _materialise(_subsets(spark, tables_dir, radii=radii), path, ["radius_m"])


def event_subsets_any_site(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Complaints near each site, flagged by a game of any site and repeated once per game.

    The original maps were drawn from such rows: a day with two games weighs
    double. Written as Parquet partitioned by radius and returned from there.
    """
    games = schedule(spark, tables_dir).select(F.col("game_date").alias("start_date"), F.lit(True).alias("_game"))
    rows = _complaints_in_boxes(spark, tables_dir).join(games, "start_date", "left").withColumn(
        "is_event_day", F.coalesce("_game", F.lit(False)))
    path = out_dir or fresh_dir(spark, "event_subsets_any_site")
    return _materialise(rows.select(*SUBSET_COLUMNS), path, ["radius_m"])


def event_subset_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, days and categories per radius, site and event-day flag."""
    return ES.subset_counts(_subsets(spark, tables_dir))


def _categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = complaint_lines(spark, tables_dir)
    return (lines.where(cells.is_present("ofns_desc"))
            .select(F.col("ofns_desc").alias("category")).distinct())


def _grid(spark: SparkSession, tables_dir: str, radii=RADII, categories=None) -> DataFrame:
    chosen = _categories(spark, tables_dir) if categories is None else spark.createDataFrame(
        [(c,) for c in categories], "category string")
    return ES.cell_grid(radius_boxes(spark, tables_dir, radii), chosen)


def study(spark: SparkSession, tables_dir: str, radii=RADII, start: dt.date = ES.WINDOW_START,
          categories=None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What every fit starts from: the grid of cells, sparse daily counts, and the schedule.

    ``radii`` are distances in metres and ``categories`` the ones to fit beside
    ``all`` (default: every category of the complaints). The schedule is stored,
    so that the pages are parsed once.
    """
    games = stored(schedule(spark, tables_dir), "schedule")
    counts = ES.daily_counts(_subsets(spark, tables_dir, S.game_days(games), radii, start))
    return _grid(spark, tables_dir, radii, categories), counts, games


def daily_event_series(spark: SparkSession, tables_dir: str, radii=RADII, start: dt.date = ES.WINDOW_START,
                       end: dt.date = ES.WINDOW_END, categories=None) -> DataFrame:
    """Zero-filled daily counts per radius, site and category, with the game flag."""
    grid, counts, games = study(spark, tables_dir, radii, start, categories)
    return ES.daily_series(grid, counts, S.game_days(games), start, end)


def fits(spark: SparkSession, tables_dir: str, radii=RADII, start: dt.date = ES.WINDOW_START,
         end: dt.date = ES.WINDOW_END, categories=None) -> DataFrame:
    """One least-squares fit per radius, site and category (not written)."""
    grid, counts, games = study(spark, tables_dir, radii, start, categories)
    return ES.event_study(grid, counts, S.game_days(games), start, end)


def event_study(spark: SparkSession, tables_dir: str, out_dir: str | None = None, radii=RADII,
                start: dt.date = ES.WINDOW_START, end: dt.date = ES.WINDOW_END, categories=None) -> DataFrame:
    """The home-game effect per radius, site and category; the fit table is written."""
    path = out_dir or fresh_dir(spark, "event_study")
    return _materialise(fits(spark, tables_dir, radii, start, end, categories), path)


def event_study_original_flagging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event study with the original game-date flagging and count weighting."""
    grid, counts, games = study(spark, tables_dir)
    return ES.event_study_original_flagging(grid, counts, games)


def fit_table(spark: SparkSession, tables_dir: str, fits_path: str | None = None, radii=RADII) -> DataFrame:
    """The fits: read from ``fits_path`` (as written by :func:`event_study`) or computed.

    Summaries of one study should read the written table, so the chain from
    pages and complaints runs once; without a path the fits are computed.
    """
    if fits_path:
        return spark.read.parquet(fits_path).select(*ES.FIT_COLUMNS)
    return fits(spark, tables_dir, radii)


def effect_measures(spark: SparkSession, tables_dir: str, fits_path: str | None = None) -> DataFrame:
    """Event-day mean, difference and relative effect of each usable fit."""
    return E.effect_measures(fit_table(spark, tables_dir, fits_path))


def _north_south(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    return tuple(sites(spark, tables_dir).agg(F.max_by("site", "latitude"), F.min_by("site", "latitude")).first())


def site_comparison(spark: SparkSession, tables_dir: str, fits_path: str | None = None) -> DataFrame:
    """The two sites' effects side by side per radius and category."""
    north, south = _north_south(spark, tables_dir)
    return E.site_comparison(effect_measures(spark, tables_dir, fits_path), north, south)


def ranked_effects(spark: SparkSession, tables_dir: str, fits_path: str | None = None) -> DataFrame:
    """Fits ranked by game-day effect within radius and site."""
    return E.ranked_effects(fit_table(spark, tables_dir, fits_path))


def significant_fits(spark: SparkSession, tables_dir: str, alpha: float = 0.05,
                     categories=None, fits_path: str | None = None) -> DataFrame:
    """Fits whose slope is significant at ``alpha``."""
    return E.significant_fits(fit_table(spark, tables_dir, fits_path), alpha, categories)


def robust_categories(spark: SparkSession, tables_dir: str, alpha: float = 0.05,
                      radii=RADII, fits_path: str | None = None) -> DataFrame:
    """Per site, categories significant at every radius."""
    found = fit_table(spark, tables_dir, fits_path, radii).where(F.col("radius_m").isin(*radii))
    return E.robust_categories(found, len(radii), alpha)


def significant_counts(spark: SparkSession, tables_dir: str, alpha: float = 0.05,
                       fits_path: str | None = None) -> DataFrame:
    """Significant categories per site and radius."""
    return E.significant_counts(fit_table(spark, tables_dir, fits_path), alpha)


def effect_box_summary(spark: SparkSession, tables_dir: str, alpha: float = 0.05,
                       fits_path: str | None = None) -> DataFrame:
    """Box statistics of significant slopes by site, radius and category."""
    f = stored(fit_table(spark, tables_dir, fits_path), "fits")
    return E.effect_box_summary(f, E.robust_categories(f, len(RADII), alpha), alpha)


def significant_incident_points(spark: SparkSession, tables_dir: str, radius: int = 250,
                                alpha: float = 0.05, fits_path: str | None = None,
                                subsets_path: str | None = None) -> DataFrame:
    """Complaints near a site whose category shows a significant effect there.

    ``subsets_path`` may name the table written by :func:`event_subsets`.
    """
    if subsets_path and fits_path:
        subsets, found = spark.read.parquet(subsets_path), fit_table(spark, tables_dir, fits_path)
    else:
        days = stored(S.game_days(schedule(spark, tables_dir)), "game_days")
        subsets = spark.read.parquet(subsets_path) if subsets_path else stored(
            _subsets(spark, tables_dir, days=days), "event_subsets")
        found = fit_table(spark, tables_dir, fits_path) if fits_path else ES.event_study(
            _grid(spark, tables_dir), ES.daily_counts(subsets), days)
    return E.significant_points(subsets, found, radius, alpha)


def fit_results_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     fits_path: str | None = None) -> DataFrame:
    """Fits written as plain result lines, read back and split into usable and rejected."""
    path = out_dir or fresh_dir(spark, "fit_results")
    text.write_result_lines(fit_table(spark, tables_dir, fits_path), path)
    return text.read_result_lines(spark, path)


# --- DuckDB statements of the same results --------------------------------

def _latest_pages(table: str) -> str:
    return (f"(SELECT url, arg_max(html, fetched_at) AS html FROM {table} "
            f"WHERE http_status = 200 GROUP BY url)")


def _visible(h: str) -> str:
    for pat in (r"(?s)<!--.*?-->", r"(?is)<script\b[^>]*>.*?</script\s*>",
                r"(?is)<style\b[^>]*>.*?</style\s*>"):
        h = f"regexp_replace({h}, '{pat}', '', 'g')"
    return h


def _text(x: str) -> str:
    return f"trim(regexp_replace(regexp_replace({x}, '(?s)<[^>]*>', '', 'g'), '[\\t\\r\\n]', '', 'g'))"


SEASON_ITEMS_SQL = f"""
SELECT page_url, CAST(item_no AS INT) AS item_no, {_text('item')} AS text,
  CASE WHEN regexp_matches(item, '(?is)<a\\b[^>]*\\shref\\s*=')
       THEN regexp_extract(item, '(?is)<a\\b[^>]*\\shref\\s*=\\s*["'']([^"'']*)["'']', 1) END AS href
FROM (SELECT url AS page_url, unnest(l) AS item, generate_subscripts(l, 1) AS item_no FROM (
  SELECT url, regexp_extract_all({_visible('html')},
    '(?is)<li\\b[^>]*\\sclass\\s*=\\s*(?:"result"|''result'')[^>]*>(.*?)</li\\s*>', 1) AS l
  FROM {_latest_pages('season_pages')}))"""

GAME_FIELDS_SQL = f"""
SELECT url, {_text('c[1]')} AS date_text, {_text('c[3]')} AS attendance_text, {_text('c[4]')} AS venue_text
FROM (SELECT url, regexp_extract_all(regexp_extract({_visible('html')},
    '(?is)<div\\b[^>]*\\bclass\\s*=\\s*(?:"scorebox_meta"|''scorebox_meta'')[^>]*>((?:\\s*<div\\b[^>]*>.*?</div\\s*>)*)', 1),
    '(?is)<div\\b[^>]*>(.*?)</div\\s*>', 1) AS c
  FROM {_latest_pages('game_pages')})"""

SCHEDULE_SQL = f"""
WITH items AS ({SEASON_ITEMS_SQL}), fields AS ({GAME_FIELDS_SQL}),
g AS (SELECT regexp_extract(page_url, '/teams/([^/]+)/([0-9]+)\\.html', 1) AS team_code,
             TRY_CAST(regexp_extract(page_url, '/teams/([^/]+)/([0-9]+)\\.html', 2) AS INT) AS season,
             CASE WHEN regexp_matches(href, '^[A-Za-z][A-Za-z0-9+.-]*://') THEN href
                  WHEN starts_with(href, '/') THEN regexp_extract(page_url, '^([A-Za-z][A-Za-z0-9+.-]*://[^/]+)', 1) || href
                  ELSE regexp_extract(page_url, '^(.*/)', 1) || href END AS url,
             TRY_CAST(regexp_extract(text, '^\\s*([0-9]+)\\.', 1) AS INT) AS game_no, text
      FROM items WHERE href IS NOT NULL)
SELECT v.site, g.team_code, g.season, g.game_no,
  CAST(TRY_STRPTIME(CAST(g.season AS VARCHAR) || ' ' ||
       regexp_extract(text, '\\b(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ([0-9]{{1,2}})\\b', 1) || ' ' ||
       regexp_extract(text, '\\b(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ([0-9]{{1,2}})\\b', 2),
       '%Y %b %d') AS DATE) AS game_date,
  regexp_replace(f.venue_text, '^Venue: ', '') AS venue,
  CASE WHEN regexp_full_match(replace(regexp_replace(f.attendance_text, '^Attendance: ', ''), ',', ''), '[0-9]+')
       THEN TRY_CAST(replace(regexp_replace(f.attendance_text, '^Attendance: ', ''), ',', '') AS INT) END AS attendance,
  contains(text, 'beat') AS win, contains(text, 'lost') AS lost, g.url
FROM g JOIN fields f USING (url)
JOIN (SELECT DISTINCT team_code, venue_name, site FROM venues) v
  ON v.team_code = g.team_code AND v.venue_name = regexp_replace(f.venue_text, '^Venue: ', '')"""

_E2 = "(1/298.257222101) * (2 - 1/298.257222101)"
RADIUS_BOXES_SQL = f"""
WITH c AS (SELECT site, any_value(latitude) AS lat, any_value(longitude) AS lon FROM venues GROUP BY site),
b AS (SELECT site, r AS radius_m, lat, lon,
        degrees(r / (6378137.0 * (1 - {_E2}) / pow(1 - {_E2} * pow(sin(radians(lat)), 2), 1.5))) AS dlat,
        degrees(r / (6378137.0 / sqrt(1 - {_E2} * pow(sin(radians(lat)), 2)) * cos(radians(lat)))) AS dlon
      FROM c, (SELECT unnest([250, 500, 1000, 2000]) AS r))
SELECT site, CAST(radius_m AS INT) AS radius_m, lat - dlat AS lat_min, lat + dlat AS lat_max,
  lon - dlon AS lon_min, lon + dlon AS lon_max FROM b"""

_DEC = "CASE WHEN regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?') THEN CAST({c} AS DOUBLE) END"
EVENT_SUBSETS_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM complaints WHERE cmplnt_num <> 'cmplnt_num'),
p AS (SELECT cmplnt_num,
        CASE WHEN regexp_full_match(cmplnt_fr_dt, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
             THEN CAST(TRY_STRPTIME(cmplnt_fr_dt, '%m/%d/%Y') AS DATE) END AS start_date,
        ofns_desc AS category, {_DEC.format(c='latitude')} AS latitude, {_DEC.format(c='longitude')} AS longitude
      FROM lines),
boxes AS ({RADIUS_BOXES_SQL}),
days AS (SELECT DISTINCT site, game_date FROM ({SCHEDULE_SQL}) WHERE game_date IS NOT NULL)
SELECT b.radius_m, b.site, p.cmplnt_num, p.start_date, p.category, p.latitude, p.longitude,
  d.game_date IS NOT NULL AS is_event_day
FROM p JOIN boxes b ON p.latitude > b.lat_min AND p.latitude < b.lat_max
                   AND p.longitude > b.lon_min AND p.longitude < b.lon_max
LEFT JOIN days d ON d.site = b.site AND d.game_date = p.start_date
WHERE p.start_date >= DATE '2009-01-01' AND p.category <> '' AND p.latitude IS NOT NULL
  AND p.longitude IS NOT NULL"""

EVENT_SUBSET_COUNTS_SQL = f"""
SELECT radius_m, site, is_event_day, CAST(count(*) AS BIGINT) AS n,
  CAST(count(DISTINCT start_date) AS BIGINT) AS n_days, CAST(count(DISTINCT category) AS BIGINT) AS n_categories
FROM ({EVENT_SUBSETS_SQL}) GROUP BY ALL"""

_GRID = f"""(SELECT b.radius_m, b.site, c.category FROM ({RADIUS_BOXES_SQL}) b,
  (SELECT DISTINCT ofns_desc AS category FROM complaints WHERE cmplnt_num <> 'cmplnt_num' AND ofns_desc <> ''
   UNION SELECT 'all') c)"""

DAILY_SERIES_SQL = f"""
WITH s AS ({EVENT_SUBSETS_SQL}),
y AS (SELECT radius_m, site, start_date AS day, category, count(*) AS y FROM s GROUP BY ALL
      UNION ALL SELECT radius_m, site, start_date, 'all', count(*) FROM s GROUP BY ALL),
days AS (SELECT DISTINCT site, game_date AS day FROM ({SCHEDULE_SQL}) WHERE game_date IS NOT NULL)
SELECT g.radius_m, g.site, g.category, CAST(d.day AS DATE) AS day, k.day IS NOT NULL AS flag,
  CAST(coalesce(y.y, 0) AS BIGINT) AS y
FROM {_GRID} g, (SELECT unnest(generate_series(DATE '2009-01-01', DATE '2015-12-31', INTERVAL 1 DAY)) AS day) d
LEFT JOIN y ON y.radius_m = g.radius_m AND y.site = g.site AND y.category = g.category AND y.day = d.day
LEFT JOIN days k ON k.site = g.site AND k.day = d.day"""


def p_values_sql(tests: str) -> str:
    """``id`` and two-sided Student-t ``p`` from rows ``(id, t, df)``, by the finite series for whole df.

    With th = atan(|t| / sqrt(df)), p is 1 - sin(th) * sum_k c_k cos(th)^(2k) for even df, and
    1 - 2/pi * (th + sin(th) * sum_k d_k cos(th)^(2k+1)) for odd ones.
    """
    return f"""
SELECT id, greatest(0.0, CASE WHEN df % 2 = 0 THEN 1 - sin(th) * even ELSE 1 - 2 / pi() * (th + sin(th) * coalesce(odd, 0)) END) AS p
FROM (SELECT id, df, th,
        sum(exp(lgamma(k + 0.5) - lgamma(0.5) - lgamma(k + 1)) * pow(cos(th), 2 * k)) FILTER (WHERE k < df / 2) AS even,
        sum(exp(lgamma(k + 1) - lgamma(k + 1.5)) * sqrt(pi()) / 2 * pow(cos(th), 2 * k + 1)) FILTER (WHERE k < (df - 1) // 2) AS odd
      FROM (SELECT id, df, atan(abs(t) / sqrt(df)) AS th FROM ({tests}) WHERE t IS NOT NULL AND df > 0), range(0, 5000) r(k)
      GROUP BY id, df, th)"""


def _fits_sql(series: str) -> str:
    """Fits from a dense series ``(radius_m, site, category, day, flag, y)``.

    Two-sided t p-values use the finite series for even degrees of freedom:
    p = 1 - sin(th) * sum_k c_k cos(th)^(2k), k < df/2, th = atan(|t|/sqrt(df)).
    """
    return f"""
WITH s AS (SELECT radius_m, site, category, count(*) AS n, count(*) FILTER (WHERE flag) AS n1,
             sum(y) FILTER (WHERE flag) AS s1, sum(y) FILTER (WHERE NOT flag) AS s0, sum(y * y) AS q
           FROM ({series}) GROUP BY ALL),
e AS (SELECT *, n - n1 AS n0, coalesce(s1, 0) AS tot1, coalesce(s0, 0) AS tot0,
        CAST(q AS HUGEINT) * (n - n1) * n1 - CAST(coalesce(s1, 0) AS HUGEINT) * coalesce(s1, 0) * (n - n1)
          - CAST(coalesce(s0, 0) AS HUGEINT) * coalesce(s0, 0) * n1 AS sse_num FROM s),
f AS (SELECT *, CASE WHEN tot0 + tot1 = 0 THEN 'no_incidents' WHEN n0 = 0 OR n1 = 0 THEN 'constant_flag'
                     WHEN sse_num = 0 THEN 'zero_residual' ELSE 'ok' END AS status FROM e),
t AS (SELECT *, CASE WHEN status IN ('ok', 'zero_residual') THEN tot0 / n0 END AS a,
        CASE WHEN status IN ('ok', 'zero_residual') THEN tot1 / n1 - tot0 / n0 END AS b,
        CAST(sse_num AS DOUBLE) / (n0 * n1) / (n - 2) AS s2 FROM f),
tt AS (SELECT *, CASE WHEN status = 'ok' THEN b / sqrt(s2 * (1.0 / n0 + 1.0 / n1)) END AS t_b,
         CASE WHEN status = 'ok' THEN a / sqrt(s2 / n0) END AS t_a FROM t),
k AS (SELECT range AS k, exp(lgamma(range + 0.5) - lgamma(0.5) - lgamma(range + 1)) AS c FROM range(0, 5000)),
th AS (SELECT radius_m, site, category, n, atan(abs(t_b) / sqrt(n - 2)) AS hb,
         atan(abs(t_a) / sqrt(n - 2)) AS ha FROM tt WHERE status = 'ok'),
pv AS (SELECT radius_m, site, category, greatest(0.0, 1 - sin(hb) * sum(c * pow(cos(hb), 2 * k))) AS p_b,
         greatest(0.0, 1 - sin(ha) * sum(c * pow(cos(ha), 2 * k))) AS p_a
       FROM th, k WHERE k.k < (th.n - 2) / 2 GROUP BY radius_m, site, category, hb, ha)
SELECT tt.radius_m, tt.site, tt.category, CAST(n AS INT) AS n_days, CAST(n1 AS INT) AS n_event_days,
  a AS intercept, b AS slope, b * b * n0 * n1 / (n * n) AS explained_variance,
  pv.p_b AS p_slope, pv.p_a AS p_intercept, status
FROM tt LEFT JOIN pv USING (radius_m, site, category)"""


EVENT_STUDY_SQL = _fits_sql(DAILY_SERIES_SQL)

ORIGINAL_FLAGGING_SQL = _fits_sql(f"""
SELECT d.radius_m, d.site, d.category, d.day, (g.g IS NOT NULL AND d.y > 0) AS flag,
  CASE WHEN g.g IS NOT NULL THEN d.y * g.g ELSE d.y END AS y
FROM ({DAILY_SERIES_SQL}) d LEFT JOIN
  (SELECT game_date AS day, count(*) AS g FROM ({SCHEDULE_SQL})
   WHERE game_date BETWEEN DATE '2009-01-01' AND DATE '2015-12-31' GROUP BY 1) g USING (day)""")

_FITS = f"({EVENT_STUDY_SQL})"

EFFECT_MEASURES_SQL = f"""
SELECT radius_m, site, category, intercept, intercept + slope AS event_day_mean, slope AS difference,
  CASE WHEN intercept <> 0 THEN slope / intercept END AS relative_effect, p_slope
FROM {_FITS} WHERE p_slope BETWEEN 0 AND 1"""

RANKED_EFFECTS_SQL = f"""
SELECT radius_m, site, category, slope, p_slope,
  CAST(row_number() OVER (PARTITION BY radius_m, site ORDER BY slope DESC NULLS LAST, category) AS INT) AS rank
FROM {_FITS}"""

SIGNIFICANT_FITS_SQL = f"SELECT * FROM {_FITS} WHERE p_slope <= 0.05"

ROBUST_CATEGORIES_SQL = f"""
SELECT site, category, 4 AS n_radii, min(slope) AS min_slope, max(slope) AS max_slope
FROM {_FITS} GROUP BY site, category
HAVING count(*) FILTER (WHERE p_slope <= 0.05) = 4 AND count(DISTINCT radius_m) = 4"""

SIGNIFICANT_COUNTS_SQL = f"""
SELECT site, radius_m, CAST(count(*) AS BIGINT) AS n_fits, CAST(count(p_slope) AS BIGINT) AS n_with_p,
  CAST(count(*) FILTER (WHERE p_slope <= 0.05) AS BIGINT) AS n_significant,
  CAST(count(*) FILTER (WHERE p_slope <= 0.05 AND slope > 0) AS BIGINT) AS n_positive
FROM {_FITS} WHERE category <> 'all' GROUP BY ALL"""

SIGNIFICANT_POINTS_SQL = f"""
SELECT site, cmplnt_num, start_date, category, latitude, longitude, is_event_day
FROM ({EVENT_SUBSETS_SQL}) WHERE radius_m = 250 AND category IN
  (SELECT category FROM {_FITS} WHERE radius_m = 250 AND p_slope < 0.05 AND category <> 'all')"""

SITE_COMPARISON_SQL = f"""
WITH m AS ({EFFECT_MEASURES_SQL}),
ns AS (SELECT arg_max(site, lat) AS north, arg_min(site, lat) AS south FROM
       (SELECT site, max(latitude) AS lat FROM venues GROUP BY site)),
n AS (SELECT * FROM m WHERE site = (SELECT north FROM ns)),
s AS (SELECT * FROM m WHERE site = (SELECT south FROM ns))
SELECT coalesce(n.radius_m, s.radius_m) AS radius_m, coalesce(n.category, s.category) AS category,
  (SELECT north FROM ns) AS north_site, (SELECT south FROM ns) AS south_site,
  n.difference AS north_slope, s.difference AS south_slope, n.relative_effect AS north_relative,
  s.relative_effect AS south_relative, n.difference - s.difference AS slope_gap,
  n.p_slope AS north_p, s.p_slope AS south_p
FROM n FULL OUTER JOIN s ON n.radius_m = s.radius_m AND n.category = s.category"""

FIT_RESULT_LINES_SQL = f"""
SELECT radius_m, category, site,
  CASE WHEN intercept IS NOT NULL THEN round(intercept, 6) END AS intercept,
  CASE WHEN slope IS NOT NULL THEN round(slope, 6) END AS slope,
  CASE WHEN round(p_slope, 6) BETWEEN 0 AND 1 THEN round(p_slope, 6) END AS p_value,
  round(p_slope, 6) BETWEEN 0 AND 1 AND p_slope IS NOT NULL AS usable
FROM {_FITS}"""

EFFECT_BOX_SUMMARY_SQL = f"""
WITH v AS (SELECT * FROM {_FITS} WHERE p_slope <= 0.05 AND category <> 'all' AND category IN
           (SELECT category FROM ({ROBUST_CATEGORIES_SQL}) WHERE category <> 'all')),
g AS (SELECT 'site' AS grouping_set, site, NULL::INT AS radius_m, NULL::VARCHAR AS category, slope FROM v
      UNION ALL SELECT 'site_radius', site, radius_m, NULL, slope FROM v
      UNION ALL SELECT 'site_category', site, NULL, category, slope FROM v),
q AS (SELECT grouping_set, site, radius_m, category, count(*) AS n,
        quantile_cont(slope, 0.25) AS q1, quantile_cont(slope, 0.5) AS median,
        quantile_cont(slope, 0.75) AS q3 FROM g GROUP BY ALL)
SELECT q.grouping_set, q.site, q.radius_m, q.category, CAST(q.n AS BIGINT) AS n, q1, median, q3,
  min(g.slope) FILTER (WHERE g.slope >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(g.slope) FILTER (WHERE g.slope <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  CAST(count(*) FILTER (WHERE g.slope < q1 - 1.5 * (q3 - q1) OR g.slope > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS n_outliers
FROM q JOIN g ON q.grouping_set = g.grouping_set AND q.site = g.site
  AND q.radius_m IS NOT DISTINCT FROM g.radius_m AND q.category IS NOT DISTINCT FROM g.category
GROUP BY q.grouping_set, q.site, q.radius_m, q.category, q.n, q1, median, q3"""
