"""Queries that conform captured season pages (standings, advanced
statistics, polls, coach pages) into typed per-entrant tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketeer.operators import standings as S
from bracketeer.sources.tables import COACH_TO_SEASON, LIVE_SEASON, aliases, read_seasons, read_table

# Latest capture of the standings pages without repeated header lines, the
# entrants among them and their game-page names, in SQL.
STANDINGS_SQL_CTE = r"""
lat AS (SELECT page_id, max(captured_at) AS mc FROM team_season_lines GROUP BY page_id),
latest AS (SELECT l.* FROM team_season_lines l JOIN lat ON l.page_id = lat.page_id AND l.captured_at = lat.mc),
ll AS (SELECT * FROM latest WHERE coalesce(school <> 'School', true) AND coalesce(g <> 'Overall', true)),
ent AS (SELECT *, trim(substr(school, 1, length(school) - 5), ' ' || chr(160)) AS entity
        FROM ll WHERE contains(school, chr(160) || 'TRNY')),
ent_names AS (
  SELECT e.*, coalesce(a.to_name, e.entity) AS name_out FROM ent e
  LEFT JOIN name_aliases a ON a.from_name = e.entity
   AND a.domain = CASE WHEN e.season = 2021 THEN 'season_to_games_current' ELSE 'season_to_games_history' END)
"""


def _pg(total: str) -> str:
    """Per-game SQL expression (one decimal, half to even)."""
    return (f"CASE WHEN try_cast(g AS DOUBLE) = 0 THEN NULL ELSE "
            f"round_even(try_cast({total} AS DOUBLE) / try_cast(g AS DOUBLE) * 10, 0) / 10 END")


def latest_page_capture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the latest capture of every standings page."""
    return S.latest_capture(read_table(spark, base_dir, "team_season_lines")).select(
        "page_id", "row_ord", "captured_at", "school")


LATEST_PAGE_CAPTURE_SQL = "WITH " + STANDINGS_SQL_CTE + "SELECT page_id, row_ord, captured_at, school FROM latest"


def standings_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entrant lines of the latest standings capture, figures kept as text."""
    return S.clean_standings(read_table(spark, base_dir, "team_season_lines"))


STANDINGS_CLEAN_SQL = "WITH " + STANDINGS_SQL_CTE + """
SELECT page_id, row_ord, division_id, season, league_id, entity, g, wl_pct, srs, sos, tm_pts, opp_pts, tov, pf FROM ent"""


def per_game_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-game averages of every standings line (latest capture, no
    headers); shows games, points for and against, turnovers, fouls and
    field-goal attempts per game."""
    lines = S.standings_lines(read_table(spark, base_dir, "team_season_lines"))
    return S.per_game_rates(lines).select("page_id", "row_ord", "school", "g", "tm_pts_pg", "opp_pts_pg",
                                          "tov_pg", "pf_pg", "fga_pg")


PER_GAME_RATES_SQL = "WITH " + STANDINGS_SQL_CTE + f"""
SELECT page_id, row_ord, school, try_cast(g AS DOUBLE) AS g, {_pg('tm_pts')} AS tm_pts_pg, {_pg('opp_pts')} AS opp_pts_pg,
       {_pg('tov')} AS tov_pg, {_pg('pf')} AS pf_pg, {_pg('fga')} AS fga_pg FROM ll"""


def advanced_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Advanced-statistics lines without headers, figures as numbers."""
    return S.clean_advanced(read_table(spark, base_dir, "team_season_adv")).select(
        "page_id", "row_ord", "entity", *S.ADVANCED_COLUMNS)


ADVANCED_CLEAN_SQL = """
SELECT page_id, row_ord,
  CASE WHEN contains(school, chr(160) || 'TRNY') THEN trim(substr(school, 1, length(school) - 5), ' ' || chr(160))
       ELSE trim(school, ' ' || chr(160)) END AS entity,
""" + ",\n".join(f"  try_cast({c} AS DOUBLE) AS {c}" for c in S.ADVANCED_COLUMNS) + """
FROM team_season_adv WHERE coalesce(school <> 'School', true)"""


def poll_top25_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every school on a poll page with its position and top-25 flag."""
    return S.poll_flags(read_table(spark, base_dir, "poll_rows")).select(
        "page_id", "school", "division_id", "position", "top_25")


POLL_TOP25_FLAGS_SQL = """
SELECT page_id, school, division_id, CAST(position AS INTEGER) AS position,
       CAST(position <= 25 AS INTEGER) AS top_25
FROM (SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY row_ord) AS position
      FROM poll_rows WHERE school IS NOT NULL)"""


def coach_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current coach line per page and school, in standings spelling."""
    rec = S.coach_records(read_table(spark, base_dir, "coach_lines"), aliases(spark, base_dir, COACH_TO_SEASON))
    return rec.select("page_id", "row_ord", "division_id", "school", "coach", *S.COACH_COUNTS)


COACH_RECORDS_SQL = """
WITH last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY page_id, school ORDER BY row_ord DESC) AS rn
                             FROM coach_lines) WHERE rn = 1)
SELECT l.page_id, l.row_ord, l.division_id, coalesce(a.to_name, l.school) AS school, l.coach,
""" + ",\n".join(f"  CASE WHEN l.{c} = '' THEN 0 ELSE try_cast(l.{c} AS INTEGER) END AS {c}" for c in S.COACH_COUNTS) + """
FROM last l LEFT JOIN name_aliases a ON a.domain = 'coach_to_season' AND a.from_name = l.school"""


def alias_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entrant names of the latest standings capture in game-page spelling."""
    ent = S.entrants(S.standings_lines(read_table(spark, base_dir, "team_season_lines")))
    return S.to_game_names(ent, aliases(spark, base_dir)).select("page_id", "row_ord", "entity", "name_out")


ALIAS_NAMES_SQL = "WITH " + STANDINGS_SQL_CTE + "SELECT page_id, row_ord, entity, name_out FROM ent_names"


def _entity_table(spark: SparkSession, base_dir: str, seasons=None) -> DataFrame:
    return S.season_entity_table(read_seasons(spark, base_dir, "team_season_lines", seasons),
                                 read_seasons(spark, base_dir, "team_season_adv", seasons),
                                 read_seasons(spark, base_dir, "poll_rows", seasons),
                                 read_seasons(spark, base_dir, "coach_lines", seasons),
                                 aliases(spark, base_dir))


def season_entity_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per division and entrant: standings, advanced, poll and coach figures
    joined, names in game-page spelling."""
    return _entity_table(spark, base_dir).select(
        "division_id", "entity", "season", "league_id", "g", "wl_pct", "srs", "sos", "ortg", "efg_pct",
        "top_25", "tourney_apps", "final4_apps", "titles")


def live_season_table(spark: SparkSession, base_dir: str, live_season: int = LIVE_SEASON) -> DataFrame:
    """The conformed per-game season table of the live season, which every
    live bracket is scored against. The season filter reaches all four scans."""
    return _entity_table(spark, base_dir, (live_season, live_season)).select(
        "division_id", "entity", "wl_pct", "srs", "sos", "pts_pg", "opp_pg", "top_25")


SEASON_ENTITY_SQL_CTE = STANDINGS_SQL_CTE + r""",
adv AS (SELECT division_id,
          CASE WHEN contains(school, chr(160) || 'TRNY') THEN trim(substr(school, 1, length(school) - 5), ' ' || chr(160))
               ELSE trim(school, ' ' || chr(160)) END AS name,
          try_cast(ortg AS DOUBLE) AS ortg, try_cast(efg_pct AS DOUBLE) AS efg_pct
        FROM team_season_adv WHERE coalesce(school <> 'School', true)),
poll AS (SELECT division_id, school AS name,
           CAST(row_number() OVER (PARTITION BY page_id ORDER BY row_ord) <= 25 AS INTEGER) AS top_25
         FROM poll_rows WHERE school IS NOT NULL),
coach AS (
  SELECT l.division_id, coalesce(a.to_name, l.school) AS name,
    CASE WHEN l.tourney_apps = '' THEN 0 ELSE try_cast(l.tourney_apps AS INTEGER) END AS tourney_apps,
    CASE WHEN l.final4_apps = '' THEN 0 ELSE try_cast(l.final4_apps AS INTEGER) END AS final4_apps,
    CASE WHEN l.titles = '' THEN 0 ELSE try_cast(l.titles AS INTEGER) END AS titles
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY page_id, school ORDER BY row_ord DESC) AS rn
                       FROM coach_lines) WHERE rn = 1) l
  LEFT JOIN name_aliases a ON a.domain = 'coach_to_season' AND a.from_name = l.school),
set_ AS (
  SELECT e.division_id, e.entity AS name, e.season, e.league_id, try_cast(e.g AS INTEGER) AS g,
    try_cast(e.wl_pct AS DOUBLE) AS wl_pct, try_cast(e.srs AS DOUBLE) AS srs, try_cast(e.sos AS DOUBLE) AS sos,
    CASE WHEN try_cast(e.g AS DOUBLE) = 0 THEN NULL ELSE round_even(try_cast(e.tm_pts AS DOUBLE) / try_cast(e.g AS DOUBLE) * 10, 0) / 10 END AS pts_pg,
    CASE WHEN try_cast(e.g AS DOUBLE) = 0 THEN NULL ELSE round_even(try_cast(e.opp_pts AS DOUBLE) / try_cast(e.g AS DOUBLE) * 10, 0) / 10 END AS opp_pg,
    adv.ortg, adv.efg_pct, poll.top_25, coach.tourney_apps, coach.final4_apps, coach.titles
  FROM ent e JOIN adv ON adv.division_id = e.division_id AND adv.name = e.entity
  JOIN poll ON poll.division_id = e.division_id AND poll.name = e.entity
  JOIN coach ON coach.division_id = e.division_id AND coach.name = e.entity),
se AS (
  SELECT s.*, coalesce(a.to_name, s.name) AS entity FROM set_ s
  LEFT JOIN name_aliases a ON a.from_name = s.name
   AND a.domain = CASE WHEN s.season = 2021 THEN 'season_to_games_current' ELSE 'season_to_games_history' END)
"""

SEASON_ENTITY_TABLE_SQL = "WITH " + SEASON_ENTITY_SQL_CTE + """
SELECT division_id, entity, season, league_id, g, wl_pct, srs, sos, ortg, efg_pct, top_25, tourney_apps, final4_apps, titles
FROM se"""

LIVE_SEASON_TABLE_SQL = "WITH " + SEASON_ENTITY_SQL_CTE + """
SELECT division_id, entity, wl_pct, srs, sos, pts_pg, opp_pg, top_25 FROM se WHERE season = 2021"""
