"""Queries that orient historic games, label them and profile the labels.

``labelled_games`` is the training table of the whole library: every
historic game oriented into favourite and underdog, labelled with whether
the underdog won, with both sides' season figures. It is stored partitioned
by season and reused by later jobs (features, models) built from the same
inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bracketeer.operators import games as G
from bracketeer.operators import matchups as M
from bracketeer.operators import profile as P
from bracketeer.plans.historic import HISTORIC_GAMES_SQL_CTE
from bracketeer.plans.season import STANDINGS_SQL_CTE
from bracketeer.session import checkpointed, table_path
from bracketeer.sources.store import input_fingerprint, materialize_if_absent
from bracketeer.sources.tables import aliases, read_table

LABELLED_INPUTS = ["tourney_games", "team_season_lines", "name_aliases"]


def _figures(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.entrant_figures(read_table(spark, base_dir, "team_season_lines"), aliases(spark, base_dir))


def _historic(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.historic_games(read_table(spark, base_dir, "tourney_games"))


def oriented(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every historic game oriented and labelled (library form)."""
    return M.oriented_games(_historic(spark, base_dir), _figures(spark, base_dir))


def stored_labelled_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labelled game table (with tov/pf per game), read from the store
    when it was built from the same inputs, else built and stored
    partitioned by season."""
    fp = input_fingerprint(spark, [table_path(base_dir, t) for t in LABELLED_INPUTS])

    def build() -> DataFrame:
        # Beside the table stands which names keep games out of it. Rows of
        # a season meet before the write, so that each folder holds few files.
        games, figures = _historic(spark, base_dir), checkpointed(_figures(spark, base_dir))
        materialize_if_absent(spark, "unmatched_game_names", fp, lambda: M.unmatched_game_names(games, figures))
        return M.labelled_games(games, figures).hint("rebalance", "season")

    stored = materialize_if_absent(spark, "labelled_games", fp, build, partition_by=["season"])
    return stored.select(*M.LABELLED_COLUMNS, *M.SPARSE_COLUMNS)


def labelled_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled game table: oriented, labelled historic games with both
    sides' season figures (stored and reused; see ``unmatched_game_names``
    for the games a name mismatch leaves out)."""
    return stored_labelled_games(spark, base_dir).select(*M.LABELLED_COLUMNS)


def oriented_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every historic game with favourite, underdog and the upset label."""
    return oriented(spark, base_dir)


def unmatched_game_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Game-page names that match no entrant of their division, and how
    many games each keeps out of the labelled table."""
    return M.unmatched_game_names(_historic(spark, base_dir), _figures(spark, base_dir))


def seed_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Round, sorted seed pair and label of every historic game."""
    return M.seed_pairs(oriented(spark, base_dir))


def historic_bracket_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every historic bracket as one listing of games with round names,
    favourite, underdog, label and winner."""
    return M.bracket_table(oriented(spark, base_dir))


def favorite_base_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per league and season: share of labelled games the favourite won."""
    return P.favorite_base_rate(oriented(spark, base_dir))


def base_rate_rolling_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-season rolling mean of the favourite base rate per league."""
    return P.base_rate_rolling_mean(P.favorite_base_rate(oriented(spark, base_dir)))


def mean_base_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of the per-season favourite base rates, per league."""
    return P.mean_base_rate(P.favorite_base_rate(oriented(spark, base_dir)))


def upset_rate_by_season(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per league and season: upsets, games, upset share and league mean."""
    return P.upset_rate_by_season(oriented(spark, base_dir))


def upset_pair_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 25 seed pairs with the most upsets and their share."""
    return P.upset_pair_shares(M.seed_pairs(oriented(spark, base_dir)))


def upsets_by_round(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsets per round, their share and the round's upset rate."""
    return P.upsets_by_round(M.seed_pairs(oriented(spark, base_dir)))


def upset_seed_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per round and sorted seed pair over all historic labelled games:
    games, upsets and upset rate, the full grid behind the pair shares."""
    return P.upset_seed_matrix(M.seed_pairs(oriented(spark, base_dir)))


def _pg_sql(total: str) -> str:
    return (f"CASE WHEN try_cast(g AS DOUBLE) = 0 THEN NULL ELSE "
            f"round_even(try_cast({total} AS DOUBLE) / try_cast(g AS DOUBLE) * 10, 0) / 10 END")


# Oriented and labelled games in SQL: entrant figures, left joins for the
# win-loss percentage (oriented) and inner joins for the labelled table.
GAMES_SQL_CTE = HISTORIC_GAMES_SQL_CTE + "," + STANDINGS_SQL_CTE + f""",
ef AS (SELECT division_id, name_out AS name, try_cast(wl_pct AS DOUBLE) AS wl_pct, try_cast(srs AS DOUBLE) AS srs,
              try_cast(sos AS DOUBLE) AS sos, {_pg_sql('tm_pts')} AS pts_pg, {_pg_sql('opp_pts')} AS opp_pg,
              {_pg_sql('tov')} AS tov_pg, {_pg_sql('pf')} AS pf_pg
       FROM ent_names),
og AS (SELECT h.*, ea.wl_pct AS wa, eb.wl_pct AS wb,
              (h.seed_a < h.seed_b) OR (h.seed_a = h.seed_b AND coalesce(ea.wl_pct > eb.wl_pct, false)) AS fa
       FROM hg h LEFT JOIN ef ea ON ea.division_id = h.division_id AND ea.name = h.team_a
                 LEFT JOIN ef eb ON eb.division_id = h.division_id AND eb.name = h.team_b),
oriented AS (
  SELECT division_id, row_ord AS game_ord, season, league_id, round,
    CASE WHEN fa THEN seed_a ELSE seed_b END AS seed_f, CASE WHEN fa THEN team_a ELSE team_b END AS team_f,
    CASE WHEN fa THEN score_a ELSE score_b END AS score_f,
    CASE WHEN fa THEN seed_b ELSE seed_a END AS seed_u, CASE WHEN fa THEN team_b ELSE team_a END AS team_u,
    CASE WHEN fa THEN score_b ELSE score_a END AS score_u,
    CASE WHEN score_a IS NULL OR score_b IS NULL THEN NULL
         WHEN fa THEN CAST(score_b > score_a AS INTEGER) ELSE CAST(score_a > score_b AS INTEGER) END AS underdog_upset
  FROM og),
lg0 AS (SELECT h.*, ea.wl_pct AS wl_a, eb.wl_pct AS wl_b, ea.srs AS srs_a, eb.srs AS srs_b, ea.sos AS sos_a,
               eb.sos AS sos_b, ea.pts_pg AS pts_a, eb.pts_pg AS pts_b, ea.opp_pg AS opp_a, eb.opp_pg AS opp_b,
               ea.tov_pg AS tov_a, eb.tov_pg AS tov_b, ea.pf_pg AS pf_a, eb.pf_pg AS pf_b,
               (h.seed_a < h.seed_b) OR (h.seed_a = h.seed_b AND coalesce(ea.wl_pct > eb.wl_pct, false)) AS fa
        FROM hg h JOIN ef ea ON ea.division_id = h.division_id AND ea.name = h.team_a
                  JOIN ef eb ON eb.division_id = h.division_id AND eb.name = h.team_b),
labelled AS (
  SELECT division_id, row_ord AS game_ord, season, league_id, round,
    CASE WHEN fa THEN seed_a ELSE seed_b END AS seed_f, CASE WHEN fa THEN team_a ELSE team_b END AS team_f,
    CASE WHEN fa THEN seed_b ELSE seed_a END AS seed_u, CASE WHEN fa THEN team_b ELSE team_a END AS team_u,
    CASE WHEN score_a IS NULL OR score_b IS NULL THEN NULL
         WHEN fa THEN CAST(score_b > score_a AS INTEGER) ELSE CAST(score_a > score_b AS INTEGER) END AS underdog_upset,
    CASE WHEN fa THEN wl_a ELSE wl_b END AS wl_pct_f, CASE WHEN fa THEN wl_b ELSE wl_a END AS wl_pct_u,
    CASE WHEN fa THEN srs_a ELSE srs_b END AS srs_f, CASE WHEN fa THEN srs_b ELSE srs_a END AS srs_u,
    CASE WHEN fa THEN sos_a ELSE sos_b END AS sos_f, CASE WHEN fa THEN sos_b ELSE sos_a END AS sos_u,
    CASE WHEN fa THEN pts_a ELSE pts_b END AS pts_pg_f, CASE WHEN fa THEN pts_b ELSE pts_a END AS pts_pg_u,
    CASE WHEN fa THEN opp_a ELSE opp_b END AS opp_pg_f, CASE WHEN fa THEN opp_b ELSE opp_a END AS opp_pg_u,
    CASE WHEN fa THEN tov_a ELSE tov_b END AS tov_pg_f, CASE WHEN fa THEN tov_b ELSE tov_a END AS tov_pg_u,
    CASE WHEN fa THEN pf_a ELSE pf_b END AS pf_pg_f, CASE WHEN fa THEN pf_b ELSE pf_a END AS pf_pg_u
  FROM lg0),
pairs AS (SELECT division_id, game_ord, round, least(seed_f, seed_u) AS lo, greatest(seed_f, seed_u) AS hi,
                 underdog_upset FROM oriented),
fbr AS (SELECT league_id, season, count(*) AS games, count(*) FILTER (WHERE underdog_upset = 0) AS favorite_wins,
               round_even(count(*) FILTER (WHERE underdog_upset = 0) / count(*) * 1000, 0) / 1000 AS rate
        FROM oriented WHERE round IS NOT NULL AND underdog_upset IS NOT NULL
        GROUP BY league_id, season HAVING count(*) FILTER (WHERE underdog_upset = 0) > 0)
"""

ORIENTED_GAMES_SQL = "WITH " + GAMES_SQL_CTE + "SELECT * FROM oriented"

LABELLED_GAMES_SQL = "WITH " + GAMES_SQL_CTE + """
SELECT division_id, game_ord, season, league_id, round, seed_f, team_f, seed_u, team_u, underdog_upset,
       wl_pct_f, wl_pct_u, srs_f, srs_u, sos_f, sos_u, pts_pg_f, pts_pg_u, opp_pg_f, opp_pg_u FROM labelled"""

UNMATCHED_GAME_NAMES_SQL = "WITH " + GAMES_SQL_CTE + """,
names AS (SELECT DISTINCT division_id, page_id, row_ord, team_a AS name FROM hg
          UNION SELECT DISTINCT division_id, page_id, row_ord, team_b FROM hg)
SELECT n.division_id, n.name, count(*) AS games FROM names n
WHERE NOT EXISTS (SELECT 1 FROM ef WHERE ef.division_id = n.division_id AND ef.name = n.name)
GROUP BY n.division_id, n.name"""

SEED_PAIRS_SQL = "WITH " + GAMES_SQL_CTE + "SELECT * FROM pairs"

HISTORIC_BRACKET_TABLE_SQL = "WITH " + GAMES_SQL_CTE + """
SELECT division_id, game_ord,
  CASE round WHEN 0 THEN 'Play-In' WHEN 1 THEN 'First Round' WHEN 2 THEN 'Second Round' WHEN 3 THEN 'Sweet 16'
    WHEN 4 THEN 'Elite Eight' WHEN 5 THEN 'Final Four' WHEN 6 THEN 'National Championship' END AS round_name,
  seed_f, team_f, seed_u, team_u, underdog_upset,
  CASE WHEN underdog_upset = 1 THEN team_u WHEN underdog_upset = 0 THEN team_f END AS winner
FROM oriented"""

FAVORITE_BASE_RATE_SQL = "WITH " + GAMES_SQL_CTE + "SELECT * FROM fbr"

BASE_RATE_ROLLING_MEAN_SQL = "WITH " + GAMES_SQL_CTE + """
SELECT league_id, season, rate,
  CASE WHEN count(rate) OVER w = 2 THEN round_even(sum(round_even(rate * 1000, 0)) OVER w / count(rate) OVER w, 0) / 1000 END AS mean2
FROM fbr WINDOW w AS (PARTITION BY league_id ORDER BY season ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)"""

MEAN_BASE_RATE_SQL = "WITH " + GAMES_SQL_CTE + """
SELECT league_id, count(*) AS seasons, round_even(sum(round_even(rate * 1000, 0)) / count(rate), 0) / 1000 AS mean_rate FROM fbr GROUP BY league_id"""

UPSET_RATE_BY_SEASON_SQL = "WITH " + GAMES_SQL_CTE + """,
u AS (SELECT league_id, season, CAST(sum(underdog_upset) AS BIGINT) AS upsets, count(*) AS games,
             round_even(sum(underdog_upset) / count(*) * 1000, 0) / 1000 AS rate
      FROM oriented WHERE underdog_upset IS NOT NULL GROUP BY league_id, season)
SELECT *, round_even(sum(round_even(rate * 1000, 0)) OVER (PARTITION BY league_id) / count(rate) OVER (PARTITION BY league_id), 0) / 1000 AS league_mean FROM u"""

UPSET_PAIR_SHARES_SQL = "WITH " + GAMES_SQL_CTE + """,
c AS (SELECT lo, hi, count(*) AS upsets FROM pairs WHERE underdog_upset = 1 GROUP BY lo, hi),
r AS (SELECT CAST(row_number() OVER (ORDER BY upsets DESC, lo, hi) AS INTEGER) AS rank, lo, hi, upsets,
             round_even(upsets / sum(upsets) OVER () * 1000, 0) / 1000 AS share FROM c)
SELECT * FROM r WHERE rank <= 25 ORDER BY rank"""

UPSETS_BY_ROUND_SQL = "WITH " + GAMES_SQL_CTE + """,
c AS (SELECT round, CAST(sum(underdog_upset) AS BIGINT) AS upsets, count(*) AS games FROM pairs
      WHERE underdog_upset IS NOT NULL GROUP BY round HAVING sum(underdog_upset) > 0)
SELECT round, upsets, round_even(upsets / sum(upsets) OVER () * 1000, 0) / 1000 AS share, games,
       round_even(upsets / games * 1000, 0) / 1000 AS upset_rate FROM c"""

UPSET_SEED_MATRIX_SQL = "WITH " + GAMES_SQL_CTE + """
SELECT round, lo, hi, count(*) AS games, CAST(sum(underdog_upset) AS BIGINT) AS upsets,
       round_even(sum(underdog_upset) / count(*) * 1000, 0) / 1000 AS upset_rate
FROM pairs WHERE underdog_upset IS NOT NULL GROUP BY round, lo, hi"""
