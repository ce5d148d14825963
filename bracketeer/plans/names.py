"""Proposals for the table of name replacements, to review and complete it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketeer.functions.text import untag_name
from bracketeer.operators import games as G
from bracketeer.operators import names as N
from bracketeer.operators import standings as S
from bracketeer.plans.historic import HISTORIC_GAMES_SQL_CTE
from bracketeer.plans.season import STANDINGS_SQL_CTE
from bracketeer.sources.tables import COACH_TO_SEASON, LIVE_SEASON, SEASON_TO_GAMES_CURRENT, SEASON_TO_GAMES_HISTORY, aliases, read_table


def alias_proposals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replacements that standings, coach and game pages need to join, found
    from the names that each division's pages spell differently."""
    def named(rows: DataFrame, domain: Column | str, name: Column | str) -> DataFrame:
        return rows.select((F.lit(domain) if isinstance(domain, str) else domain).alias("domain"), "division_id",
                           (F.col(name) if isinstance(name, str) else name).alias("name"))

    lines = S.standings_lines(read_table(spark, base_dir, "team_season_lines"))
    entrants, live = S.entrants(lines), F.col("season") == LIVE_SEASON
    games = G.historic_games(read_table(spark, base_dir, "tourney_games")).where(F.col("season") < LIVE_SEASON)
    slots = read_table(spark, base_dir, "start_slots").where(live).withColumnRenamed("bracket_id", "division_id")
    froms = (named(entrants.where(F.col("season") <= LIVE_SEASON), S.games_domain(), "entity")
             .union(named(read_table(spark, base_dir, "coach_lines"), COACH_TO_SEASON, "school")))
    teams = F.explode(F.array("team_a", "team_b"))
    tos = (named(games, SEASON_TO_GAMES_HISTORY, teams)
           .union(named(slots.withColumnRenamed("team", "team_a"), SEASON_TO_GAMES_CURRENT, teams))
           .union(named(lines, COACH_TO_SEASON, untag_name("school"))))
    return N.proposals(N.left_over(froms, tos), aliases(spark, base_dir))


ALIAS_PROPOSALS_SQL = "WITH " + STANDINGS_SQL_CTE + "," + HISTORIC_GAMES_SQL_CTE + """,
f AS (SELECT CASE WHEN season = 2021 THEN 'season_to_games_current' ELSE 'season_to_games_history' END AS domain, division_id, entity AS name
      FROM ent WHERE season <= 2021 AND entity IS NOT NULL
      UNION SELECT 'coach_to_season', division_id, school FROM coach_lines WHERE school IS NOT NULL),
t AS (SELECT 'season_to_games_history' AS domain, division_id, unnest([team_a, team_b]) AS name FROM hg WHERE season < 2021
      UNION SELECT 'season_to_games_current', bracket_id, unnest([team, team_b]) FROM start_slots WHERE season = 2021
      UNION SELECT 'coach_to_season', division_id,
        trim(CASE WHEN contains(school, chr(160) || 'TRNY') THEN substr(school, 1, length(school) - 5) ELSE school END, ' ' || chr(160)) FROM ll),
t1 AS (SELECT * FROM t WHERE name IS NOT NULL),
fl AS (SELECT * FROM f WHERE (domain, division_id) IN (SELECT (domain, division_id) FROM t1) AND (domain, division_id, name) NOT IN (SELECT (domain, division_id, name) FROM t1)),
tl AS (SELECT * FROM t1 WHERE (domain, division_id, name) NOT IN (SELECT (domain, division_id, name) FROM f)),
pairs AS (SELECT domain, fl.name AS from_name, tl.name AS to_name, count(*) AS together
          FROM fl JOIN tl USING (domain, division_id) GROUP BY ALL),
best AS (SELECT * FROM pairs QUALIFY row_number() OVER (
           PARTITION BY domain, from_name ORDER BY together DESC, levenshtein(lower(from_name), lower(to_name)), to_name) = 1)
SELECT domain, n.from_name, best.to_name, n.divisions, coalesce(best.together, 0) AS together,
       EXISTS (SELECT 1 FROM name_aliases a WHERE a.domain = n.domain AND a.from_name = n.from_name AND a.to_name = best.to_name) AS listed
FROM (SELECT domain, name AS from_name, count(*) AS divisions FROM fl GROUP BY ALL) n LEFT JOIN best USING (domain, from_name)"""
