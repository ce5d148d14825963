"""Operators over captured tournament result lines (finished seasons).

A result page lists each game once, but a capture writes the round name and
both team names twice in a row, and about one page in twenty was captured
twice. These operators turn the lines into one clean row per game and derive
winners, champions and the next round's pairings from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bracketeer.functions.rounds import FINAL_ROUND, round_number
from bracketeer.functions.text import halve_doubled

GAME_KEY = ["page_id", "row_ord"]


def distinct_games(games: DataFrame) -> DataFrame:
    """One row per captured game line. Lines equal in (page_id, row_ord) are
    copies of one another, so de-duplicating on that key equals a full
    ``distinct`` while hashing two columns instead of all of them."""
    return games.dropDuplicates(GAME_KEY)


def halve_game_text(games: DataFrame) -> DataFrame:
    """Undo the doubled round and team texts; adds ``round_name`` and the
    round number ``round`` (null for an unknown name)."""
    return (games
            .withColumn("round_name", halve_doubled("round_text"))
            .withColumn("team_a", halve_doubled("team_a"))
            .withColumn("team_b", halve_doubled("team_b"))
            .withColumn("round", round_number(F.col("round_name"))))


def historic_games(games: DataFrame) -> DataFrame:
    """Distinct game rows with halved texts and round numbers."""
    return halve_game_text(distinct_games(games))


def with_winner(games: DataFrame) -> DataFrame:
    """Winner by score: the side with more points; null on equal or missing
    scores."""
    return games.withColumn(
        "winner",
        F.when(F.col("score_a") > F.col("score_b"), F.col("team_a"))
         .when(F.col("score_b") > F.col("score_a"), F.col("team_b")))


def champions(winners: DataFrame) -> DataFrame:
    """Winner of the final of every page; a page with several final rows
    takes the one with the lowest row_ord. One small aggregate per page."""
    finals = winners.filter(F.col("round") == FINAL_ROUND)
    return (finals.groupBy("page_id")
            .agg(F.min_by(F.struct("division_id", "season", "league_id", "winner"), F.col("row_ord")).alias("g"))
            .select("page_id", "g.division_id", "g.season", "g.league_id", F.col("g.winner").alias("champion")))


def next_round_pairings(winners: DataFrame, first_round: int = 1, last_round: int = FINAL_ROUND - 1) -> DataFrame:
    """Rebuild each later round from the winners of the round before it.

    Within a page and round the games are ranked by row_ord; winners 2i and
    2i+1 meet in game i of the next round. The result says, per rebuilt
    pairing, whether the next round's recorded games contain that pairing in
    either order. The window is per (page, round): at most 32 rows.
    """
    w = Window.partitionBy("page_id", "round").orderBy("row_ord")
    ranked = (winners.filter(F.col("round").between(first_round, last_round))
              .withColumn("idx", F.row_number().over(w) - 1))
    pairings = (ranked.groupBy("page_id", (F.col("round") + 1).alias("round"), F.floor(F.col("idx") / 2).cast("int").alias("pairing"))
                .agg(F.max(F.when(F.col("idx") % 2 == 0, F.col("winner"))).alias("team_1"),
                     F.max(F.when(F.col("idx") % 2 == 1, F.col("winner"))).alias("team_2")))
    recorded = (winners.filter(F.col("round").between(first_round + 1, last_round + 1))
                .select("page_id", "round",
                        F.least("team_a", "team_b").alias("lo_name"),
                        F.greatest("team_a", "team_b").alias("hi_name"))
                .dropDuplicates()
                .withColumn("recorded", F.lit(True)))
    keyed = pairings.select("*",
                            F.least("team_1", "team_2").alias("lo_name"),
                            F.greatest("team_1", "team_2").alias("hi_name"))
    return (keyed.join(recorded, ["page_id", "round", "lo_name", "hi_name"], "left")
            .select("page_id", "round", "pairing", "team_1", "team_2",
                    F.coalesce(F.col("recorded"), F.lit(False)).alias("recorded")))


def first_per_matchup(halved: DataFrame) -> DataFrame:
    """First row (lowest row_ord, then earliest capture) of every
    (page, team_a, team_b); a partial aggregate, so repeated matchups are
    combined before the shuffle."""
    return (halved.groupBy("page_id", "team_a", "team_b")
            .agg(F.min_by(F.struct("row_ord", "score_a", "score_b"), F.struct("row_ord", "captured_at")).alias("r"))
            .select("page_id", "team_a", "team_b", "r.row_ord", "r.score_a", "r.score_b"))


def seasons_per_league(games: DataFrame) -> DataFrame:
    """Per (league, season) with games: divisions and distinct game rows."""
    return (distinct_games(games)
            .groupBy("league_id", "season")
            .agg(F.countDistinct("division_id").alias("divisions"), F.count(F.lit(1)).alias("games")))


def round_value_counts(halved: DataFrame) -> DataFrame:
    """Rows per halved round name, most frequent first, then by name."""
    return (halved.groupBy("round_name").agg(F.count(F.lit(1)).alias("games"))
            .orderBy(F.col("games").desc(), F.col("round_name")))
