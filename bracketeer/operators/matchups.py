"""Favourite / underdog orientation, the upset label and the role-playing
join of season figures onto games.

A game row lists two sides (a and b) in page order. The favourite is the
side with the lower seed number; on equal seeds the side with the better
win-loss percentage, and when that does not decide (equal or missing) the
second-listed side. Every game is processed independently, so the whole
step is column expressions plus two equi-joins on (division, name).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bracketeer.functions.numbers import per_game, text_number
from bracketeer.operators.standings import entrants, standings_lines, to_game_names

# Season figures carried onto both sides of a labelled game.
SIDE_FIGURES = ["wl_pct", "srs", "sos", "pts_pg", "opp_pg"]
# Per-game figures that are often missing in older seasons.
SPARSE_FIGURES = ["tov_pg", "pf_pg"]


def entrant_figures(lines: DataFrame, alias_rows: DataFrame) -> DataFrame:
    """Per division and entrant (in game-page spelling): the season figures
    used to orient and describe games."""
    ent = to_game_names(entrants(standings_lines(lines)), alias_rows)
    g = text_number("g")
    return ent.select(
        "division_id", "season", F.col("name_out").alias("name"),
        text_number("wl_pct").alias("wl_pct"), text_number("srs").alias("srs"), text_number("sos").alias("sos"),
        per_game(text_number("tm_pts"), g).alias("pts_pg"), per_game(text_number("opp_pts"), g).alias("opp_pg"),
        per_game(text_number("tov"), g).alias("tov_pg"), per_game(text_number("pf"), g).alias("pf_pg"))


def attach_side(games: DataFrame, figures: DataFrame, side: str, cols: list[str], how: str) -> DataFrame:
    """Join one side's figures onto games by (division, team name); columns
    get the side's suffix. Both joins of a game use the same key columns, so
    the figures side is shuffled once per join and never grows with games."""
    f = figures.select(F.col("division_id"), F.col("name").alias(f"team_{side}"),
                       *[F.col(c).alias(f"{c}_{side}") for c in cols])
    return games.join(f, ["division_id", f"team_{side}"], how)


def favourite_is_a(seed_a: Column, seed_b: Column, pct_a: Column, pct_b: Column) -> Column:
    """True when side a is the favourite: lower seed; on equal seeds the
    higher win-loss percentage; otherwise side b."""
    return (seed_a < seed_b) | ((seed_a == seed_b) & F.coalesce(pct_a > pct_b, F.lit(False)))


def orient(games: DataFrame, figures: list[str], has_scores: bool = True) -> DataFrame:
    """Replace the a/b columns by favourite (_f) and underdog (_u) columns.

    Expects seed_a, team_a, seed_b, team_b, ``wl_pct_a``/``wl_pct_b`` and
    ``<figure>_a``/``<figure>_b`` for every figure (wl_pct included when
    listed); with ``has_scores`` also score_a/score_b and adds the label.
    """
    fav_a = favourite_is_a(F.col("seed_a"), F.col("seed_b"), F.col("wl_pct_a"), F.col("wl_pct_b"))
    parts = ["seed", "team"] + (["score"] if has_scores else []) + list(figures)
    out = games
    for p in parts:
        a, b = F.col(f"{p}_a"), F.col(f"{p}_b")
        out = out.withColumn(f"{p}_f", F.when(fav_a, a).otherwise(b)).withColumn(f"{p}_u", F.when(fav_a, b).otherwise(a))
    if has_scores:
        out = out.withColumn("underdog_upset", upset_label(F.col("score_f"), F.col("score_u")))
    drop = [f"{p}_{s}" for p in parts + ["wl_pct"] for s in ("a", "b")]
    return out.drop(*drop)


def upset_label(score_f: Column, score_u: Column) -> Column:
    """1 when the underdog scored more than the favourite (integers), 0
    otherwise, null when a score is missing."""
    return F.when(score_f.isNull() | score_u.isNull(), F.lit(None).cast("int")).otherwise((score_u > score_f).cast("int"))


def oriented_games(halved_games: DataFrame, figures: DataFrame) -> DataFrame:
    """Every game oriented; win-loss percentages come from left joins, so a
    side without a standings line is oriented by seed alone."""
    g = halved_games.select("page_id", "row_ord", "division_id", "season", "league_id", "round",
                            "seed_a", "team_a", "score_a", "seed_b", "team_b", "score_b")
    g = attach_side(g, figures, "a", ["wl_pct"], "left")
    g = attach_side(g, figures, "b", ["wl_pct"], "left")
    o = orient(g, [])
    return o.select("division_id", F.col("row_ord").alias("game_ord"), "season", "league_id", "round",
                    "seed_f", "team_f", "score_f", "seed_u", "team_u", "score_u", "underdog_upset")


LABELLED_COLUMNS = ["division_id", "game_ord", "season", "league_id", "round", "seed_f", "team_f", "seed_u",
                    "team_u", "underdog_upset", "wl_pct_f", "wl_pct_u", "srs_f", "srs_u", "sos_f", "sos_u",
                    "pts_pg_f", "pts_pg_u", "opp_pg_f", "opp_pg_u"]
SPARSE_COLUMNS = ["tov_pg_f", "tov_pg_u", "pf_pg_f", "pf_pg_u"]


def labelled_games(halved_games: DataFrame, figures: DataFrame) -> DataFrame:
    """Games whose two teams are both entrants of the game's division,
    oriented and labelled, with both sides' season figures (scores dropped).
    Inner joins: a game with an unmatched name is left out (see
    ``unmatched_game_names`` for the report)."""
    cols = SIDE_FIGURES + SPARSE_FIGURES
    g = halved_games.select("page_id", "row_ord", "division_id", "season", "league_id", "round",
                            "seed_a", "team_a", "score_a", "seed_b", "team_b", "score_b")
    g = attach_side(g, figures, "a", cols, "inner")
    g = attach_side(g, figures, "b", cols, "inner")
    o = orient(g, [c for c in cols if c != "wl_pct"] + ["wl_pct"])
    return o.select(F.col("row_ord").alias("game_ord"), *[c for c in LABELLED_COLUMNS + SPARSE_COLUMNS if c != "game_ord"])


def unmatched_game_names(halved_games: DataFrame, figures: DataFrame) -> DataFrame:
    """Game-page names that equal no entrant of their division, with the
    number of distinct games each one drops from the labelled table."""
    names = (halved_games.select("division_id", "page_id", "row_ord", F.explode(F.array("team_a", "team_b")).alias("name"))
             .dropDuplicates(["division_id", "page_id", "row_ord", "name"]))
    known = figures.select("division_id", "name")
    return (names.join(known, ["division_id", "name"], "left_anti")
            .groupBy("division_id", "name").agg(F.count(F.lit(1)).alias("games")))


def seed_pairs(oriented: DataFrame) -> DataFrame:
    """Round, the seed pair sorted low to high, and the label of every game."""
    return oriented.select("division_id", "game_ord", "round",
                           F.least("seed_f", "seed_u").alias("lo"), F.greatest("seed_f", "seed_u").alias("hi"),
                           "underdog_upset")


def bracket_table(oriented: DataFrame) -> DataFrame:
    """Games as a bracket listing: round name, favourite, underdog, label and
    winner (the underdog on an upset, the favourite otherwise)."""
    from bracketeer.functions.rounds import round_name
    return oriented.select(
        "division_id", "game_ord", round_name("round").alias("round_name"), "seed_f", "team_f", "seed_u", "team_u",
        "underdog_upset",
        F.when(F.col("underdog_upset") == 1, F.col("team_u")).when(F.col("underdog_upset") == 0, F.col("team_f")).alias("winner"))
