"""Live bracket operators: play-in targets, entrants, pairings, advancing
winners round by round, and the forecast of whole brackets.

A bracket is keyed by ``bracket_id`` and a game by (round, slot): the
winner of slot s plays in slot s div 2 of the next round, on the first side
when s is even and on the second side when s is odd. Every step is a
relational step over all brackets at once; no bracket is looped over on
the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bracketeer.functions.rounds import FINAL_ROUND, round_name
from bracketeer.operators.matchups import favourite_is_a

# Figures an entrant carries through the rounds (from the live season table).
ENTRANT_FIGURES = ["wl_pct", "srs", "sos", "pts_diff"]
SIDE_FIELDS = ["seed", "team", "ord"] + ENTRANT_FIGURES


def play_in_targets(slots: DataFrame) -> DataFrame:
    """Every first-round hole with the play-in game whose winner fills it."""
    holes = slots.filter((F.col("round") == 1) & F.col("team_b").isNull()).select("bracket_id", "slot", "seed", "team")
    feeds = (slots.filter(F.col("round") == 0)
             .groupBy("bracket_id", F.col("target_slot").alias("slot"))
             .agg(F.min_by(F.struct(F.col("slot").alias("play_in_slot"), F.col("seed").alias("seed_a_in"),
                                    F.col("team").alias("team_a_in"), F.col("seed_b").alias("seed_b_in"),
                                    F.col("team_b").alias("team_b_in")), F.col("slot")).alias("p")))
    return holes.join(feeds, ["bracket_id", "slot"], "left").select("bracket_id", "slot", "seed", "team", "p.*")


def entrants(slots: DataFrame) -> DataFrame:
    """Distinct named entrants per bracket with their seed and the order of
    their first appearance (slot_id, then first before second side)."""
    sides = slots.select("bracket_id", F.explode(F.array(
        F.struct(F.col("team").alias("team"), F.col("seed").alias("seed"), (F.col("slot_id") * 2).alias("ord")),
        F.struct(F.col("team_b").alias("team"), F.col("seed_b").alias("seed"), (F.col("slot_id") * 2 + 1).alias("ord"))
    )).alias("e")).select("bracket_id", "e.*").filter(F.col("team").isNotNull())
    return (sides.groupBy("bracket_id", "team")
            .agg(F.min_by(F.struct("seed", "ord"), F.col("ord")).alias("f"))
            .select("bracket_id", "team", "f.seed", "f.ord"))


def with_figures(entrant_rows: DataFrame, season_table: DataFrame) -> DataFrame:
    """Attach live season figures (by bracket = division and name); an
    entrant without a live row keeps null figures."""
    figs = season_table.select(F.col("division_id").alias("bracket_id"), F.col("entity").alias("team"),
                               "wl_pct", "srs", "sos", (F.col("pts_pg") - F.col("opp_pg")).alias("pts_diff"))
    # A name may have several live rows (two standings spellings of one
    # school); keep one per name so an entrant never multiplies.
    figs = figs.groupBy("bracket_id", "team").agg(
        F.min_by(F.struct(*ENTRANT_FIGURES), F.struct(*ENTRANT_FIGURES)).alias("x")).select("bracket_id", "team", "x.*")
    return entrant_rows.join(figs, ["bracket_id", "team"], "left")


def _side(prefix: str) -> Column:
    return F.struct(*[F.col(f"{prefix}{f}").alias(f) for f in SIDE_FIELDS])


def oriented_pairs(entrant_rows: DataFrame) -> DataFrame:
    """Every unordered pair of entrants of a bracket, oriented (lower seed
    favourite; equal seeds: higher win-loss percentage, else the later
    listed entrant) with underdog-minus-favourite figures.

    The output is quadratic in the entrants of a bracket by definition; a
    bracket holds at most 68 entrants (2,278 pairs), so the self-join on
    bracket_id stays bounded per bracket and linear in the number of
    brackets.
    """
    a = entrant_rows.select("bracket_id", *[F.col(f).alias(f"a_{f}") for f in SIDE_FIELDS])
    b = entrant_rows.select("bracket_id", *[F.col(f).alias(f"b_{f}") for f in SIDE_FIELDS])
    pairs = a.join(b, "bracket_id").filter(F.col("a_ord") < F.col("b_ord"))
    return orient_sides(pairs.select("bracket_id", _side("a_").alias("a"), _side("b_").alias("b")))


def orient_sides(games: DataFrame) -> DataFrame:
    """Games with side structs ``a`` and ``b`` to favourite ``f`` and
    underdog ``u`` plus the relative model features."""
    fav_a = favourite_is_a(F.col("a.seed"), F.col("b.seed"), F.col("a.wl_pct"), F.col("b.wl_pct"))
    out = (games.withColumn("f", F.when(fav_a, F.col("a")).otherwise(F.col("b")))
           .withColumn("u", F.when(fav_a, F.col("b")).otherwise(F.col("a"))))
    return out.select("*", F.col("f.seed").alias("seed_f"), F.col("u.seed").alias("seed_u"),
                      F.col("f.team").alias("team_f"), F.col("u.team").alias("team_u"),
                      *[(F.col(f"u.{x}") - F.col(f"f.{x}")).alias(f"{x}_rel") for x in ENTRANT_FIGURES])


def seed_rule(games: DataFrame) -> DataFrame:
    """The simplest predictor: the favourite always wins (upset = 0)."""
    return games.withColumn("underdog_upset", F.lit(0))


def mark_winner(games: DataFrame) -> DataFrame:
    """Winner side: the underdog on a predicted upset, else the favourite;
    a side without a team (an unfilled hole) never wins."""
    pick_u = ((F.col("underdog_upset") == 1) & F.col("u.team").isNotNull()) | F.col("f.team").isNull()
    return games.withColumn("w", F.when(pick_u, F.col("u")).otherwise(F.col("f")))


def advance(games: DataFrame) -> DataFrame:
    """Winners of one round to the next round's games: slots 2i and 2i+1
    meet in slot i, the even slot's winner listed first. One small
    aggregate per (bracket, next slot)."""
    return (games.groupBy("bracket_id", (F.col("round") + 1).alias("round"), F.floor(F.col("slot") / 2).cast("int").alias("slot"))
            .agg(F.max(F.when(F.col("slot") % 2 == 0, F.col("w"))).alias("a"),
                 F.max(F.when(F.col("slot") % 2 == 1, F.col("w"))).alias("b")))


def start_games(slots: DataFrame, entrant_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Play-in games and first-round games as side structs carrying each
    entrant's figures (first-round holes have a null second side)."""
    e = entrant_rows.select("bracket_id", "team", *[c for c in SIDE_FIELDS if c not in ("team", "seed")])

    def attach(df: DataFrame, team_col: str, seed_col: str, name: str) -> DataFrame:
        x = e.select("bracket_id", F.col("team").alias(team_col), *[F.col(c).alias(f"{name}_{c}") for c in SIDE_FIELDS
                                                                   if c not in ("team", "seed")])
        j = df.join(x, ["bracket_id", team_col], "left")
        return j.withColumn(name, F.when(F.col(team_col).isNotNull(), F.struct(
            F.col(seed_col).alias("seed"), F.col(team_col).alias("team"),
            *[F.col(f"{name}_{c}").alias(c) for c in SIDE_FIELDS if c not in ("team", "seed")])))

    base = slots.select("bracket_id", "round", "slot", "target_slot", "seed", "team", "seed_b", "team_b")
    base = attach(attach(base, "team", "seed", "a"), "team_b", "seed_b", "b")
    base = base.select("bracket_id", "round", "slot", "target_slot", "a", "b")
    play_in = base.filter(F.col("round") == 0)
    first = base.filter(F.col("round") == 1)
    return play_in, first


def fill_holes(first: DataFrame, play_in_winners: DataFrame) -> DataFrame:
    """First-round games with each hole filled by the winner of the play-in
    game that targets its slot (the play-in winner's own seed)."""
    w = (play_in_winners.groupBy("bracket_id", F.col("target_slot").alias("slot"))
         .agg(F.min_by(F.col("w"), F.col("slot")).alias("filler")))
    return (first.join(w, ["bracket_id", "slot"], "left")
            .withColumn("b", F.coalesce(F.col("b"), F.col("filler"))).drop("filler"))


def forecast(slots: DataFrame, entrant_rows: DataFrame, predict: Callable[[DataFrame], DataFrame],
             cut: Callable[[DataFrame], DataFrame] = lambda df: df, extra: tuple[str, ...] = ()) -> DataFrame:
    """Roll every bracket forward: play-ins, hole filling, then rounds 1-6,
    each round's games built from the previous round's winners.

    ``predict`` adds ``underdog_upset`` (0/1) to oriented games; ``cut``
    may materialise each round (e.g. a checkpoint) so the plan of round k
    does not recompute rounds 0..k-1; ``extra`` names further columns the
    predictor adds that the result keeps. Returns one row per predicted
    game.
    """
    play_in, first = start_games(slots, entrant_rows)
    rounds = []
    r0 = cut(mark_winner(predict(orient_sides(play_in))))
    rounds.append(r0)
    games = fill_holes(first, r0.select("bracket_id", "slot", "target_slot", "w"))
    for _ in range(1, FINAL_ROUND + 1):
        played = cut(mark_winner(predict(orient_sides(games.select("bracket_id", "round", "slot", "a", "b")))))
        rounds.append(played)
        games = advance(played)
    cols = ["bracket_id", "round", "slot", "seed_f", "team_f", "seed_u", "team_u", "underdog_upset",
            F.col("w.team").alias("winner"), *extra]
    out = rounds[0].select(*cols)
    for r in rounds[1:]:
        out = out.unionByName(r.select(*cols))
    return out.withColumn("round_name", round_name("round"))
