"""Bracket roll-forward: hand-built brackets and the live start brackets of
the smallest data folder, rolled forward with the favourite-always-wins
rule, checked for the shape of a 68-entry knockout tournament."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from bracketeer.operators import brackets as B
from bracketeer.plans.season import live_season_table
from bracketeer.sources.tables import read_table
from compare import data_root

PER_ROUND = {0: 4, 1: 32, 2: 16, 3: 8, 4: 4, 5: 2, 6: 1}


def _forecast(spark, base):
    slots = read_table(spark, base, "start_slots")
    ent = B.with_figures(B.entrants(slots), live_season_table(spark, base))
    return B.forecast(slots, ent, B.seed_rule).cache()


def test_forecast_shape_and_flow(spark):
    base = os.path.join(data_root(), "sf0.001")
    fc = _forecast(spark, base)
    brackets = read_table(spark, base, "start_slots").select("bracket_id").distinct().count()
    counts = {(r.bracket_id, r.round): r["count"] for r in fc.groupBy("bracket_id", "round").count().collect()}
    assert len(counts) == brackets * 7
    assert all(counts[(b, r)] == n for (b, r) in counts for rr, n in PER_ROUND.items() if rr == r)
    # Every game of rounds 2-6 is played by two winners of the round before.
    w = fc.select("bracket_id", (F.col("round") + 1).alias("round"), F.col("winner").alias("team"))
    for side in ("team_f", "team_u"):
        players = fc.filter(F.col("round") >= 2).select("bracket_id", "round", F.col(side).alias("team"))
        assert players.join(w, ["bracket_id", "round", "team"], "left_anti").count() == 0
    # With the seed rule the favourite always wins and no game is an upset.
    assert fc.filter((F.col("winner") != F.col("team_f")) | (F.col("underdog_upset") != 0)).count() == 0
    # One champion per bracket.
    assert fc.filter(F.col("round") == 6).select("bracket_id").distinct().count() == brackets


def test_advance_pairs_adjacent_slots(spark):
    rows = [(7, 1, s, {"team": f"t{s}", "seed": s}) for s in range(4)]
    games = spark.createDataFrame(rows, "bracket_id long, round int, slot int, w struct<team:string,seed:int>")
    got = sorted((r.slot, r.a.team, r.b.team, r.round) for r in B.advance(games).collect())
    assert got == [(0, "t0", "t1", 2), (1, "t2", "t3", 2)]


def test_holes_filled_by_targeting_play_in(spark):
    first = spark.createDataFrame(
        [(1, 1, 3, {"team": "A", "seed": 1}, None), (1, 1, 5, {"team": "B", "seed": 2}, None),
         (1, 1, 6, {"team": "C", "seed": 3}, {"team": "D", "seed": 14})],
        "bracket_id long, round int, slot int, a struct<team:string,seed:int>, b struct<team:string,seed:int>")
    winners = spark.createDataFrame(
        [(1, 0, 5, {"team": "P", "seed": 16}), (1, 1, 3, {"team": "Q", "seed": 11})],
        "bracket_id long, slot int, target_slot int, w struct<team:string,seed:int>")
    got = {r.slot: (r.b.team if r.b else None) for r in B.fill_holes(first, winners).collect()}
    assert got == {3: "Q", 5: "P", 6: "D"}


def test_orientation_of_pairs_is_consistent(spark):
    base = os.path.join(data_root(), "sf0.001")
    slots = read_table(spark, base, "start_slots")
    ent = B.with_figures(B.entrants(slots), live_season_table(spark, base))
    pairs = B.oriented_pairs(ent)
    n = ent.groupBy("bracket_id").count().collect()
    assert pairs.count() == sum(r["count"] * (r["count"] - 1) // 2 for r in n)
    assert pairs.filter(F.col("seed_f") > F.col("seed_u")).count() == 0
