"""Column expressions on hand-built rows, including the edge cases the
cleaning relies on: one-character texts, no-break spaces, tie rounding,
integer score comparison and equal seeds."""

from __future__ import annotations

from pyspark.sql import functions as F

from bracketeer.functions.numbers import mean_of_rounded, per_game, round_half_even
from bracketeer.functions.rounds import round_name, round_number
from bracketeer.functions.text import blank_to_zero_int, entrant_name, halve_doubled, untag_name
from bracketeer.operators.matchups import favourite_is_a, upset_label

NB = " "


def test_halve_doubled(spark):
    rows = [("Sweet 16Sweet 16",), ("Duke Duke ",), (f"Iona{NB}Iona{NB}",), ("x",), ("",), (None,), ("abc",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(halve_doubled("t")).collect()]
    # Three characters keep the first two (len - len // 2).
    assert got == ["Sweet 16", "Duke", "Iona", "", "", None, "ab"]


def test_entrant_tag_and_trim(spark):
    rows = [(f"Gonzaga{NB}TRNY",), (f"Baylor {NB}TRNY",), ("Kansas ",), (f"Iowa{NB}",)]
    df = spark.createDataFrame(rows, "s string")
    assert [r[0] for r in df.select(entrant_name("s")).collect()][:2] == ["Gonzaga", "Baylor"]
    assert [r[0] for r in df.select(untag_name("s")).collect()] == ["Gonzaga", "Baylor", "Kansas", "Iowa"]


def test_blank_to_zero(spark):
    got = [r[0] for r in spark.createDataFrame([("",), ("3",), (None,), ("x",)], "c string")
           .select(blank_to_zero_int("c")).collect()]
    assert got == [0, 3, None, None]


def test_round_half_even_and_rates(spark):
    df = spark.createDataFrame([(0.25, 2.0, 1.0), (0.35, 3.0, 0.0), (2.5, 5.0, 2.0)], "x double, t double, g double")
    got = df.select(round_half_even("x", 1).alias("r"), per_game("t", "g").alias("p")).collect()
    # Half to even on the scaled binary value, as array libraries round:
    # 0.25 * 10 = 2.5 -> 2, while 0.35 * 10 is 3.5 -> 4.
    assert [r.r for r in got] == [0.2, 0.4, 2.5]
    # Games of zero give null, never an error or infinity.
    assert [r.p for r in got] == [2.0, None, 2.5]


def test_mean_of_rounded_keeps_ties(spark):
    df = spark.createDataFrame([(0.711,), (0.710,)], "x double")
    assert df.agg(mean_of_rounded("x", 3)).first()[0] == 0.71


def test_round_maps(spark):
    df = spark.createDataFrame([("Play-In", 0), ("National Championship", 6), ("Final 4", 7)], "n string, r int")
    got = df.select(round_number("n").alias("num"), round_name("r").alias("name")).collect()
    assert [r.num for r in got] == [0, 6, None]
    assert [r.name for r in got] == ["Play-In", "National Championship", None]


def test_scores_compare_as_integers(spark):
    df = spark.createDataFrame([(99, 100), (100, 99), (70, 70), (None, 60)], "f int, u int")
    assert [r[0] for r in df.select(upset_label(F.col("f"), F.col("u"))).collect()] == [1, 0, 0, None]


def test_equal_seeds_prefer_higher_percentage_else_second(spark):
    rows = [(1, 2, 0.5, 0.9), (3, 3, 0.8, 0.6), (3, 3, 0.6, 0.8), (3, 3, 0.7, 0.7), (3, 3, None, 0.7)]
    df = spark.createDataFrame(rows, "sa int, sb int, pa double, pb double")
    got = [r[0] for r in df.select(favourite_is_a(F.col("sa"), F.col("sb"), F.col("pa"), F.col("pb"))).collect()]
    assert got == [True, True, False, False, False]
