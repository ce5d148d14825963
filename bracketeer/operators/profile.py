"""Profiling aggregates over oriented games: base rates, upset rates, rolling
means, frequency tables, shares and top-k lists.

Every aggregate is a grouped aggregation with map-side partial combine, so a
league holding a large share of all games costs one partial row per task
before the shuffle. Windows run only over already-aggregated frames whose
size is bounded by the domain (seasons per league, rounds, seed pairs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bracketeer.functions.numbers import mean_of_rounded, round_half_even

TOP_PAIRS = 25


def favorite_base_rate(oriented: DataFrame) -> DataFrame:
    """Per (league, season): labelled games, favourite wins and their share
    (3 decimals). Seasons without a favourite win are left out."""
    labelled = oriented.filter(F.col("round").isNotNull() & F.col("underdog_upset").isNotNull())
    agg = (labelled.groupBy("league_id", "season")
           .agg(F.count(F.lit(1)).alias("games"),
                F.count_if(F.col("underdog_upset") == 0).alias("favorite_wins")))
    return (agg.filter(F.col("favorite_wins") > 0)
            .withColumn("rate", round_half_even(F.col("favorite_wins") / F.col("games"), 3)))


def rolling_mean_2(rates: DataFrame, series: str, order: str, value: str, out: str, digits: int = 3) -> DataFrame:
    """Mean of a value and the previous present row's value per series (a
    missing season is no gap), rounded; null while the window is not full."""
    w = Window.partitionBy(series).orderBy(order).rowsBetween(-1, 0)
    return rates.withColumn(out, F.when(F.count(F.col(value)).over(w) == 2, mean_of_rounded(value, digits, w)))


def base_rate_rolling_mean(base_rates: DataFrame) -> DataFrame:
    """Two-season rolling mean of the favourite base rate per league."""
    return rolling_mean_2(base_rates, "league_id", "season", "rate", "mean2").select("league_id", "season", "rate", "mean2")


def mean_base_rate(base_rates: DataFrame) -> DataFrame:
    """Unweighted mean of the per-season base rates of each league."""
    return (base_rates.groupBy("league_id")
            .agg(F.count(F.lit(1)).alias("seasons"), mean_of_rounded("rate", 3).alias("mean_rate")))


def upset_rate_by_season(oriented: DataFrame) -> DataFrame:
    """Per (league, season): upsets, labelled games, their share, and the
    league's unweighted mean of those shares on every row."""
    agg = (oriented.filter(F.col("underdog_upset").isNotNull())
           .groupBy("league_id", "season")
           .agg(F.sum("underdog_upset").cast("bigint").alias("upsets"), F.count(F.lit(1)).alias("games"))
           .withColumn("rate", round_half_even(F.col("upsets") / F.col("games"), 3)))
    return agg.withColumn("league_mean", mean_of_rounded("rate", 3, Window.partitionBy("league_id")))


def upset_pair_shares(pairs: DataFrame, top: int = TOP_PAIRS) -> DataFrame:
    """The ``top`` seed pairs with the most upsets and their share of all
    upsets. The window runs over the per-pair aggregate, whose size is
    bounded by the number of seed pairs."""
    agg = (pairs.filter(F.col("underdog_upset") == 1)
           .groupBy("lo", "hi").agg(F.count(F.lit(1)).alias("upsets")))
    everything = Window.partitionBy()
    ranked = (agg.withColumn("share", round_half_even(F.col("upsets") / F.sum("upsets").over(everything), 3))
              .withColumn("rank", F.row_number().over(Window.orderBy(F.col("upsets").desc(), "lo", "hi"))))
    return ranked.filter(F.col("rank") <= top).select("rank", "lo", "hi", "upsets", "share").orderBy("rank")


def upsets_by_round(pairs: DataFrame) -> DataFrame:
    """Upsets per round, their share of all upsets and the upset rate among
    the round's labelled games (rounds without upsets left out)."""
    agg = (pairs.filter(F.col("underdog_upset").isNotNull())
           .groupBy("round")
           .agg(F.sum("underdog_upset").cast("bigint").alias("upsets"), F.count(F.lit(1)).alias("games"))
           .filter(F.col("upsets") > 0))
    return agg.select("round", "upsets",
                      round_half_even(F.col("upsets") / F.sum("upsets").over(Window.partitionBy()), 3).alias("share"),
                      "games", round_half_even(F.col("upsets") / F.col("games"), 3).alias("upset_rate"))


def upset_seed_matrix(pairs: DataFrame) -> DataFrame:
    """Per round and sorted seed pair: labelled games, upsets and the upset
    rate (three decimals). One partial aggregate: the result is bounded by
    rounds x seed pairs whatever the number of games."""
    return (pairs.filter(F.col("underdog_upset").isNotNull())
            .groupBy("round", "lo", "hi")
            .agg(F.count(F.lit(1)).alias("games"), F.sum("underdog_upset").cast("bigint").alias("upsets"))
            .withColumn("upset_rate", round_half_even(F.col("upsets") / F.col("games"), 3)))


def value_counts(df: DataFrame, col: str, out: str = "count") -> DataFrame:
    """Frequency of each value, most frequent first, ties by value."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(out)).orderBy(F.col(out).desc(), F.col(col))
