"""Live brackets seen through the chances of all their possible games: the
best bracket to hand in, and how far each team gets in many played-out runs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketeer.operators import features as X
from bracketeer.operators import linear
from bracketeer.operators import outlook as O
from bracketeer.plans.features import fitted_statistics, standardized_games
from bracketeer.plans.live import live_entrants
from bracketeer.session import checkpointed
from bracketeer.sources.tables import read_table

#: Times that each bracket is played out, each by a model of its own.
RUNS = 100


def upset_models(spark: SparkSession, base_dir: str, models: list[linear.Model]) -> O.Upsets:
    """Logistic regressions of upsets on the complete training games, all
    fitted in the same passes. Without games of both kinds, every game is even."""
    stats = fitted_statistics(spark, base_dir)
    mean, _, scale = np.array([stats[f] for f in X.MODEL_FEATURES], float).T
    train = X.complete_rows(standardized_games(spark, base_dir).where("side = 'train'"))
    key = F.concat_ws("|", F.lit("draw"), *X.GAME_KEY)
    rows = checkpointed(train.select(*X.MODEL_FEATURES, F.col(X.LABEL).cast("double").alias("label"), F.lit(0).alias("part"),
                                     F.unhex(F.sha2(key, 256)).alias("draws")))
    weights = np.zeros((len(models), len(X.MODEL_FEATURES) + 1))
    if rows.select("label").distinct().count() == 2:
        weights = linear.fit(rows, X.MODEL_FEATURES, "logistic_regression", models)
    return O.Upsets(mean, scale, weights)


def _brackets(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.bracket_rows(read_table(spark, base_dir, "start_slots"), live_entrants(spark, base_dir))


def best_bracket(spark: SparkSession, base_dir: str) -> DataFrame:
    """Picks for every live bracket that can be expected to hold the most
    right ones, with the chance of each pick."""
    return O.best_brackets(_brackets(spark, base_dir), upset_models(spark, base_dir, [linear.Model(1.0)]))


def bracket_simulation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wins per team and round when every live bracket is played out 100
    times, each time by a model fitted on its own random half of the games."""
    models = [linear.Model(1.0, draw=run) for run in range(RUNS)]
    return O.simulated(_brackets(spark, base_dir), upset_models(spark, base_dir, models))
