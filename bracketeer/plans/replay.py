"""Forecasts of past brackets, each by a model that saw no game of its season:
how well forecasts hold, and what they say from any round on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketeer.operators import features as X
from bracketeer.operators import games as G
from bracketeer.operators import linear
from bracketeer.operators import matchups as M
from bracketeer.operators import replay as R
from bracketeer.plans.features import relative_games
from bracketeer.plans.labelled import LABELLED_INPUTS
from bracketeer.session import checkpointed, table_path
from bracketeer.sources.store import input_fingerprint, materialize_if_absent
from bracketeer.sources.tables import aliases, read_table

#: Round numbers that bring the model's features to similar size. They are
#: fixed, so that nothing of a season enters the model that forecasts it.
UNITS = dict(zip(X.MODEL_FEATURES, (4.0, 4.0, 0.2, 10.0, 5.0, 10.0)))
STRENGTH = 1.0


def season_models(games: DataFrame, seasons: list[int]) -> dict[int, list[float]]:
    """For each season, the weights of a logistic regression of upsets on the
    games of all others. All are fitted in the same passes."""
    rows = X.complete_rows(games).select(
        *((F.col(f) / unit).alias(f) for f, unit in UNITS.items()), F.col(X.LABEL).cast("double").alias("label"), F.col("season").alias("part"))
    found = linear.fit(checkpointed(rows), X.MODEL_FEATURES, "logistic_regression", [linear.Model(STRENGTH, s) for s in seasons])
    return {s: [*(w[:-1] / list(UNITS.values())).tolist(), float(w[-1])] for s, w in zip(seasons, found)}


def stored_season_models(spark: SparkSession, base_dir: str) -> dict[int, list[float]]:
    """``season_models`` of all seasons with tournament games, stored."""
    def build() -> DataFrame:
        seasons = [r["season"] for r in read_table(spark, base_dir, "tourney_games").select("season").distinct().orderBy("season").collect()]
        return spark.createDataFrame(list(season_models(relative_games(spark, base_dir), seasons).items()), "season int, weights array<double>")

    fp = input_fingerprint(spark, [table_path(base_dir, t) for t in LABELLED_INPUTS])
    return {r["season"]: list(r["weights"]) for r in materialize_if_absent(spark, "season_models", fp, build).collect()}


def _games(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.with_winner(G.historic_games(read_table(spark, base_dir, "tourney_games")))


def _brackets(spark: SparkSession, base_dir: str) -> DataFrame:
    figures = M.entrant_figures(read_table(spark, base_dir, "team_season_lines"), aliases(spark, base_dir))
    return R.brackets(_games(spark, base_dir), figures.withColumn("pts_diff", F.col("pts_pg") - F.col("opp_pg")))


def bracket_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Right winners per past bracket and round, forecast from its start games
    by always picking favourites and by the model of its season."""
    found = R.forecasts(_brackets(spark, base_dir), 1, stored_season_models(spark, base_dir))
    return R.hits(found, _games(spark, base_dir))


def bracket_from_round(spark: SparkSession, base_dir: str) -> DataFrame:
    """Past brackets forecast from the real games of each later round on."""
    rows, models = checkpointed(_brackets(spark, base_dir)), stored_season_models(spark, base_dir)
    found = None
    for start in range(2, R.FINAL_ROUND + 1):
        more = R.forecasts(rows, start, models).where("method = 'model'")
        found = more if found is None else found.union(more)
    return found.select("page_id", "start_round", "round", "game", "season", "seed_a", "team_a", "seed_b", "team_b", "winner")
