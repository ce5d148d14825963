"""The complete feature set: every season figure of both sides of a game, for
training, test and live start games alike.

What is learned from historic games is a small state: which figures are
dropped, and the mean and deviation of each feature over training games. It is
stored, and live games are prepared from the stored state alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bracketeer.operators import features as X
from bracketeer.operators import matchups as M
from bracketeer.operators.standings import ALL_FIGURES, all_figures
from bracketeer.plans.labelled import stored_labelled_games
from bracketeer.session import table_path
from bracketeer.sources.store import input_fingerprint, materialize_if_absent
from bracketeer.sources.tables import LIVE_SEASON, aliases, read_table

INPUTS = ["team_season_lines", "team_season_adv", "poll_rows", "coach_lines", "name_aliases", "tourney_games"]
#: Figures whose gaps are filled: by the season's mean, and by the mean of all.
BY_SEASON, OVERALL = ["tov_pg", "tov_pct"], ["pf_pg"]
FEATURES = ["seed_f", "seed_u", *(f"{x}_rel" for x in ALL_FIGURES)]
SIDES = [f"{x}_{side}" for x in ALL_FIGURES for side in "fu"]
#: Features summed up in one aggregation. Spark compiles those of up to 100
#: fields only; a mean and a deviation take five.
AT_ONCE = 17


def entrants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every figure of every entrant, stored."""
    tables = (read_table(spark, base_dir, t) for t in INPUTS[:4])
    fp = input_fingerprint(spark, [table_path(base_dir, t) for t in INPUTS[:5]])
    return materialize_if_absent(spark, "entrant_figures", fp, lambda: all_figures(*tables, aliases(spark, base_dir)))


def historic_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled games whose two teams have figures on all pages."""
    games = stored_labelled_games(spark, base_dir).select("division_id", "game_ord", "season", "underdog_upset",
                                                          "seed_f", "team_f", "seed_u", "team_u")
    figures = entrants(spark, base_dir)
    for side in "fu":
        games = M.attach_side(games, figures, side, ALL_FIGURES, "inner")
    return X.with_side(games)


def live_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start games of live brackets with two known teams, numbered in the
    order of rounds and slots, and oriented."""
    order = Window.partitionBy("bracket_id").orderBy("round", "slot")
    slots = read_table(spark, base_dir, "start_slots").withColumn("game_ord", F.row_number().over(order) - 1)
    games = slots.select(F.col("bracket_id").alias("division_id"), "game_ord", F.col("seed").alias("seed_a"), F.col("team").alias("team_a"),
                         "seed_b", "team_b")
    figures = entrants(spark, base_dir).where(F.col("season") == LIVE_SEASON)
    for side in "ab":
        games = M.attach_side(games, figures, side, ALL_FIGURES, "inner")
    return M.orient(games, ALL_FIGURES, has_scores=False).select(
        "*", F.lit("live").alias("side"), F.lit(None).cast("int").alias("underdog_upset"))


def filled(games: DataFrame) -> DataFrame:
    """Historic games with gaps in turnovers and fouls filled by means of
    their role, to one decimal."""
    season, every = ([f"{x}_{side}" for x in names for side in "fu"] for names in (BY_SEASON, OVERALL))
    return X.apply_imputer(games, X.fit_imputer(games, season, every), season + every)


def relative(games: DataFrame) -> DataFrame:
    """Underdog's figure minus the favourite's; seeds as numbers."""
    return games.select("division_id", "game_ord", "side", "underdog_upset", *(F.col(c).cast("double").alias(c) for c in ("seed_f", "seed_u")),
                        *((F.col(f"{x}_u") - F.col(f"{x}_f")).cast("double").alias(f"{x}_rel") for x in ALL_FIGURES))


def fit(historic: DataFrame) -> DataFrame:
    """The state learned from historic games, one row per feature: whether it
    is dropped, as its figure is missing in any game and has no filling, and
    its mean and scale over training games."""
    spark = historic.sparkSession
    kept = [x for x in ALL_FIGURES if x not in BY_SEASON + OVERALL]
    gaps = historic.agg(*(F.coalesce(F.max(X.any_null([f"{x}_f", f"{x}_u"]).cast("int")), F.lit(0)).alias(x) for x in kept)).first()
    train, found = relative(filled(historic)).where("side = 'train'"), {}
    for i in range(0, len(FEATURES), AT_ONCE):
        found |= X.fit_standardizer(train, FEATURES[i:i + AT_ONCE])
    rows = [(f, bool(gaps[f[:-4]]) if f[:-4] in kept else False, found[f][0], float(found[f][2])) for f in FEATURES]
    return spark.createDataFrame(rows, "feature string, dropped boolean, mean double, scale double")


def prepared(games: DataFrame, state: DataFrame) -> DataFrame:
    """Relative features of games, standardised by a fitted state; dropped
    ones are null. The state has one row per feature."""
    known = {r["feature"]: r for r in state.collect()}

    def column(f: str):
        r = known[f]
        if r["dropped"] or r["mean"] is None:
            return F.lit(None).cast("double").alias(f)
        return ((F.col(f) - r["mean"]) / r["scale"]).alias(f)

    return relative(games).select("division_id", "game_ord", "side", "underdog_upset", *map(column, FEATURES))


def full_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """All features of training, test and live games. The fitted state is
    stored with the list of dropped figures, and both kinds of game read it."""
    fp = input_fingerprint(spark, [table_path(base_dir, t) for t in INPUTS])
    # Columns of many equal figures: a table takes far less space than a checkpoint.
    historic = materialize_if_absent(spark, "full_feature_games", fp, lambda: historic_games(spark, base_dir))
    state = materialize_if_absent(spark, "full_feature_state", fp, lambda: fit(historic))
    return prepared(filled(historic), state).union(prepared(live_games(spark, base_dir), state))
