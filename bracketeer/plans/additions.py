"""Would more figures make the upset model better? Conference record and
position in the ratings, judged by cross-validation with and without them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketeer.functions.numbers import text_number
from bracketeer.operators import bayes, linear
from bracketeer.operators import features as X
from bracketeer.operators import models as ML
from bracketeer.operators import standings as S
from bracketeer.plans.modeling import training_frame
from bracketeer.session import checkpointed
from bracketeer.sources.tables import aliases, read_table

ADDED = {"none": [], "conf_pct": ["conf_pct"], "poll_rank": ["poll_rank"], "both": ["conf_pct", "poll_rank"]}


def added_figures(lines: DataFrame, polls: DataFrame, alias_rows: DataFrame) -> DataFrame:
    """Per division and entrant (in game-page spelling): share of conference
    games won, and position in the ratings. Of several standings lines with
    one name the least figures count."""
    ent = S.to_game_names(S.entrants(S.standings_lines(lines)), alias_rows)
    won, lost = text_number("w_conf"), text_number("l_conf")
    ranks = S.poll_flags(polls).groupBy("division_id", F.col("school").alias("entity")).agg(F.min("position").alias("poll_rank"))
    return (ent.withColumn("conf_pct", won / F.nullif(won + lost, F.lit(0.0))).join(ranks, ["division_id", "entity"], "left")
            .groupBy("division_id", F.col("name_out").alias("name")).agg(F.min("conf_pct").alias("conf_pct"), F.min("poll_rank").alias("poll_rank")))


def with_added(games: DataFrame, figures: DataFrame) -> DataFrame:
    """Games with both figures as underdog minus favourite; games that lack
    one are left out."""
    for side in "fu":
        own = figures.select("division_id", F.col("name").alias(f"team_{side}"), *(F.col(c).alias(f"{c}_{side}") for c in ADDED["both"]))
        games = games.join(own, ["division_id", f"team_{side}"])
    added = {c: (F.col(f"{c}_u") - F.col(f"{c}_f")).cast("double") for c in ADDED["both"]}
    return games.withColumns(added).dropna(subset=list(added))


def compared(rows: DataFrame) -> DataFrame:
    """One row per set of added features: games, and means over folds of
    accuracy and AUC. ``rows`` hold all features, ``label`` and ``part``, and
    are stored. Folds that lack a class, or whose models would, are skipped."""
    features = [*X.MODEL_FEATURES, *ADDED["both"]]
    found, scales, folds = bayes.moments(rows, features), np.ones((X.FOLDS, len(features))), []
    for fold in range(X.FOLDS):
        if all((fold, c) in found and any((p, c) in found for p in range(X.FOLDS) if p != fold) for c in (0, 1)):
            folds.append(fold)
            spread = np.sqrt(bayes.merged(m for (part, _), m in found.items() if part != fold).variance)
            scales[fold] = np.where(spread > 0, spread, 1)
    games = sum(m.n for m in found.values())
    sets = rows.sparkSession.createDataFrame([(i, name, games) for i, name in enumerate(ADDED)], "candidate int, added string, games long")
    if not folds:
        return sets.select("added", "games", *(F.lit(None).cast("double").alias(c) for c in ("mean_accuracy", "mean_auc")))
    scored = None
    for i, more in enumerate(ADDED.values()):
        used = [*X.MODEL_FEATURES, *more]
        one = linear.cross_validated(rows, used, "logistic_regression", [1.0], X.FOLDS, scales[:, [features.index(f) for f in used]])
        one = one.where(F.col("fold").isin(folds)).withColumn("candidate", F.lit(i))
        scored = one if scored is None else scored.union(one)
    means = ML.fold_metrics(scored).groupBy("candidate").agg(F.avg("accuracy").alias("mean_accuracy"), F.avg("auc").alias("mean_auc"))
    return sets.join(means, "candidate").select("added", "games", "mean_accuracy", "mean_auc")


def feature_additions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and AUC of the upset model on the same training games without
    and with conference record and ratings position."""
    figures = added_figures(read_table(spark, base_dir, "team_season_lines"), read_table(spark, base_dir, "poll_rows"), aliases(spark, base_dir))
    rows = with_added(training_frame(spark, base_dir), figures)
    return compared(checkpointed(rows.select(*X.MODEL_FEATURES, *ADDED["both"], F.col(X.LABEL).cast("double").alias("label"), F.col("fold").alias("part"))))
