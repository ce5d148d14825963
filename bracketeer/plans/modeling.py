"""Queries that train and evaluate "does the underdog win" classifiers on
the standardised labelled games: cross-validated searches per model
family, k-nearest-neighbour votes, feature importances, threshold sweeps,
classification reports and test-set profiles.

Search results are stored (keyed by the input fingerprint) so the summary
queries reuse the fits instead of repeating them.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import NamedTuple
from uuid import uuid4

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from bracketeer.functions.numbers import round_half_even
from bracketeer.operators import features as X
from bracketeer.operators import bayes, forests, linear, newer
from bracketeer.operators import models as ML
from bracketeer.plans.features import FEATURES_SQL_CTE, relative_games, standardized_games
from bracketeer.plans.labelled import LABELLED_INPUTS
from bracketeer.session import checkpointed, shared_dir, table_path
from bracketeer.sources.store import input_fingerprint, materialize_if_absent

FAMILIES = ["knn", "naive_bayes", "logistic_regression", "linear_svm", "random_forest"]
# Probability thresholds of the sweep.
THRESHOLDS = [i / 20 for i in range(1, 20)]
# Family of the model that reports and forecasts use.
CHOSEN_FAMILY = "logistic_regression"
# Training rows that one task of a fit reads at least: optimiser steps are
# short jobs, and more tasks than needed would only add to their start-up.
ROWS_PER_TASK = 20_000
FITTED_COLUMNS = [*X.GAME_KEY, *X.MODEL_FEATURES, X.LABEL, "fold", "features", "label"]


def _complete(spark: SparkSession, base_dir: str, side: str) -> DataFrame:
    return X.complete_rows(standardized_games(spark, base_dir).filter(F.col("side") == side))


def training_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete, standardised training games with folds, label and vector.
    Folds are dealt before incomplete games are left out."""
    return ML.assemble(X.complete_rows(X.assign_folds(standardized_games(spark, base_dir).filter(F.col("side") == "train"))))


def _fitting_rows(rows: DataFrame) -> DataFrame:
    """What fits read of the rows, stored for repeated fits in partitions of
    a useful size."""
    stored = checkpointed(rows.select(*(c for c in FITTED_COLUMNS if c in rows.columns)))
    return checkpointed(stored.coalesce(stored.count() // ROWS_PER_TASK + 1))


def class_priors(spark: SparkSession, base_dir: str) -> dict[float, float]:
    """Share of each label over all labelled games."""
    counts = relative_games(spark, base_dir).where(F.col(X.LABEL).isNotNull()).groupBy(X.LABEL).count().collect()
    return {float(r[X.LABEL]): r["count"] / sum(c["count"] for c in counts) for r in counts}


def _fingerprint(spark: SparkSession, base_dir: str, salt: str) -> str:
    return input_fingerprint(spark, [table_path(base_dir, t) for t in LABELLED_INPUTS], salt=salt)


def _knn_metrics(spark: SparkSession, data: DataFrame) -> DataFrame:
    """Fold metrics of k = 1..100 from one neighbour search per fold."""
    data = checkpointed(data.select(*X.GAME_KEY, *X.MODEL_FEATURES, X.LABEL, "fold"))
    scored = None
    for f in range(X.FOLDS):
        votes = ML.knn_votes(data.filter(F.col("fold") == f), data.filter(F.col("fold") != f), cut=checkpointed)
        scored = votes if scored is None else scored.union(votes)
    labels = data.select(*X.GAME_KEY, F.col(X.LABEL).alias("label"), "fold")
    scored = scored.join(labels, X.GAME_KEY).select((F.col("k") - 1).alias("candidate"), "fold", "label",
                                                    F.col("pred").alias("prediction"), F.col("share").alias("score"))
    return ML.fold_metrics(scored).select(
        F.lit("knn").alias("family"), "candidate", F.format_string("{'k': %d}", F.col("candidate") + 1).alias("params"),
        "fold", "games", "accuracy", "auc")


def family_metrics(spark: SparkSession, base_dir: str, family: str) -> DataFrame:
    """Per candidate and fold: accuracy and AUC of one model family
    (stored; rebuilt only when the inputs change)."""
    def build() -> DataFrame:
        # Materialised once: every optimiser step of every fit is a Spark
        # job, and a short lineage keeps each of its tasks small.
        data = _fitting_rows(training_frame(spark, base_dir))
        if family == "knn":
            return _knn_metrics(spark, data)
        return ML.cross_validate(spark, data, family, class_priors(spark, base_dir))
    return materialize_if_absent(spark, f"cv_{family}", _fingerprint(spark, base_dir, family), build)


def _search(spark: SparkSession, base_dir: str, families: list[str]) -> DataFrame:
    per = None
    for fam in families:
        m = ML.summarize_candidates(family_metrics(spark, base_dir, fam))
        per = m if per is None else per.unionByName(m)
    best = ML.best_candidates(per).select("family", "candidate", F.lit(True).alias("best"))
    return (per.join(best, ["family", "candidate"], "left")
            .withColumn("best", F.coalesce(F.col("best"), F.lit(False))))


def classifier_search_cv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated search over all five families (k-NN, naive Bayes,
    logistic regression, linear SVM, random forest): per candidate the fold
    mean and std of accuracy and AUC, and the best candidate per family by
    AUC."""
    return _search(spark, base_dir, FAMILIES)


def logistic_regression_cv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic regression over C = 1e-5 .. 1e5, four folds."""
    return _search(spark, base_dir, ["logistic_regression"])


def linear_svm_cv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linear support vector classifier over eleven C values, four folds."""
    return _search(spark, base_dir, ["linear_svm"])


def random_forest_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random search of 100 forest settings, four folds, best by AUC."""
    return _search(spark, base_dir, ["random_forest"])


def cv_summary_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per family: mean over candidates of fold-mean and fold-std accuracy
    and AUC, three decimals."""
    per = None
    for fam in FAMILIES:
        m = ML.summarize_candidates(family_metrics(spark, base_dir, fam))
        per = m if per is None else per.unionByName(m)
    return ML.summary_table(per)


def knn_votes(spark: SparkSession, base_dir: str) -> DataFrame:
    """k-NN upset prediction of every complete test game for k = 1..100,
    with the complete training games as neighbours."""
    test = _complete(spark, base_dir, "test")
    train = _complete(spark, base_dir, "train")
    return ML.knn_votes(test, train, cut=checkpointed).select(*X.GAME_KEY, "k", "pred")


class Refitted(NamedTuple):
    """A family's best candidate, fitted on all complete training games: its
    stored settings, and a function that adds ``score`` and ``prediction`` to
    games with the named features (standardised)."""

    settings: Row
    predict: Callable[[DataFrame, list[str]], DataFrame]


def _fitted_parameters(spark: SparkSession, train: DataFrame, family: str, candidate: int, priors: dict[float, float]) -> object:
    """What a refitted model needs to predict: numbers, or the folder of what
    grows with the games (trees, neighbours)."""
    settings = ML.family_settings(family)[candidate]
    if family in ("logistic_regression", "linear_svm"):
        return linear.fit(train, X.MODEL_FEATURES, family, [linear.Model(settings["C"])])[0].tolist()
    if family == "naive_bayes":
        model = bayes.fit(bayes.moments(train, X.MODEL_FEATURES))
        prior = model.prior() if settings["priors"] == "fitted" else bayes.given_prior(priors)
        return [prior, [[c.n, c.mean.tolist(), c.variance.tolist()] for c in model.classes]]
    folder = f"{shared_dir(spark)}/models/{family}-{uuid4().hex}"
    if family == "random_forest":
        forests.fit_and_save(train, [settings], folder, ML.SEED)
    else:
        train.select(*X.GAME_KEY, *X.MODEL_FEATURES, X.LABEL).write.parquet(folder)
    return folder


def _predictor(spark: SparkSession, family: str, candidate: int, parameters: object) -> Callable[[DataFrame, list[str]], DataFrame]:
    settings = ML.family_settings(family)[candidate]

    def by_formula(games: DataFrame, features: list[str]) -> DataFrame:
        if family == "naive_bayes":
            model = bayes.Bayes(tuple(bayes.Moments(n, *map(np.array, more)) for n, *more in parameters[1]))
            score = model.evidence(features) + parameters[0]
        else:
            score = linear.score(parameters, features)
        out = games.withColumn("score", score).withColumn("prediction", (F.col("score") > 0).cast("double"))
        return out if family == "linear_svm" else out.withColumn("score", 1 / (1 + F.exp(-F.col("score"))))

    def by_neighbours(games: DataFrame, features: list[str]) -> DataFrame:
        named = games.select(*X.GAME_KEY, *(F.col(f).alias(m) for f, m in zip(features, X.MODEL_FEATURES)))
        votes = ML.knn_votes(named, spark.read.parquet(parameters), settings["k"], cut=checkpointed).where(F.col("k") == settings["k"])
        return games.join(votes.select(*X.GAME_KEY, F.col("share").alias("score"), F.col("pred").cast("double").alias("prediction")), X.GAME_KEY)

    def by_trees(games: DataFrame, features: list[str]) -> DataFrame:
        return forests.scored_candidates(spark, ML.assemble(games, features), parameters, [(candidate, settings)], 0)

    return {"knn": by_neighbours, "random_forest": by_trees}.get(family, by_formula)


def refitted(spark: SparkSession, base_dir: str, family: str) -> Refitted:
    """The best candidate of a family by AUC, fitted again on all complete
    training games. It is stored with its settings, so reports and forecasts
    load what the first of them has built."""
    def build() -> DataFrame:
        per = ML.summarize_candidates(family_metrics(spark, base_dir, family))
        best = ML.best_candidates(per).first()
        train = _fitting_rows(ML.assemble(_complete(spark, base_dir, "train"))).withColumn("part", F.lit(0))
        found = _fitted_parameters(spark, train, family, best["candidate"], class_priors(spark, base_dir))
        row = (family, per.count(), best["candidate"], best["params"], best["mean_auc"], train.count(), json.dumps(found))
        return spark.createDataFrame([row], "family string, candidates int, candidate int, best_settings string, cv_auc double, "
                                            "train_games long, parameters string")

    row = materialize_if_absent(spark, f"refitted_{family}", _fingerprint(spark, base_dir, f"refit {family}"), build).first()
    return Refitted(row, _predictor(spark, family, row["candidate"], json.loads(row["parameters"])))


def refitted_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best candidate of every family, refitted on all training games and
    stored, with its accuracy and AUC on the test games."""
    test = checkpointed(_labelled_test(spark, base_dir))
    out = None
    for family in FAMILIES:
        model = refitted(spark, base_dir, family)
        scored = model.predict(test, X.MODEL_FEATURES).select(F.lit(0).alias("candidate"), F.lit(0).alias("fold"), "label", "prediction", "score")
        total = scored.agg(F.count("*").alias("test_games"))  # a row without test games, too
        row = total.join(ML.fold_metrics(scored), F.lit(True), "left").select(
            *(F.lit(model.settings[c]).alias(c) for c in ("family", "candidates", "best_settings", "cv_auc", "train_games")),
            "test_games", F.col("accuracy").alias("test_accuracy"), F.col("auc").alias("test_auc"))
        out = row if out is None else out.union(row)
    return out


def naive_bayes_cv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and AUC of Gaussian naive Bayes on every fold, with the class
    shares of the fitted games and with those of all labelled games."""
    kinds = F.array(*(F.lit(s["priors"]) for s in ML.family_settings("naive_bayes")))
    return family_metrics(spark, base_dir, "naive_bayes").select(F.get(kinds, F.col("candidate")).alias("priors"), "fold", "games", "accuracy", "auc")


def newer_families_cv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and AUC of boosted trees and a neural network on every fold,
    to compare with the families in use (stored)."""
    families = newer.estimators(len(X.MODEL_FEATURES), ML.SEED)

    def build() -> DataFrame:
        rows = _fitting_rows(training_frame(spark, base_dir).select("features", F.col(X.LABEL).cast("double").alias("label"), "fold"))
        return ML.fold_metrics(newer.cross_validated(rows, families, X.FOLDS))

    names = F.array(*map(F.lit, families))
    return materialize_if_absent(spark, "cv_newer", _fingerprint(spark, base_dir, "newer"), build).select(
        F.get(names, F.col("candidate")).alias("family"), "fold", "games", "accuracy", "auc")


def chosen_model(spark: SparkSession, base_dir: str) -> Callable[[DataFrame, list[str]], DataFrame]:
    """The model of test reports and live brackets: the best logistic
    regression of the search."""
    return refitted(spark, base_dir, CHOSEN_FAMILY).predict


def _labelled_test(spark: SparkSession, base_dir: str) -> DataFrame:
    return _complete(spark, base_dir, "test").withColumn("label", F.col(X.LABEL).cast("double"))


def _test_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return chosen_model(spark, base_dir)(_labelled_test(spark, base_dir), X.MODEL_FEATURES)


def test_set_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per complete test game: the chosen model's upset prediction and
    probability beside the game's round, teams, listed seeds and true label
    (the frame the test-set report and profile are cut from)."""
    preds = _test_predictions(spark, base_dir).select(
        *X.GAME_KEY, F.col("prediction").cast("int").alias("predicted_upset"), F.col("score").alias("upset_probability"))
    games = relative_games(spark, base_dir).select(*X.GAME_KEY, "season", "round", "seed_f", "team_f", "seed_u", "team_u",
                                                   "underdog_upset")
    return games.join(preds, X.GAME_KEY)


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Importance of each feature in a default forest (100 trees) fitted on
    the complete training games, least important first."""
    data = _fitting_rows(ML.assemble(_complete(spark, base_dir, "train")))
    found = forests.importances(forests.forest(data, 100, "gini", 1, ML.SEED), "gini", len(X.MODEL_FEATURES))
    rows = list(zip(X.MODEL_FEATURES, found))
    return spark.createDataFrame(rows, "feature string, importance double").orderBy("importance", "feature")


def threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy, AUC of binary predictions and upset share of the chosen
    model on test games for thresholds 0.05 .. 0.95."""
    return ML.threshold_sweep(_test_predictions(spark, base_dir), THRESHOLDS)


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support plus accuracy and the
    macro and weighted means of the chosen model on test games."""
    return ML.classification_report(_test_predictions(spark, base_dir))


def test_set_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Among test games the chosen model calls upsets: share by round and
    by sorted seed pair."""
    preds = _test_predictions(spark, base_dir).filter(F.col("prediction") == 1).select(*X.GAME_KEY)
    # Seeds as listed (the model saw them standardised).
    raw = relative_games(spark, base_dir).select(*X.GAME_KEY, "round", "seed_f", "seed_u")
    keyed = preds.join(raw, X.GAME_KEY).select("round", F.least("seed_f", "seed_u").alias("lo"),
                                               F.greatest("seed_f", "seed_u").alias("hi"))
    by_round = keyed.groupBy("round").count().select(F.lit("round").alias("kind"), "round",
                                                     F.lit(None).cast("int").alias("lo"), F.lit(None).cast("int").alias("hi"), "count")
    by_pair = keyed.groupBy("lo", "hi").count().select(F.lit("seed_pair").alias("kind"), F.lit(None).cast("int").alias("round"),
                                                       "lo", "hi", "count")
    both = by_round.unionByName(by_pair)
    # One row per round or seed pair: the windows run over a bounded frame.
    return both.withColumn("share", round_half_even(F.col("count") / F.sum("count").over(Window.partitionBy("kind")), 3))


# k-NN votes by brute force: every complete test game against every complete
# training game, ranked by squared distance, ties by the training key.
_D2 = " + ".join(f"(te.{f} - tr.{f}) * (te.{f} - tr.{f})" for f in X.MODEL_FEATURES)
KNN_VOTES_SQL = "WITH " + FEATURES_SQL_CTE + """,
cs AS (SELECT * FROM std WHERE underdog_upset IS NOT NULL AND """ + " AND ".join(
    f"{f} IS NOT NULL" for f in X.MODEL_FEATURES) + """),
te AS (SELECT * FROM cs WHERE side = 'test'),
tr AS (SELECT * FROM cs WHERE side = 'train'),
nb AS (SELECT te.division_id, te.game_ord, tr.underdog_upset AS lab,
              row_number() OVER (PARTITION BY te.division_id, te.game_ord
                                 ORDER BY """ + _D2 + """, tr.division_id, tr.game_ord) AS k
       FROM te, tr),
v AS (SELECT division_id, game_ord, k,
             sum(lab) OVER (PARTITION BY division_id, game_ord ORDER BY k ROWS UNBOUNDED PRECEDING) AS ones
      FROM nb WHERE k <= 100)
SELECT division_id, game_ord, CAST(k AS INTEGER) AS k, CAST(ones * 2 > k AS INTEGER) AS pred FROM v"""
