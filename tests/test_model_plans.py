"""Model queries on the smallest folder, checked by invariants: importances
add up to one, each threshold pair is kept once, report rows are complete,
shares add up to one, every forecast bracket has 67 games, and the search
tables hold one row per candidate."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from bracketeer.plans import live, modeling
from compare import data_root


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.001")


def test_feature_importance(spark, base):
    rows = modeling.feature_importance(spark, base).collect()
    assert len(rows) == 6
    assert abs(sum(r.importance for r in rows) - 1.0) < 1e-9
    assert [r.importance for r in rows] == sorted(r.importance for r in rows)


def test_threshold_sweep_and_report(spark, base):
    sweep = modeling.threshold_sweep(spark, base).toPandas()
    assert not sweep.duplicated(["accuracy", "auc"]).any()
    assert sweep.threshold.is_monotonic_increasing
    report = {r["class"]: r for r in modeling.classification_report(spark, base).collect()}
    assert {"accuracy", "macro avg", "weighted avg"} <= set(report)
    assert report["accuracy"].support == sum(r.support for c, r in report.items() if c in ("0", "1"))


def test_test_set_profile_shares(spark, base):
    prof = modeling.test_set_profile(spark, base).groupBy("kind").agg(F.sum("share").alias("s")).collect()
    for r in prof:
        assert abs(r.s - 1.0) < 0.01


def test_logistic_regression_search(spark, base):
    df = modeling.logistic_regression_cv(spark, base).toPandas()
    assert len(df) == 11 and df.best.sum() == 1
    assert df.mean_accuracy.between(0, 1).all() and df.mean_auc.between(0, 1).all()


def test_bracket_profile_counts(spark, base):
    prof = live.bracket_profile(spark, base)
    per = prof.groupBy("bracket_id", "kind").agg(F.sum("games").alias("g")).collect()
    assert per and all(r.g == live.GAMES_PER_BRACKET for r in per)
    games = prof.where("kind = 'game'").toPandas()
    assert not games.duplicated(["bracket_id", "round", "slot"]).any()
    assert ((games.winner == games.team_u) == (games.upsets == 1)).all()


def test_refitted_models(spark, base):
    """Every family's best candidate is refitted once, stored and scored."""
    search = {r.family: r for r in modeling.classifier_search_cv(spark, base).where("best").collect()}
    rows = {r.family: r for r in modeling.refitted_models(spark, base).collect()}
    assert {f: r.candidates for f, r in rows.items()} == {
        "knn": 100, "naive_bayes": 2, "logistic_regression": 11, "linear_svm": 11, "random_forest": 100}
    for family, r in rows.items():
        assert (r.best_settings, r.cv_auc) == (search[family].params, search[family].mean_auc)
        assert abs(r.test_accuracy * r.test_games - round(r.test_accuracy * r.test_games)) < 1e-9 and 0 <= r.test_auc <= 1
    again = modeling.refitted(spark, base, "naive_bayes").settings
    assert again == modeling.refitted(spark, base, "naive_bayes").settings


def test_naive_bayes_folds(spark, base):
    rows = modeling.naive_bayes_cv(spark, base).toPandas()
    assert len(rows) == 8 and (rows.groupby("fold").auc.nunique() == 1).all()
    assert rows.games.sum() == 2 * modeling.training_frame(spark, base).count()


def test_test_set_predictions(spark, base):
    from bracketeer.operators.features import MODEL_FEATURES
    from bracketeer.plans.features import standardized_features

    preds = modeling.test_set_predictions(spark, base).toPandas()
    std = standardized_features(spark, base).toPandas()
    complete = std[(std.side == "test")].dropna(subset=MODEL_FEATURES + ["underdog_upset"])
    assert len(preds) == len(complete)
    assert not preds.duplicated(["division_id", "game_ord"]).any()
    assert preds.predicted_upset.isin([0, 1]).all()
    assert preds.upset_probability.between(0, 1).all()
    assert ((preds.upset_probability > 0.5).astype(int) == preds.predicted_upset).all()


def test_live_round_features_follow_the_forecast(spark, base):
    from bracketeer.operators.features import MODEL_FEATURES

    feats = live.live_round_features(spark, base).toPandas()
    fc = live.bracket_forecast(spark, base).toPandas()
    assert (feats.groupby("bracket_id").size() == live.GAMES_PER_BRACKET).all()
    m = feats.merge(fc, on=["bracket_id", "round", "slot"], suffixes=("", "_fc"))
    assert len(m) == len(fc)
    assert (m.team_f == m.team_f_fc).all() and (m.team_u.fillna("") == m.team_u_fc.fillna("")).all()
    assert feats[MODEL_FEATURES].notna().all().all()
