"""k-nearest-neighbour votes, AUC, threshold sweep and classification
report checked against brute-force versions written with NumPy on small
rows built here (with ties and a constant column)."""

from __future__ import annotations

import numpy as np
import pandas as pd

from bracketeer.operators import models as ML

FEATS = ["x1", "x2", "x3"]


def _points(seed: int, n: int) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    df = pd.DataFrame({"division_id": np.arange(n) // 10, "game_ord": np.arange(n) % 10})
    df["x1"] = rng.normal(size=n).round(2)
    df["x2"] = rng.normal(size=n).round(1)   # many ties in distance
    df["x3"] = 0.5                           # constant feature
    df["underdog_upset"] = rng.integers(0, 2, size=n)
    return df


def test_knn_votes_match_brute_force(spark):
    ref = _points(1, 120)
    qry = _points(2, 30).drop(columns="underdog_upset")
    got = ML.knn_votes(spark.createDataFrame(qry), spark.createDataFrame(ref), max_k=25, features=FEATS,
                       key=["division_id", "game_ord"]).toPandas()
    assert len(got) == 30 * 25
    rx = ref[FEATS].to_numpy()
    rkey = list(zip(ref.division_id, ref.game_ord))
    for _, q in qry.iterrows():
        d2 = ((rx - q[FEATS].to_numpy(dtype=float)) ** 2).sum(axis=1)
        # Ties in distance are broken by the key of the labelled row.
        order = sorted(range(len(ref)), key=lambda i: (d2[i], rkey[i]))
        ones = np.cumsum(ref.underdog_upset.to_numpy()[order][:25])
        want = (ones * 2 > np.arange(1, 26)).astype(int)
        mine = got[(got.division_id == q.division_id) & (got.game_ord == q.game_ord)].sort_values("k")
        assert mine.k.tolist() == list(range(1, 26))
        assert mine.pred.tolist() == want.tolist()


def _auc_brute(y, s):
    pos = [a for a, t in zip(s, y) if t == 1]
    neg = [a for a, t in zip(s, y) if t == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_by_group_with_ties(spark):
    rng = np.random.default_rng(3)
    df = pd.DataFrame({"g": rng.integers(0, 3, 200), "score": rng.integers(0, 5, 200) / 4.0,
                       "label": rng.integers(0, 2, 200)})
    got = {r.g: r.auc for r in ML.auc_by_group(spark.createDataFrame(df), ["g"]).collect()}
    for g, part in df.groupby("g"):
        assert abs(got[g] - _auc_brute(part.label.tolist(), part.score.tolist())) < 1e-12


def test_fold_metrics_send_scores_packed(spark):
    """Many different scores meet in few rows; rows without a score or a
    prediction count as games only."""
    rng = np.random.default_rng(5)
    df = pd.DataFrame({"candidate": rng.integers(0, 2, 20_000), "fold": rng.integers(0, 2, 20_000), "score": rng.normal(0, 0.5, 20_000),
                       "label": rng.integers(0, 2, 20_000).astype(float)})
    df["prediction"] = (df.score > 0).astype(float)
    lacking = spark.createDataFrame([(0, 0, None, 1.0, None), (7, 0, None, 1.0, None)], "candidate long, fold long, score double, label double, prediction double")
    found = ML.fold_metrics(spark.createDataFrame(df).union(lacking))
    got = {(r.candidate, r.fold): r for r in found.collect()}
    assert tuple(got.pop((7, 0)))[2:] == (1, None, None) and len(got) == 4
    for key, part in df.groupby(["candidate", "fold"]):
        assert got[key].games == len(part) + (key == (0, 0))
        assert abs(got[key].accuracy - (part.label == part.prediction).mean()) < 1e-12
        ranks = part.score.rank()
        ones = part.label == 1
        want = (ranks[ones].sum() - ones.sum() * (ones.sum() + 1) / 2) / (ones.sum() * (~ones).sum())
        assert abs(got[key].auc - want) < 1e-12
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInPandas" in plan and plan.count("LogicalRDD") + plan.count("LocalRelation") <= 2  # each input is read once


def test_threshold_sweep_keeps_last_of_equal_pairs(spark):
    rng = np.random.default_rng(4)
    df = pd.DataFrame({"score": rng.random(300).round(2), "label": rng.integers(0, 2, 300).astype(float)})
    ths = [i / 10 for i in range(1, 10)] + [0.95, 0.99]
    got = ML.threshold_sweep(spark.createDataFrame(df), ths).toPandas()
    rows = []
    for t in ths:
        p = (df.score > t).astype(int)
        y = df.label.astype(int)
        tpr = ((p == 1) & (y == 1)).sum() / (y == 1).sum()
        tnr = ((p == 0) & (y == 0)).sum() / (y == 0).sum()
        rows.append((t, round((p == y).mean(), 3), round((tpr + tnr) / 2, 3), round(p.mean(), 3)))
    want = pd.DataFrame(rows, columns=["threshold", "accuracy", "auc", "upset_share"])
    want = want.drop_duplicates(subset=["accuracy", "auc"], keep="last").reset_index(drop=True)
    assert got.threshold.tolist() == want.threshold.tolist()
    assert np.allclose(got[["accuracy", "auc", "upset_share"]], want[["accuracy", "auc", "upset_share"]], atol=1e-3)


def test_classification_report(spark):
    y = [0, 0, 0, 1, 1, 1, 1, 0, 1, 0]
    p = [0, 1, 0, 1, 0, 1, 1, 0, 1, 1]
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(y, p)], "label double, prediction double")
    got = {r["class"]: r for r in ML.classification_report(df).collect()}
    # class 1: tp 4, predicted 6, support 5
    assert got["1"].precision == round(4 / 6, 3) and got["1"].recall == 0.8 and got["1"].support == 5
    assert got["0"].precision == 0.75 and got["0"].recall == 0.6
    assert got["accuracy"].f1 == 0.7 and got["accuracy"].support == 10
    f0, f1 = 2 * 0.75 * 0.6 / 1.35, 2 * (4 / 6) * 0.8 / (4 / 6 + 0.8)
    assert got["macro avg"].f1 == round((f0 + f1) / 2, 3)
    assert got["weighted avg"].recall == 0.7


def test_forest_candidates_are_distinct_and_fixed():
    a, b = ML.forest_candidates(), ML.forest_candidates()
    assert a == b and len(a) == 100
    assert len({tuple(sorted(c.items())) for c in a}) == 100
