"""Classifiers for "does the underdog win": cross-validated searches,
k-nearest-neighbour votes, threshold sweeps and classification reports.

Training data are standardised, complete training games with a ``fold``
column. Every candidate is scored on each fold by a model of the others:
linear models are fitted together (see ``linear``), naive Bayes follows from
statistics per fold (``bayes``), and forests share trees (``forests``).
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bracketeer.functions.numbers import round_half_even
from bracketeer.operators import bayes, forests, linear, neighbours
from bracketeer.operators.features import FOLDS, GAME_KEY, LABEL, MODEL_FEATURES

# Candidate settings of the five model families.
KNN_KS = list(range(1, 101))
C_GRID = [10.0 ** i for i in range(-5, 6)]
FOREST_TREES = list(range(50, 250))
FOREST_IMPURITY = ["gini", "entropy"]
FOREST_SPLIT = [2 ** i for i in range(1, 10)]
FOREST_LEAF = [2 ** i for i in range(1, 10)]
FOREST_DRAWS = 100
SEED = 42

def assemble(df: DataFrame, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Feature vector and numeric label columns for ``pyspark.ml``."""
    out = VectorAssembler(inputCols=features, outputCol="features").transform(df)
    return out.withColumn("label", F.col(LABEL).cast("double"))


def forest_candidates(draws: int = FOREST_DRAWS, seed: int = SEED) -> list[dict]:
    """``draws`` distinct settings drawn at random (fixed seed) from the
    grid trees x impurity x min split x min leaf."""
    grid = list(itertools.product(FOREST_TREES, FOREST_IMPURITY, FOREST_SPLIT, FOREST_LEAF))
    picks = np.random.RandomState(seed).choice(len(grid), size=min(draws, len(grid)), replace=False)
    return [dict(zip(["trees", "impurity", "min_split", "min_leaf"], grid[i])) for i in picks]


def family_settings(family: str) -> list[dict]:
    """Settings of every candidate of a family, in order."""
    if family == "knn":
        return [{"k": k} for k in KNN_KS]
    if family == "naive_bayes":
        return [{"priors": "fitted"}, {"priors": "given"}]
    return forest_candidates() if family == "random_forest" else [{"C": c} for c in C_GRID]


def fold_metrics(scored: DataFrame) -> DataFrame:
    """Rows, accuracy and area under the ROC curve of each candidate on each
    fold; null where there are no scores, or the fold has one class."""
    return metrics_by_group(scored, ["candidate", "fold"], F.col("label") == F.col("prediction"))


def cross_validate(spark: SparkSession, data: DataFrame, family: str, priors: dict[float, float] | None = None,
                   folds: int = FOLDS) -> DataFrame:
    """Games, accuracy and AUC of every candidate of a family on every
    held-out fold. ``priors`` are the given class shares of naive Bayes."""
    settings = family_settings(family)
    rows = data.withColumn("part", F.col("fold"))
    if family == "random_forest":
        scored = forests.cross_validated(spark, data, settings, folds, SEED)
    elif family == "naive_bayes":
        scored = bayes.cross_validated(rows, MODEL_FEATURES, priors or {}, folds)
    else:
        scored = linear.cross_validated(rows, MODEL_FEATURES, family, C_GRID, folds)
    names = spark.createDataFrame([(i, repr(p)) for i, p in enumerate(settings)], "candidate int, params string")
    return (fold_metrics(scored).join(F.broadcast(names), "candidate")
            .select(F.lit(family).alias("family"), "candidate", "params", "fold", "games", "accuracy", "auc"))


def summarize_candidates(metrics: DataFrame) -> DataFrame:
    """Per candidate: fold mean and population std of accuracy and AUC."""
    return (metrics.groupBy("family", "candidate", "params")
            .agg(F.avg("accuracy").alias("mean_accuracy"), F.stddev_pop("accuracy").alias("std_accuracy"),
                 F.avg("auc").alias("mean_auc"), F.stddev_pop("auc").alias("std_auc")))


def best_candidates(per_candidate: DataFrame) -> DataFrame:
    """Best candidate of each family by mean AUC (ties: lower candidate)."""
    w = Window.partitionBy("family").orderBy(F.col("mean_auc").desc(), "candidate")
    return per_candidate.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") == 1).drop("rank")


def summary_table(per_candidate: DataFrame) -> DataFrame:
    """Per family: mean over candidates of the fold means and fold stds of
    accuracy and AUC, three decimals."""
    return (per_candidate.groupBy("family")
            .agg(*[round_half_even(F.avg(c), 3).alias(c) for c in ("mean_accuracy", "std_accuracy", "mean_auc", "std_auc")],
                 F.count(F.lit(1)).alias("candidates")))


def knn_votes(queries: DataFrame, labelled: DataFrame, max_k: int = 100, features: list[str] = MODEL_FEATURES,
              key: list[str] = GAME_KEY, cut=lambda df: df) -> DataFrame:
    """k-nearest-neighbour prediction of every query row for every k from 1
    to ``max_k``: pred = 1 when more than k/2 of the k nearest labelled
    rows are labelled 1 (a tie votes 0); ``share`` is that fraction, the
    score of the k-neighbour classifier. One running sum per query gives
    every k at once."""
    nb = neighbours.nearest(queries, labelled, max_k, features, key, LABEL, cut)
    qk = [f"q_{c}" for c in key]
    w = Window.partitionBy(*qk).orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    votes = nb.withColumn("ones", F.sum("r_label").over(w))
    return votes.select(*[F.col(f"q_{c}").alias(c) for c in key], F.col("k").cast("int").alias("k"),
                        (F.col("ones") * 2 > F.col("k")).cast("int").alias("pred"),
                        (F.col("ones") / F.col("k")).alias("share"))


#: Ranges of scores that are counted apart before their sums are added up,
#: and rows that a task packs together.
SCORE_RANGES, PACKED = 1024, 1_000_000


def wins(zeros: np.ndarray, ones: np.ndarray) -> float:
    """Pairs in which the score of class 1 is the higher one; ties are half."""
    zeros, ones = np.sort(zeros), np.sort(ones)
    return float(np.searchsorted(zeros, ones).sum() + np.searchsorted(zeros, ones, "right").sum()) / 2


def packed(frame: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    """A row for each combination of keys, with the scores of both classes."""
    number = frame.groupby(keys, sort=False, dropna=False).ngroup().to_numpy()
    order = np.argsort(number, kind="stable")
    starts = np.flatnonzero(np.diff(number[order], prepend=-1))
    score, label, right = (frame[c].to_numpy(float)[order] for c in ("score_", "label_", "right_"))
    parts = list(zip(np.split(score, starts[1:]), np.split(label, starts[1:])))
    return frame[keys].iloc[order[starts]].reset_index(drop=True).assign(
        games=np.diff(starts, append=len(order)), judged=np.add.reduceat((~np.isnan(right)).astype(int), starts),
        right=np.add.reduceat(np.nan_to_num(right), starts), neg=np.add.reduceat((label == 0).astype(int), starts),
        pos=np.add.reduceat((label == 1).astype(int), starts),
        zeros=[s[own == 0].tobytes() for s, own in parts], ones=[s[own == 1].tobytes() for s, own in parts])


def metrics_by_group(scored: DataFrame, group: list[str], right: Column, score: str = "score", label: str = "label") -> DataFrame:
    """Rows, share of those that are ``right`` and exact area under the ROC
    curve per group (ties count one half; null if a class is missing), from
    one pass. Scores travel packed, and are compared within ranges of scores;
    only the totals of the ranges meet for a whole group."""
    keys = [*group, "range_"]

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, rows = [], 0
        for frame in frames:
            waiting.append(frame)
            rows += len(frame)
            if rows >= PACKED:
                yield packed(pd.concat(waiting), keys)
                waiting, rows = [], 0
        if rows:
            yield packed(pd.concat(waiting), keys)

    @F.pandas_udf("double")
    def won(zeros: pd.Series, ones: pd.Series) -> pd.Series:
        return pd.Series([wins(*(np.frombuffer(b"".join(own)) for own in both)) for both in zip(zeros, ones)], dtype=float)

    has_score = F.col(score).isNotNull()
    rows = scored.select(*group, F.coalesce(F.floor(SCORE_RANGES / (1 + F.exp(-F.col(score)))), F.lit(-1)).cast("int").alias("range_"),
                         F.col(score).cast("double").alias("score_"), F.when(has_score, F.col(label)).cast("double").alias("label_"),
                         right.cast("double").alias("right_"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name in keys)
    counts = ["games", "judged", "right", "neg", "pos"]
    ranges = (rows.mapInPandas(pack, f"{kinds}, games long, judged long, right double, neg long, pos long, zeros binary, ones binary")
              .groupBy(*keys).agg(*(F.sum(c).alias(c) for c in counts), F.collect_list("zeros").alias("zeros"), F.collect_list("ones").alias("ones"))
              .select(*keys, *counts, won("zeros", "ones").alias("won")))
    lower = Window.partitionBy(*group).orderBy("range_").rowsBetween(Window.unboundedPreceding, -1)
    return (ranges.withColumn("below", F.coalesce(F.sum("neg").over(lower), F.lit(0))).groupBy(*group)
            .agg(F.sum("games").alias("games"), F.try_divide(F.sum("right"), F.sum("judged")).alias("accuracy"),
                 F.try_divide(F.sum(F.col("won") + F.col("pos") * F.col("below")), F.sum("pos") * F.sum("neg")).alias("auc")))


def auc_by_group(scored: DataFrame, group: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """Exact area under the ROC curve per group (see ``metrics_by_group``)."""
    return metrics_by_group(scored, group, F.lit(None), score, label).select(*group, "auc")


def threshold_sweep(scored: DataFrame, thresholds: list[float]) -> DataFrame:
    """Accuracy, AUC of the binary predictions ((TPR + TNR) / 2) and share
    of predicted upsets per threshold (prediction = score > threshold),
    three decimals; of thresholds with equal (accuracy, AUC) the last is
    kept. One conditional aggregation computes every threshold."""
    aggs = []
    for i, t in enumerate(thresholds):
        p = (F.col("score") > F.lit(t))
        y = F.col("label") == 1
        aggs += [F.count_if(p & y).alias(f"tp{i}"), F.count_if(~p & ~y).alias(f"tn{i}"),
                 F.count_if(p).alias(f"pp{i}"), F.count_if(y).alias(f"pos{i}"), F.count(F.lit(1)).alias(f"n{i}")]
    row = scored.agg(*aggs)
    cells = []
    for i, t in enumerate(thresholds):
        tp, tn, pp, pos, n = (F.col(f"{x}{i}") for x in ("tp", "tn", "pp", "pos", "n"))
        neg = n - pos
        tpr = F.when(pos > 0, tp / pos).otherwise(F.lit(0.0))
        tnr = F.when(neg > 0, tn / neg).otherwise(F.lit(0.0))
        cells.append(F.struct(F.lit(float(t)).alias("threshold"),
                              round_half_even((tp + tn) / n, 3).alias("accuracy"),
                              round_half_even((tpr + tnr) / 2, 3).alias("auc"),
                              round_half_even(pp / n, 3).alias("upset_share"),
                              F.lit(i).alias("i")))
    long = row.select(F.explode(F.array(*cells)).alias("c")).select("c.*")
    last = Window.partitionBy("accuracy", "auc").orderBy(F.col("i").desc())
    return (long.withColumn("keep", F.row_number().over(last) == 1).filter("keep")
            .drop("keep").orderBy("i").drop("i"))


def classification_report(preds: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, then accuracy and the
    macro and weighted averages, from one confusion-table aggregation."""
    conf = preds.groupBy(F.col("label").cast("int").alias("y"), F.col("prediction").cast("int").alias("p")).count()
    by_class = conf.select(F.explode(F.array(
        F.struct(F.col("y").alias("c"), F.lit("support").alias("role"), F.col("count").alias("n")),
        F.struct(F.col("p").alias("c"), F.lit("pred_n").alias("role"), F.col("count").alias("n")),
        F.struct(F.col("y").alias("c"), F.lit("tp").alias("role"),
                 F.when(F.col("y") == F.col("p"), F.col("count")).otherwise(F.lit(0)).alias("n")))).alias("x")).select("x.*")
    per = (by_class.groupBy("c")
           .agg(*[F.sum(F.when(F.col("role") == r, F.col("n")).otherwise(0)).alias(r) for r in ("tp", "pred_n", "support")])
           .withColumn("total", F.sum("support").over(Window.partitionBy())))
    per = (per.withColumn("precision", F.when(F.col("pred_n") > 0, F.col("tp") / F.col("pred_n")).otherwise(0.0))
           .withColumn("recall", F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0))
           .withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                    2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
                       .otherwise(0.0)))
    rows = per.select(F.col("c").cast("string").alias("class"), "precision", "recall", "f1",
                      F.col("support").cast("bigint").alias("support"), F.col("tp"), F.col("total"))
    # The summary rows aggregate the per-class rows (one row per class).
    summary = rows.agg(
        (F.sum("tp") / F.first("total")).alias("acc"), F.avg("precision").alias("mp"), F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"), (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"), F.sum("support").alias("n"))
    extra = summary.select(F.explode(F.array(
        F.struct(F.lit("accuracy").alias("class"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), F.col("acc").alias("f1"), F.col("n").alias("support")),
        F.struct(F.lit("macro avg").alias("class"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1"), F.col("n").alias("support")),
        F.struct(F.lit("weighted avg").alias("class"), F.col("wp").alias("precision"), F.col("wr").alias("recall"),
                 F.col("wf").alias("f1"), F.col("n").alias("support")))).alias("r")).select("r.*")
    return rows.drop("tp", "total").unionByName(extra).select(
        "class", *[round_half_even(c, 3).alias(c) for c in ("precision", "recall", "f1")], "support")
