"""Boosted trees and a small neural network as upset models, scored on folds
that their fits have not seen."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier, MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fits that run side by side: each is a row of short jobs.
AT_ONCE = 4


def estimators(features: int, seed: int) -> dict[str, Estimator]:
    """Shallow trees with small steps, and one hidden layer: upsets are rare
    and follow few figures, so larger models would learn chance."""
    return {"boosted_trees": GBTClassifier(labelCol="label", maxIter=30, maxDepth=3, stepSize=0.1, seed=seed),
            "neural_network": MultilayerPerceptronClassifier(labelCol="label", layers=[features, 8, 2], maxIter=60, seed=seed)}


def cross_validated(rows: DataFrame, families: dict[str, Estimator], folds: int) -> DataFrame:
    """Every row scored by each family's model of the other folds: candidate
    (number of the family), fold, label, prediction and score; both null where
    the other folds lack a class. ``rows`` hold ``features`` (a vector),
    ``label`` and ``fold``, and are stored."""
    held = {(r["fold"], r["label"]) for r in rows.select("fold", "label").distinct().collect()}

    def scored(job: tuple[int, Estimator, int]) -> DataFrame:
        candidate, estimator, fold = job
        own = rows.where(F.col("fold") == fold)
        prediction = score = F.lit(None).cast("double")
        if len({label for f, label in held if f != fold}) == 2:
            own = estimator.fit(rows.where(F.col("fold") != fold)).transform(own)
            prediction, score = F.col("prediction"), vector_to_array("probability")[1]
        return own.select(F.lit(candidate).alias("candidate"), "fold", "label", prediction.alias("prediction"), score.alias("score"))

    jobs = [(i, e, fold) for i, e in enumerate(families.values()) for fold in range(folds)]
    with ThreadPool(AT_ONCE) as pool:
        first, *others = pool.map(inheritable_thread_target(rows.sparkSession)(scored), jobs)
    for more in others:
        first = first.union(more)
    return first
