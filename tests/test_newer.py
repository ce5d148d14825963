"""Newer model families: on invented rows, and against naive Bayes on a table."""

from __future__ import annotations

import numpy as np
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from bracketeer.operators import newer
from bracketeer.operators.models import fold_metrics
from bracketeer.plans import modeling


def test_a_bent_border_is_learned(spark):
    """The label, made up for the test, is 1 outside a band, which no linear
    model can tell."""
    x = np.random.default_rng(4).normal(size=(600, 2))
    rows = spark.createDataFrame([(Vectors.dense(r), float(abs(r[0]) > 0.7), i % 2) for i, r in enumerate(x)], ["features", "label", "fold"]).cache()
    found = fold_metrics(newer.cross_validated(rows, newer.estimators(2, 1), 2)).collect()
    assert len(found) == 4 and all(r.games == 300 and r.auc > 0.9 and r.accuracy > 0.8 for r in found)
    one_class = newer.cross_validated(rows.where("fold = 0 or label = 1"), newer.estimators(2, 1), 2).where("fold = 0")
    assert one_class.where("score is not null or prediction is not null").count() == 0 and one_class.count() == 600


def test_families_on_a_table(spark, small_dir):
    found = modeling.newer_families_cv(spark, small_dir).toPandas()
    assert len(found) == 8 and not found.duplicated(["family", "fold"]).any()
    bayes = modeling.naive_bayes_cv(spark, small_dir).where("priors = 'fitted'").agg(F.avg("auc")).first()[0]
    assert (found.groupby("family").auc.mean() > bayes - 0.05).all()
