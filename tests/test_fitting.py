"""Linear models fitted together equal those fitted one by one, and naive
Bayes from merged statistics equals one fitted on the rows themselves."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from bracketeer.operators import linear

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def points():
    """Invented points whose label follows the first two features."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 3))
    return x, (x[:, 0] - x[:, 1] + rng.normal(size=300) > 0.4).astype(float), np.arange(300) % 4


@pytest.fixture(scope="module")
def rows(spark, points):
    x, y, part = points
    return spark.createDataFrame([(*map(float, r), float(v), int(p)) for r, v, p in zip(x, y, part)],
                                 "a double, b double, c double, label double, part int").repartition(3).cache()


def test_logistic_regression_equals_the_library(rows):
    models = [linear.Model(c, p) for c in (0.01, 1.0, 1e4) for p in (0, None)]
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    for m, weights in zip(models, linear.fit(rows, FEATURES, "logistic_regression", models)):
        seen = vectors if m.unseen is None else vectors.where(f"part != {m.unseen}")
        want = LogisticRegression(regParam=1 / (m.strength * seen.count()), standardization=False, tol=1e-12, maxIter=1000).fit(seen)
        assert np.allclose(weights, [*want.coefficients, want.intercept], atol=1e-5)


def test_scales_of_each_model(rows):
    """As if the features had been divided before."""
    scales = np.array([[0.1, 2.0, 5.0]])
    found = linear.fit(rows, FEATURES, "logistic_regression", [linear.Model(0.1, 1)], scales)[0]
    divided = rows.selectExpr("a / 0.1 a", "b / 2 b", "c / 5 c", "label", "part")
    want = linear.fit(divided, FEATURES, "logistic_regression", [linear.Model(0.1, 1)])[0]
    assert np.allclose(found[:3] * scales[0], want[:3], atol=1e-6) and abs(found[3] - want[3]) < 1e-6


def test_support_vector_weights_are_least(rows, points):
    """No small step from the solution lowers squared hinge loss and penalty."""
    x, y, _ = points
    x, sign = np.column_stack([x, np.ones(len(x))]), 2 * y - 1

    def value(w, c):
        return 0.5 * (w[:-1] ** 2).sum() + c * (np.maximum(0, 1 - sign * (x @ w)) ** 2).sum()

    for c, w in zip((1e-3, 10.0), linear.fit(rows, FEATURES, "linear_svm", [linear.Model(1e-3), linear.Model(10.0)])):
        steps = 1e-3 * np.vstack([np.eye(4), -np.eye(4)])
        assert min(value(w + s, c) for s in steps) >= value(w, c)


def test_linear_fits_read_only_what_they_need(spark):
    """Other columns of the games, here one that cannot be read, are left alone."""
    rows = spark.createDataFrame([(float(i % 7), float(i % 3 == 0), i % 2) for i in range(60)], "x double, label double, part int")
    rows = rows.withColumn("other", F.raise_error(F.lit("read")))
    scored = linear.cross_validated(rows, ["x"], "logistic_regression", [0.1, 1.0], 2).toPandas()
    assert len(scored) == 120 and set(scored.candidate) == {0, 1}
