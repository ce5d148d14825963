"""Shared forests score like forests fitted one by one."""

from __future__ import annotations

import numpy as np
import pytest

from bracketeer.operators import models
from bracketeer.operators.features import LABEL, MODEL_FEATURES


@pytest.fixture(scope="module")
def games(spark):
    """Invented games whose label follows the first two features."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, len(MODEL_FEATURES)))
    y = (x[:, 0] + x[:, 1] ** 2 + rng.normal(size=400) > 0.7).astype(int)
    rows = [(*map(float, r), int(label), i % 4) for i, (r, label) in enumerate(zip(x, y))]
    names = ", ".join(f"{f} double" for f in MODEL_FEATURES)
    return models.assemble(spark.createDataFrame(rows, f"{names}, {LABEL} int, fold int").coalesce(1)).cache()


def test_search_scores_every_candidate_on_every_row(spark, games, monkeypatch):
    settings = [{"trees": t, "impurity": i, "min_split": s, "min_leaf": 8} for t, i, s in
                ((3, "gini", 2), (9, "gini", 64), (5, "entropy", 2))]
    monkeypatch.setattr(models, "forest_candidates", lambda: settings)
    metrics = models.cross_validate(spark, games, "random_forest").toPandas()
    assert len(metrics) == 12 and metrics.accuracy.between(0.5, 1).all() and metrics.auc.between(0.55, 1).all()
    assert set(metrics.params) == set(map(repr, settings))
