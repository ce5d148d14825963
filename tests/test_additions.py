"""Comparison of feature sets: on invented rows where the answer is known, and
on whole tables."""

from __future__ import annotations

import numpy as np
import pytest

from bracketeer.operators.features import MODEL_FEATURES
from bracketeer.plans import additions

SCHEMA = ", ".join(f"{f} double" for f in [*MODEL_FEATURES, *additions.ADDED["both"], "label"]) + ", part int"


def test_a_telling_feature_is_found(spark):
    """Labels, made up for the test, follow conf_pct alone."""
    x = np.random.default_rng(5).normal(size=(400, 8))
    rows = [(*map(float, r), float(r[6] > 0), i % 4) for i, r in enumerate(x)]
    found = {r.added: r for r in additions.compared(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(r.games == 400 for r in found.values())
    assert min(found[k].mean_auc for k in ("conf_pct", "both")) > 0.95 and max(found[k].mean_auc for k in ("none", "poll_rank")) < 0.7
    one_class = additions.compared(spark.createDataFrame([r[:8] + (1.0, r[9]) for r in rows], SCHEMA)).collect()
    assert [(r.games, r.mean_accuracy, r.mean_auc) for r in one_class] == [(400, None, None)] * 4


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_additions_of_a_table(spark, request, folder):
    rows = additions.feature_additions(spark, request.getfixturevalue(folder)).toPandas()
    assert sorted(rows.added) == ["both", "conf_pct", "none", "poll_rank"] and rows.games.nunique() == 1
    assert folder == "odd_dir" or rows.mean_auc.between(0.5, 1).all()
