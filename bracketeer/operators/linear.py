"""Linear classifiers of many settings and folds, fitted together.

Every step of Newton's method needs each model's gradient and curvature over
the rows it may see. One pass over the rows sums them for all models at once,
so a search over settings and folds takes as many passes as its slowest model
has steps, whatever the number of models.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Steps at most, and the relative gain below which a model is done.
STEPS = 100
GAIN = 1e-10


class Model(NamedTuple):
    """Strength C of the data against the weights, and which rows the model
    sees: all but those of one part (``part`` column), and with ``draw`` only
    those that have this bit set among the random bits of column ``draws``."""

    strength: float
    unseen: int | None = None
    draw: int | None = None


def losses(kind: str, margin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Loss of label times score, with its first and second derivative."""
    if kind == "logistic_regression":
        right = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
        return np.logaddexp(0, -margin), right - 1, right * (1 - right)
    short = np.maximum(1 - margin, 0)  # squared hinge
    return short ** 2, -2 * short, 2.0 * (short > 0)


def sums(rows: DataFrame, features: Sequence[str], kind: str, models: Sequence[Model], weights: np.ndarray) -> np.ndarray:
    """For each model (row) over the rows it sees: loss, gradient and
    curvature, one after another."""
    n = weights.shape[1]
    unseen = np.array([-1 if m.unseen is None else m.unseen for m in models])
    drawn = [i for i, m in enumerate(models) if m.draw is not None]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(models), 1 + n + n * n))
        for batch in batches:
            x = np.column_stack([*(batch.column(f).to_numpy() for f in features), np.ones(batch.num_rows)])
            y = 2.0 * batch.column("label").to_numpy() - 1
            seen = batch.column("part").to_numpy()[:, None] != unseen
            if drawn and batch.num_rows:
                bits = np.frombuffer(b"".join(batch.column("draws").to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                seen[:, drawn] &= np.unpackbits(bits, axis=1)[:, [models[i].draw for i in drawn]] == 1
            loss, first, second = (v * seen for v in losses(kind, y[:, None] * (x @ weights.T)))
            total[:, 0] += loss.sum(0)
            total[:, 1:n + 1] += (first * y[:, None]).T @ x
            total[:, n + 1:] += second.T @ (x[:, :, None] * x[:, None]).reshape(len(x), n * n)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "value"])

    out = np.zeros(len(models) * (1 + n + n * n))
    rows = rows.select(*features, "label", "part", *(["draws"] if drawn else []))  # other columns would cost more than the sums
    for r in rows.mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).collect():
        out[r["at"]] = r["value"]
    return out.reshape(len(models), -1)


def fit(rows: DataFrame, features: Sequence[str], kind: str, models: Sequence[Model], scales: np.ndarray | None = None) -> np.ndarray:
    """Weights of each model (row), the last one being the intercept: the sum
    of C times the losses and half the squared weights is least. ``rows`` hold
    the features, ``label`` (0 or 1) and ``part``, and are stored. With
    ``scales`` (models x features), the squared weights count as if each model
    had its features divided by its own scales."""
    n = len(features) + 1
    strength, penalty = np.array([m.strength for m in models])[:, None], np.zeros((len(models), n))
    penalty[:, :-1] = 1 if scales is None else scales ** 2
    best, tried, step = np.zeros((3, len(models), n))
    value, going = np.full(len(models), np.inf), np.ones(len(models), bool)
    for _ in range(STEPS):
        at = np.flatnonzero(going)
        found = strength[at] * sums(rows, features, kind, [models[i] for i in at], tried[at])
        for i, s in zip(at, found):
            now = s[0] + 0.5 * (penalty[i] * tried[i] ** 2).sum()
            if now > value[i] + GAIN * abs(value[i]):  # too far: go half the way
                step[i] = step[i] / 2
                tried[i] = best[i] - step[i]
                going[i] = np.abs(step[i]).max() > 1e-12
                continue
            gradient = s[1:n + 1] + penalty[i] * tried[i]
            curve = s[n + 1:].reshape(n, n) + np.diag(penalty[i] + 1e-12)
            best[i], value[i], step[i] = tried[i], now, np.linalg.lstsq(curve, gradient, rcond=None)[0]
            going[i] = gradient @ step[i] > GAIN * (1 + abs(now))
            tried[i] = best[i] - step[i]
        if not going.any():
            break
    return best


def score(weights: Sequence[float], features: Sequence[str]) -> Column:
    """A model's score as a column; above 0 it says 1."""
    return sum((F.col(f) * float(w) for f, w in zip(features, weights)), F.lit(float(weights[-1])))


def cross_validated(rows: DataFrame, features: Sequence[str], kind: str, strengths: Sequence[float], parts: int,
                    scales: np.ndarray | None = None) -> DataFrame:
    """Every row scored by each strength's model that did not see its part:
    candidate, fold, label, prediction and score. ``scales`` (parts x
    features) are those of ``fit``."""
    models = [Model(c, p) for c in strengths for p in range(parts)]
    weights = fit(rows, features, kind, models, None if scales is None else np.tile(scales, (len(strengths), 1))).reshape(len(strengths), parts, -1)

    def score_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([*(batch.column(f).to_numpy() for f in features), np.ones(batch.num_rows)])
            for i, own in enumerate(weights):
                found = np.einsum("ij,ij->i", x, own[batch.column("part").to_numpy()])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x), i, np.int32)), batch.column("part"), batch.column("label"),
                                                  pa.array((found > 0).astype(float)), pa.array(found)],
                                                 names=["candidate", "fold", "label", "prediction", "score"])

    return rows.select(*features, F.col("part").cast("int").alias("part"), F.col("label").cast("double").alias("label")).mapInArrow(
        score_all, "candidate int, fold int, label double, prediction double, score double")
