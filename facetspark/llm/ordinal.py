"""Cumulative-link ordinal regression on sparse text features.

One weight vector is shared by all grades; ordered thresholds cut its score
into grades: ``P(grade > k) = sigmoid(score - threshold[k])``. The model is
fitted on a bounded sample of graded texts and applied to every text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetspark.llm.sampling import sample_per_label

# Text to distinct features, each named by a 64-bit hash, and their values.
Features = Callable[[str | None], tuple[np.ndarray, np.ndarray]]

LEAST_ROWS = 8


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class OrdinalModel:
    names: np.ndarray  # ascending hashes of the features that have a weight
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one fewer than grades

    def above(self, features: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """``P(grade > k)`` for every grade but the last."""
        names, value = features
        at = np.searchsorted(self.names[:-1], names) if len(self.names) else np.zeros(0, int)
        known = self.names[at] == names if len(self.names) else np.zeros(0, bool)
        score = float(self.weights[at[known]] @ value[known]) if len(self.names) else 0.0
        return sigmoid(score - self.thresholds)


def _common(names: list[np.ndarray]) -> np.ndarray:
    """The features of at least ``LEAST_ROWS`` rows, ascending."""
    every = np.concatenate([np.zeros(0, np.uint64), *names])
    every.sort()
    start = np.flatnonzero(np.append(True, every[1:] != every[:-1])[: len(every)])
    return every[start[np.diff(np.append(start, len(every))) >= LEAST_ROWS]]


def fit(
    names: list[np.ndarray], values: list[np.ndarray], grade: np.ndarray, l1: float, steps: int = 80
) -> OrdinalModel:
    """Accelerated proximal gradient on the mean log-likelihood with an ``l1`` penalty on the weights.

    Row ``i`` has the features ``names[i]`` with ``values[i]``; ``grade`` holds
    0, 1, ... A single grade gives a model without thresholds. Features of fewer
    than ``LEAST_ROWS`` rows say nothing and get no weight. All grades count alike,
    however many rows they have, so a probability does not depend on how common a
    grade is.
    """
    n, top = len(grade), int(grade.max(initial=0))
    common = _common(names)
    dims = len(common)
    places, kept = [np.zeros(0, np.int32)], [np.zeros(0)]
    for own, value in zip(names, values, strict=True):
        at = np.searchsorted(common, own)
        known = common[np.minimum(at, dims - 1)] == own if dims else np.zeros(len(own), bool)
        places.append(at[known].astype(np.int32))
        kept.append(value[known])
    row = np.repeat(np.arange(n, dtype=np.int32), [len(p) for p in places[1:]])
    at, value = np.concatenate(places), np.concatenate(kept)
    del places, kept
    # common features would otherwise dictate tiny steps for all others
    scale = 1 / np.sqrt(np.bincount(at, value**2, dims) / max(n, 1))
    value = value * scale[at]
    seen = np.bincount(grade, minlength=top + 1)
    even = n / (np.count_nonzero(seen) or 1) / np.maximum(seen, 1)[grade]
    cuts = np.array([np.log((k + 1) / (top - k)) for k in range(top)])
    w = ahead = np.zeros(dims)
    # a bound on the curvature: a quarter of the largest eigenvalue of the feature matrix's square
    probe = np.ones(dims)
    for _ in range(8):
        probe = np.bincount(at, np.bincount(row, value * probe[at], n)[row] * value, dims)
        norm = np.linalg.norm(probe)
        probe = probe / max(norm, 1e-12)
    rate, momentum = 1.0 / max(0.5 * norm / max(n, 1), 1e-9), 1.0
    for _ in range(steps if n and top else 0):
        score = np.bincount(row, value * ahead[at], n)
        p = sigmoid(score[:, None] - cuts)  # P(grade > k)
        edge = np.hstack([np.ones((n, 1)), p, np.zeros((n, 1))])
        slope = edge * (1 - edge)
        own = np.arange(n)
        likely = np.maximum(edge[own, grade] - edge[own, grade + 1], 1e-9)
        gradient = even * (slope[own, grade] - slope[own, grade + 1]) / likely
        step = ahead + rate * np.bincount(at, gradient[row] * value, dims) / n
        new = np.sign(step) * np.maximum(np.abs(step) - rate * l1, 0)
        ahead_momentum = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, w, momentum = new + (momentum - 1) / ahead_momentum * (new - w), new, ahead_momentum
        for k in range(top):  # each threshold follows its own share of the gradient, kept in order
            pull = np.where(grade == k, slope[:, k + 1] / likely, 0) - np.where(
                grade == k + 1, slope[:, k + 1] / likely, 0
            )
            cuts[k] += (even * pull).mean() / max((even * slope[:, k + 1]).mean(), 1e-3) * 0.5
        cuts = np.maximum.accumulate(cuts)
    used = np.flatnonzero(w)
    return OrdinalModel(common[used], (w * scale)[used], cuts)


def fit_on_sample(
    docs: DataFrame, ratings: DataFrame, features: Features, sample: int, l1: float
) -> OrdinalModel:
    """Fit on at most ``sample`` rated documents of each grade, chosen by a hash of their id.

    ``ratings`` has ``doc_id`` and an integer ``grade`` from 0; rows without
    either are left out. Only the features of the sample reach this process.
    """
    rated = ratings.select("doc_id", F.col("grade").cast("int").alias("grade")).dropna()
    chosen = sample_per_label(rated, "grade", sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # `sample` rows a grade at most

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("grade"),
                    pa.array([a.astype(np.uint64).tobytes() for a, _ in found], pa.binary()),
                    pa.array([v.astype(np.float32).tobytes() for _, v in found], pa.binary()),
                ],
                ["grade", "names", "value"],
            )

    rows = texts.mapInArrow(extract, "grade int, names binary, value binary").toArrow()
    names = [np.frombuffer(x.as_py(), np.uint64) for x in rows["names"]]
    value = [np.frombuffer(x.as_py(), np.float32) for x in rows["value"]]
    return fit(names, value, rows["grade"].to_numpy().astype(int), l1)


def graded(text: Column, model: OrdinalModel, features: Features) -> Column:
    """A struct per text: ``expected``, the expected grade, and ``tail``, ``P(grade >= 1)`` and up."""

    @F.pandas_udf("expected double, tail array<double>")
    def grade(texts: pd.Series) -> pd.DataFrame:
        above = [model.above(features(t)) for t in texts]
        return pd.DataFrame({"expected": [float(a.sum()) for a in above], "tail": [a.tolist() for a in above]})

    return grade(text)
