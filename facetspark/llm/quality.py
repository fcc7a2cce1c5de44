"""How well written a text is, from the shapes of its characters and its repetition.

Features do not depend on the language: runs of capitals, symbols stuck to
words, tables without sentences and words said over and over look alike in all
of them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetspark.llm.ordinal import OrdinalModel, fit_on_sample, graded
from facetspark.llm.words import word_hashes

DIMS = 1 << 12
SAMPLE = 2_500  # rated documents of each grade that the model is fitted on, at most
_REPEATS = 10  # buckets for the share of repeated words

# Capitals, small letters and digits count as one character each; other ASCII characters as themselves.
_SHAPE = np.arange(256, dtype=np.uint32)
_SHAPE[65:91], _SHAPE[97:123], _SHAPE[128:], _SHAPE[48:58] = 65, 97, 97, 48


def shapes(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of three character shapes by the root of their share, and the share of repeated words."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    if len(raw) < 3:
        return np.zeros(0, np.uint64), np.zeros(0, np.float32)
    s = _SHAPE[raw]
    runs = (s[:-2] * np.uint32(40503) + s[1:-1]) * np.uint32(40503) + s[2:]
    counts = np.bincount((runs * np.uint32(0x9E3779B1)) >> np.uint32(20), minlength=DIMS)
    counts[: _REPEATS + 1] = 0  # kept for repetition
    at = np.flatnonzero(counts)
    value = np.sqrt(counts[at] / len(runs))
    words = word_hashes(text)
    again = float((words[1:] == words[:-1]).mean()) if len(words) > 1 else 0.0
    at = np.concatenate([[int(again * _REPEATS)], at])
    return at.astype(np.uint64), np.concatenate([[1.0], value]).astype(np.float32)


def fit_quality(docs: DataFrame, ratings: DataFrame, sample: int = SAMPLE) -> OrdinalModel:
    """``ratings``: ``doc_id`` and ``grade``, 0 for unusable and higher for better."""
    return fit_on_sample(docs, ratings, shapes, sample, l1=1e-4)


def quality(text: Column, model: OrdinalModel) -> Column:
    """The ``expected`` grade and the ``tail`` probabilities of each grade above 0."""
    return graded(text, model, shapes)


def is_good(text: Column, model: OrdinalModel, threshold: float = 0.35) -> Column:
    """Whether a grade above 0 is at least as likely as ``threshold``; always for a model of one grade."""
    return F.coalesce(F.get(quality(text, model)["tail"], 0) >= threshold, F.lit(True))


def rate_quality(docs: DataFrame, model: OrdinalModel, threshold: float = 0.35) -> DataFrame:
    """``doc_id, expected_grade, good_probability, keep`` of every document (``doc_id``, ``text``).

    Null and empty texts get the grade that the thresholds alone give.
    """
    rows = docs.select("doc_id", quality(F.col("text"), model).alias("q"))
    tail = F.coalesce(F.get(F.col("q.tail"), 0), F.lit(1.0))
    return rows.select(
        "doc_id",
        F.col("q.expected").alias("expected_grade"),
        tail.alias("good_probability"),
        (tail >= threshold).alias("keep"),
    )
