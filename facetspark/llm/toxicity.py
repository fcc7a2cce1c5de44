"""Severity of abusive language, from the words a text uses.

Features are the distinct words of the whole text and their beginnings, which
inflected forms share. All are hashed. A single insult in a very long document
counts as much as in a short one. The penalty leaves weight only on words that
tell grades apart.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetspark.llm.ordinal import OrdinalModel, fit_on_sample, graded
from facetspark.llm.words import LETTERS, word_hashes

STEM = 5  # bytes at the start of a word
SAMPLE = 2_500  # rated documents of each grade that the model is fitted on, at most


def used_words(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    stems = word_hashes(text, LETTERS, STEM) ^ np.uint64(1)  # never equal to the word itself
    names = np.unique(np.concatenate([word_hashes(text, LETTERS), stems]))
    return names, np.ones(len(names), np.float32)


def fit_severity(docs: DataFrame, ratings: DataFrame, sample: int = SAMPLE) -> OrdinalModel:
    """``ratings``: ``doc_id`` and ``grade``, 0 for harmless and higher for worse."""
    return fit_on_sample(docs, ratings, used_words, sample, l1=3e-3)


def severity(text: Column, model: OrdinalModel) -> Column:
    """``expected`` severity and the ``tail`` probabilities of each grade above 0."""
    return graded(text, model, used_words)


def is_toxic(text: Column, model: OrdinalModel, threshold: float = 0.45) -> Column:
    """Whether a grade above 0 is likelier than ``threshold``; never for texts without words."""
    return F.coalesce(F.get(severity(text, model)["tail"], 0) >= threshold, F.lit(False))


def rate_severity(docs: DataFrame, model: OrdinalModel, threshold: float = 0.45) -> DataFrame:
    """``doc_id, severity, toxic_probability, toxic`` of every document (``doc_id``, ``text``).

    A null or empty text gets the grade that the thresholds alone give. A model
    fitted on a single grade finds nothing toxic.
    """
    rows = docs.select("doc_id", severity(F.col("text"), model).alias("s"))
    tail = F.coalesce(F.get(F.col("s.tail"), 0), F.lit(0.0))
    return rows.select(
        "doc_id",
        F.col("s.expected").alias("severity"),
        tail.alias("toxic_probability"),
        (tail >= threshold).alias("toxic"),
    )
