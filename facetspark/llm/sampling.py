"""Bounded samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetspark.functions.ordering import top_n_per_group

SHARES = 256  # tasks that a label's rows are divided over before the last choice


def sample_per_label(rows: DataFrame, label: str, n: int) -> DataFrame:
    """At most ``n`` rows of each ``label``, those with the smallest hash of ``doc_id``.

    A label may hold most rows, so its rows are first cut to ``n`` in each of
    ``SHARES`` shares; the task that chooses the final ``n`` reads no more than
    ``n * SHARES`` rows. Equal ids count as separate rows. No rows give no rows.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    shared = rows.withColumn("_share", F.pmod(F.hash("doc_id"), F.lit(SHARES)))
    few = top_n_per_group(shared, [label, "_share"], order, n, "_rank").drop("_share", "_rank")
    return top_n_per_group(few, [label], order, n, "_rank").drop("_rank")
