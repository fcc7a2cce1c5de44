"""Ordering and paging of hit lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_keys_table(records: DataFrame, keys: Sequence[tuple[str, bool]]) -> DataFrame:
    """``rec_id, k0, k1, ...``: the first value of each sort field per record (null if missing)."""
    names = [f for f, _ in keys]
    r = records.filter(F.col("field").isin(names))
    aggs = [
        F.max(F.when(F.col("field") == f, F.get(F.col("vals"), 0))).alias(f"k{i}")
        for i, f in enumerate(names)
    ]
    return r.groupBy("rec_id").agg(*aggs)


def sort_order(keys: Sequence[tuple[str, bool]]) -> list[Column]:
    """Missing values last in either direction, then ``rec_id`` ascending."""
    out = []
    for i, (_, desc) in enumerate(keys):
        c = F.col(f"k{i}")
        out.append(c.desc_nulls_last() if desc else c.asc_nulls_last())
    out.append(F.col("rec_id").asc())
    return out


def sorted_hits(
    records: DataFrame, hits: DataFrame, keys: Sequence[tuple[str, bool]]
) -> tuple[DataFrame, list[Column]]:
    """Hits with their sort-key columns, and the total order over them."""
    h = hits.select("rec_id").distinct().join(sort_keys_table(records, keys), "rec_id", "left")
    return h, sort_order(keys)


def positions(df: DataFrame, order: Sequence[Column], start: int, stop: int) -> DataFrame:
    """Rows ``start <= pos < stop`` of a total order, with ``pos`` (0-based)."""
    if stop < start:
        raise ValueError("stop must not be smaller than start")
    # only the rows up to the end of the page are gathered and numbered
    numbered = df.orderBy(*order).limit(stop).withColumn("pos", F.row_number().over(Window.orderBy(*order)) - 1)
    return numbered.filter(F.col("pos") >= start)


def with_total(page: DataFrame, hits: DataFrame) -> DataFrame:
    """Attach the total number of hits (a one-row scalar, broadcast) to every page row."""
    total = hits.select("rec_id").distinct().agg(F.count("*").alias("total"))
    return page.join(F.broadcast(total), how="inner")
