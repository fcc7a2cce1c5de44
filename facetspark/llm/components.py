"""Connected components of a graph given by its links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetspark.tables import new_output_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` of every end of a link (``a``, ``b``); ``component`` is the smallest id in it.

    Each round hangs the neighbours of every node below the smallest of them,
    first the larger ones and then the smaller ones, until nothing moves. The
    number of rounds grows with the logarithm of the longest chain. Every round
    is written to the shared folder, which cuts lineage and survives lost
    executors.
    """
    spark = links.sparkSession
    root = new_output_dir(spark, "components")

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema("a long, b long").parquet(f"{root}/{name}")

    def below(pairs: DataFrame) -> DataFrame:
        """``a, b, low``: the neighbours ``b`` of each ``a`` and the smallest of them and ``a``."""
        low = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        return pairs.join(low, "a")

    ordered = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = store(links.filter("a <> b").select(*ordered).distinct(), "0")
    step, before = 0, None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = below(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = below(large.distinct())
        small = small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            small.select("a", F.col("low").alias("b"))
        )
        step += 1
        edges = store(small.filter("a <> b").distinct(), str(step))
        # the same links as before: every node hangs directly below the smallest
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.union(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def name_components(documents: DataFrame, components: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` from each document's set (``doc_id, id, n``) and the sets' components.

    ``component_id`` is the smallest ``doc_id`` of the component; an empty set is alone.
    """
    listed = documents.join(components, "id", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "id").alias("component")
    )
    smallest = listed.filter("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return listed.join(smallest, "component", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
