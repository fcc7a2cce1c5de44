"""Near-duplicate documents found by similarity sketches, confirmed on whole shingle sets.

1. Every text becomes a set of shingle hashes and a sketch of it
   (:mod:`facetspark.llm.sketches`). Equal sets are one set from here on.
2. The sketch is cut into bands. Two sets that link share at least one band, but for
   a chance of less than one in a million at 80 percent; sets that share no band
   with another one are done.
3. Each remaining set goes to the most common of its bands. The sets of a band are
   compared with each other in blocks of bounded size. Where a band fills several
   blocks, this is done twice with the sets dealt differently, which joins what
   belongs together.
4. Bands that still hold several components lead the sets of the smaller one to the
   blocks of the larger one, and are compared with what is in them.

Only the texts of sets that share a band are moved, and no list of pairs is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetspark.llm.components import connected_components, name_components
from facetspark.llm.overlaps import as_links, links_inside, overlaps
from facetspark.llm.sketches import band_keys, sketch
from facetspark.llm.words import mix, shingle_set
from facetspark.tables import new_output_dir

BLOCK = 1 << 19  # shingles in a block, about
LEAST = 1 << 9  # shingles that a small set counts as, so that a block has at most BLOCK / LEAST sets, about
NO_ID = -1


def _sketched(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    # a smaller set has no partner but its equals
    least = percent // (100 - percent) if percent < 100 else np.inf
    for batch in batches:
        names, sizes, keys = [], [], []
        for text in batch.column("text"):
            s = shingle_set(text.as_py(), width)
            names.append(mix(np.array([s.sum() + np.uint64(len(s))], np.uint64)).view(np.int64)[0])
            sizes.append(len(s))
            keys.append(band_keys(sketch(s)) if len(s) >= least else None)
        columns = [batch.column("doc_id"), batch.column("digest"), names, sizes, pa.array(keys, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) if isinstance(c, list) else c for c in columns], ["doc_id", "digest", "id", "n", "keys"]
        )


def _read_sets(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    tokens = [shingle_set(text.as_py(), width) for text in table.column("text")]
    return table.column("id").to_numpy(), np.array([len(t) for t in tokens], np.int64), tokens


def _inside(table: pa.Table, width: int, percent: int) -> pa.Table:
    ids, sizes, tokens = _read_sets(table, width)
    return links_inside(ids, sizes, overlaps(tokens, tokens), percent)


def _across(members: pa.Table, queries: pa.Table, width: int, percent: int) -> pa.Table:
    """Each query with one linked member of every component in the block."""
    if not members.num_rows or not queries.num_rows:
        return as_links([], [])
    ids, sizes, tokens = _read_sets(members, width)
    component = members.column("component").to_numpy()
    a, b = [], []
    for asked in queries.to_batches(max_chunksize=256):
        asked_ids, asked_sizes, asked_tokens = _read_sets(asked, width)
        common = overlaps(tokens, asked_tokens)
        linked = 100 * common >= percent * (asked_sizes[:, None] + sizes - common)
        for i, row in zip(asked_ids.tolist(), linked, strict=True):
            partner = np.flatnonzero(row)
            partner = partner[np.unique(component[partner], return_index=True)[1]]
            a.extend([i] * len(partner))
            b.extend(ids[partner].tolist())
    return as_links(a, b)


def similar_documents(docs: DataFrame, width: int = 2, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document (``doc_id``, ``text``).

    ``component_id`` is the smallest id that links of at least ``percent``
    (80 to 100) Jaccard similarity reach, and ``kept`` tells whether it is the
    document's own. A text with fewer than ``width`` words is one shingle; one
    without words has no partner. Rows that repeat an id are documents of their
    own, and a null id is taken as ``NO_ID``.
    """
    spark = docs.sparkSession
    root = new_output_dir(spark, "sketched")

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")
    texts = docs.select(ids, "text", F.xxhash64("text").alias("digest"))
    listed = store(
        texts.mapInArrow(
            lambda b: _sketched(b, width, percent), "doc_id long, digest long, id long, n long, keys array<long>"
        ),
        "documents",
    )
    distinct = listed.filter("keys is not null").groupBy("id").agg(
        F.min(F.struct("digest", "n", "keys")).alias("s")
    )
    held = distinct.select("id", "s.digest", "s.n", F.explode("s.keys").alias("key"))
    common = held.groupBy("key").agg(F.count("*").alias("held")).filter("held > 1")
    shared = store(held.join(common, "key"), "bands")

    home = shared.groupBy("id").agg(
        F.max(F.struct("held", "key")).alias("h"), F.first("digest").alias("digest"), F.first("n").alias("n")
    )
    home = home.select("id", "digest", "n", F.col("h.key").alias("home"))
    weight = F.greatest(F.col("n"), F.lit(LEAST))
    blocks = home.groupBy("home").agg(F.ceil(F.sum(weight) / BLOCK).alias("blocks"))
    placed = home.join(blocks, "home").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    sets = store(placed.join(texts.select("digest", "text").dropDuplicates(["digest"]), "digest"), "sets")

    found = sets.select("id", "text", "home", "block")
    again = F.pmod(F.xxhash64("id", F.lit("again")), "blocks") - F.col("blocks")
    found = found.union(sets.filter("blocks > 1").select("id", "text", "home", again))
    links = found.groupBy("home", "block").applyInArrow(lambda t: _inside(t, width, percent), "a long, b long")
    components = connected_components(links)

    sizes = components.groupBy("component").agg(F.count("*").alias("n"))
    ranked = sets.join(components, "id", "left").join(sizes.withColumnRenamed("n", "size"), "component", "left")
    # the smaller component asks the larger one
    rank = F.struct(F.coalesce("size", F.lit(1)).alias("size"), F.coalesce("component", "id").alias("component"))
    known = store(ranked.select("id", "home", "block", rank.alias("rank")), "ranked")
    inside = shared.select("key", "id").join(known, "id")
    matrix = inside.groupBy("key", "home", "block").agg(F.max("rank").alias("top"), F.min("rank").alias("low"))
    mixed = matrix.groupBy("key").agg(F.max("top").alias("top"), F.min("low").alias("low")).filter("low < top")
    asking = inside.join(mixed.select("key", F.col("top").alias("_top")), "key").filter(F.col("rank") < F.col("_top"))
    asks = (
        asking.select("key", "id", "rank")
        .join(matrix.select("key", "home", "block", "top"), "key")
        .filter(F.col("rank") < F.col("top"))
        .select("id", "home", "block")
        .distinct()
    )
    asks = store(asks, "asks")
    queries = asks.join(spark.read.parquet(f"{root}/sets").select("id", "text"), "id")
    opened = sets.join(asks.select("home", "block").distinct(), ["home", "block"])
    opened = opened.join(known.select("id", F.col("rank.component").alias("component")), "id")
    rest = (
        opened.select("home", "block", "id", "text", "component")
        .groupBy("home", "block")
        .cogroup(queries.groupBy("home", "block"))
        .applyInArrow(lambda m, q: _across(m, q, width, percent), "a long, b long")
    )
    joined = components.select(F.col("id").alias("a"), F.col("component").alias("b"))
    named = name_components(listed.select("doc_id", "id", "n"), connected_components(joined.union(rest)))
    return named.withColumn("kept", F.col("doc_id") == F.col("component_id"))
