"""A Merkle manifest of a corpus: proves what each document was when the manifest was written.

Every document is a leaf, a digest of its id, source, language, length and text.
The leaves of a language stand in order of id; eight neighbours at a time are
folded into a parent until one digest, the subroot of the language, is left, and
the subroots are folded in the same way into the root. Whoever holds the root can
check any document against it with the digests beside its path, a few hundred
bytes a level.

Every level is one equijoin: a node computes the places of its siblings in its
run, asks for their digests, and the node in the first place emits the parent. No
task sees more than a run at once, so a language that holds most of the corpus is
as evenly spread as any other.

Odd rows: a null field counts as ``-``; a null language is a language of its own
and comes first. Rows that repeat an id are leaves of their own. No documents
give an empty manifest. Other columns of the documents play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetspark.functions.ordering import global_positions

FANOUT = 8
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def hash_text(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def as_text(digests: Column) -> Column:
    """Digests as lowercase hexadecimal text, one after the other."""
    return F.lower(F.hex(digests))


def leaf_digest() -> Column:
    """The leaf of a row with ``LEAF_COLUMNS``: the length and the text of every field."""
    shown = [F.col(c).cast("string") for c in LEAF_COLUMNS]
    return hash_text(F.concat(*(F.coalesce(F.concat(F.octet_length(c), F.lit(":"), c), F.lit("-")) for c in shown)))


def _levels(width: int) -> int:
    n = 0
    while width > 1:
        width, n = -(-width // FANOUT), n + 1
    return n


def _join_digests(siblings: Column) -> Column:
    return F.aggregate(siblings, F.lit(b""), lambda all_, s: F.concat(all_, s["digest"]))


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add ``left`` and ``right``: the digests beside each node in its run; null where its tree has one node."""
    first = F.col("pos") - F.col("pos") % FANOUT
    shifts = F.sequence(F.lit(1), F.lit(FANOUT - 1))
    places = F.transform(shifts, lambda shift: first + (F.col("pos") + shift) % FANOUT)
    asks = nodes.select("tree", "pos", F.explode(F.filter(places, lambda p: p < F.col("width"))).alias("at"))
    asked = nodes.select("tree", F.col("pos").alias("at"), "digest")
    found = asks.join(asked, ["tree", "at"]).groupBy("tree", "pos")
    runs = nodes.join(found.agg(F.array_sort(F.collect_list(F.struct("at", "digest"))).alias("_run")), ["tree", "pos"], "left")
    run = F.coalesce("_run", F.array().cast("array<struct<at:bigint,digest:binary>>"))
    several = F.col("width") > 1
    return runs.select(
        *nodes.columns,
        F.when(several, _join_digests(F.filter(run, lambda s: s["at"] < F.col("pos")))).alias("left"),
        F.when(several, _join_digests(F.filter(run, lambda s: s["at"] > F.col("pos")))).alias("right"),
    )


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level, from the nodes in the first place of each run; a tree of one node waits."""
    folded = hash_text(as_text(F.concat("left", "digest", "right")))
    return nodes.filter(F.col("pos") % FANOUT == 0).select(
        "tree",
        F.floor(F.col("pos") / FANOUT).alias("pos"),
        F.ceil(F.col("width") / FANOUT).alias("width"),
        F.when(F.col("width") > 1, folded).otherwise(F.col("digest")).alias("digest"),
    )


class Manifest:
    """The levels of a written manifest below ``path``.

    The first ``language_levels`` levels fold the leaves of each language
    (``tree`` is the place of the language), the others fold the subroots.
    """

    def __init__(self, spark: SparkSession, path: str, language_levels: int, top_levels: int):
        self.spark, self.path = spark, path
        self.language_levels, self.top_levels = language_levels, top_levels

    def level(self, k: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{k}")

    def proofs(self) -> DataFrame:
        """``doc_id, leaf, subroot, root, steps`` of every document.

        ``steps`` are the digests to the left and to the right of its path, from
        the leaf to the root.
        """
        last = self.language_levels + self.top_levels
        no_steps = F.array().cast("array<struct<left:binary,right:binary>>")
        above = None
        for k in range(last, -1, -1):
            nodes = self.level(k)
            if above is None:
                nodes = nodes.select("*", F.col("digest").alias("root"), no_steps.alias("steps"))
            else:
                crossing = k + 1 == self.language_levels
                up = (F.lit(0), F.col("tree")) if crossing else (F.col("tree"), F.floor(F.col("pos") / FANOUT))
                nodes = nodes.withColumns({"_tree": up[0].cast("long"), "_pos": up[1]}).join(above, ["_tree", "_pos"])
                step = F.when(F.col("left").isNotNull(), F.array(F.struct("left", "right"))).otherwise(no_steps)
                nodes = nodes.withColumn("steps", F.concat(step, "_steps"))
            if k == self.language_levels:
                nodes = nodes.withColumn("subroot", F.col("digest"))
            if k:
                carried = ["root"] + ["subroot"] * (k <= self.language_levels)
                above = nodes.select(
                    F.col("tree").alias("_tree"), F.col("pos").alias("_pos"), *carried, F.col("steps").alias("_steps")
                )
        return nodes.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "steps")


def write_manifest(docs: DataFrame, path: str) -> Manifest:
    """Write the manifest of ``docs`` (``LEAF_COLUMNS``) below ``path``, a new folder in shared storage."""
    spark = docs.sparkSession
    leaves = docs.select("doc_id", "lang", leaf_digest().alias("digest"))
    order = [F.col("lang").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("digest")]
    placed = global_positions(leaves, order, "_at")
    languages = placed.groupBy("lang").agg(F.min("_at").alias("_first"), F.count("*").alias("width"))
    languages = global_positions(languages, order[:1], "tree")
    size = languages.agg(F.max("width").alias("width"), F.count("*").alias("n")).first()
    manifest = Manifest(spark, path, _levels(size["width"] or 0), _levels(size["n"]))
    nodes = placed.join(languages.withColumnRenamed("lang", "_lang"), F.col("lang").eqNullSafe(F.col("_lang")))
    nodes = nodes.select("doc_id", "tree", (F.col("_at") - F.col("_first")).alias("pos"), "width", "digest")
    for k in range(manifest.language_levels + manifest.top_levels + 1):
        if k == manifest.language_levels:  # what is left of each language becomes a leaf of one tree
            nodes = nodes.withColumns({"tree": F.lit(0).cast("long"), "pos": F.col("tree"), "width": F.lit(size["n"])})
        _with_siblings(nodes).write.parquet(f"{path}/{k}")
        nodes = _parents(manifest.level(k))
    return manifest


def verify(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Check ``docs`` against a manifest: one row per document of the manifest.

    ``doc_id, leaf, subroot, root, proof_sha256`` are as written (digests as
    lowercase hexadecimal text, ``proof_sha256`` over all digests beside the
    path). ``folded_root`` is the root that follows from the document as it is in
    ``docs``, null if it is missing there, and ``verified`` tells whether that is
    the root. Where an id is repeated, a leaf is compared with an equal one, if any.
    """
    now = docs.select("doc_id", leaf_digest().alias("_now"))
    known = F.coalesce(F.col("doc_id").cast("string"), F.lit("-"))
    by_id = now.groupBy(known.alias("_id")).agg(F.min("_now").alias("_now"))
    same = now.select(known.alias("_id"), F.col("_now").alias("leaf"), F.lit(True).alias("_same")).distinct()
    proofs = manifest.proofs().withColumn("_id", known).join(same, ["_id", "leaf"], "left").join(by_id, "_id", "left")
    claimed = F.when(F.col("_same"), F.col("leaf")).otherwise(F.col("_now"))
    folded = F.aggregate(
        "steps", claimed, lambda at, step: hash_text(as_text(F.concat(step["left"], at, step["right"])))
    )
    beside = F.array_join(F.transform("steps", lambda step: as_text(F.concat(step["left"], step["right"]))), "")
    out = proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), folded.alias("_f"))
    return out.select(
        "doc_id",
        *(as_text(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")),
        "proof_sha256",
        as_text(F.col("_f")).alias("folded_root"),
        F.coalesce(F.col("_f") == F.col("root"), F.lit(False)).alias("verified"),
    )
