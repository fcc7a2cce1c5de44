"""Exact near-duplicate components of a corpus under Jaccard similarity of word shingles.

Two texts link when their shingle sets share at least ``threshold`` of their
union; a component is everything that links reach. No link is missed, and no
list of all pairs is made:

1. Every text becomes a set of shingle hashes. Equal sets are one set from here
   on, however many copies there are.
2. The sets are dealt out by shingle and the shingles of at least two sets are
   kept with their number of sets. A set whose other shingles already exceed the
   share it may differ by links with nothing and is done; most sets are.
3. Of each remaining set, the rarest shingles that a partner must share one of
   (its prefix) are marked.
4. Sets with the same smallest shingle form groups of bounded size. Links inside
   a group are found exactly, twice under different hashes, which joins nearly all
   that belongs together.
5. A matrix of shingles and groups leads every set to the groups of other
   components that hold a shingle of its prefix. A group's token union bounds the
   overlap with any of its members; only groups that could hold a partner are
   opened and compared member by member.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetspark.llm.components import connected_components, name_components
from facetspark.llm.overlaps import as_links, links_inside, overlaps
from facetspark.llm.words import mix, shingle_set
from facetspark.tables import new_output_dir

GROUP = 128  # sets compared with each other in one group, about
QUERIES = 1024  # sets compared with one group in one call, about
PASSES = 2
NO_ID = -1

_TOKEN_BYTES = 5  # of a hash, beside its bucket
SLICE = 1 << 22  # characters of text that are hashed together, about


def _pack(tokens: np.ndarray) -> bytes:
    return tokens.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_TOKEN_BYTES].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // _TOKEN_BYTES, 8), np.uint8)
    out[:, :_TOKEN_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, _TOKEN_BYTES)
    return out.view("<u8").ravel()


def _arrays(table: pa.Table | pa.RecordBatch, column: str, kind: type) -> np.ndarray:
    """The packed arrays of a column, one after the other."""
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def _slices(order_by: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each value of a sorted array with the places it takes."""
    edges = np.flatnonzero(np.diff(order_by)) + 1
    for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(order_by)], strict=True):
        if b > a:
            yield int(order_by[a]), slice(a, b)


def may_differ(n: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles of a set of size ``n`` a partner may lack."""
    return n - (percent * n + 99) // 100


def _in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE`` characters, so that memory does not grow with the texts."""
    for batch in batches:
        sizes = np.array([len(t.as_py() or "") for t in batch.column("text")], np.int64)
        edges = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE)) + 1
        for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(sizes)], strict=True):
            yield batch.slice(a, b - a)


_DEALT = "bucket int, doc_ids binary, sets binary, sizes binary, counts binary, tokens binary"


def _deal(batches: Iterator[pa.RecordBatch], width: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """For each batch one row per bucket of shingles, and one row with its documents."""
    for batch in _in_slices(batches):
        found = [shingle_set(text.as_py(), width) for text in batch.column("text")]
        size = np.array([len(s) for s in found], np.int32)
        # a set is known by the sum of its hashes, spread again
        name = mix(np.array([s.sum() for s in found], np.uint64) + size.astype(np.uint64)).view(np.int64)
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
        rows = [(int(ids[0]) % buckets if len(ids) else 0, ids, name, size, None, None)]
        first = np.unique(name, return_index=True)[1]
        first = first[size[first] > 0]
        if len(first):
            tokens = np.concatenate([found[i] for i in first])
            owner = np.repeat(np.arange(len(first)), size[first])
            bucket = (tokens % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket.astype(np.uint16) if buckets < 1 << 16 else bucket, kind="stable")
            tokens, owner = tokens[order] // np.uint64(buckets), owner[order]
            for b, at in _slices(bucket[order]):
                sets, counts = np.unique(owner[at], return_counts=True)
                sets = first[sets]
                rows.append((b, None, name[sets], size[sets], counts.astype(np.int32), _pack(tokens[at])))
        as_bytes = lambda x: x.tobytes() if isinstance(x, np.ndarray) else x
        columns = [[as_bytes(x) for x in c] for c in zip(*rows, strict=True)]
        kinds = [pa.int32()] + [pa.binary()] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
            ["bucket", "doc_ids", "sets", "sizes", "counts", "tokens"],
        )


_SHARED = "home int, doc_ids binary, sets binary, sizes binary, counts binary, tokens binary, held binary"


def _keep_shared(table: pa.Table, buckets: int) -> pa.Table:
    """Shingles of one bucket that several sets hold, dealt out by set; document rows pass through."""
    documents = table.filter(table.column("doc_ids").is_valid())
    parts = table.filter(table.column("tokens").is_valid())
    rows = [
        (-1, *(documents.column(c)[i].as_py() for c in ("doc_ids", "sets", "sizes")), None, None, None)
        for i in range(documents.num_rows)
    ]
    if parts.num_rows:
        bucket = np.uint64(parts.column("bucket")[0].as_py())
        sets, sizes = _arrays(parts, "sets", np.int64), _arrays(parts, "sizes", np.int32)
        counts = _arrays(parts, "counts", np.int32)
        tokens = _unpack(b"".join(parts.column("tokens").to_pylist()))
        # copies of one set came from several tasks
        first = np.zeros(len(sets), bool)
        first[np.unique(sets, return_index=True)[1]] = True
        owner = np.repeat(np.arange(len(sets), dtype=np.int32), counts)
        kept = first[owner]
        tokens, owner = tokens[kept], owner[kept]
        order = np.argsort(tokens)
        tokens, owner = tokens[order], owner[order]
        start = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
        held = np.repeat(runs := np.diff(np.append(start, len(tokens))), runs)
        shared = held > 1
        held = np.minimum(held, 255).astype(np.uint8)  # any order will do that all sets agree on
        tokens, owner, held = tokens[shared], owner[shared], held[shared]
        home = (sets % buckets).astype(np.int64)[owner]
        order = np.lexsort((owner, home))
        tokens, owner, held = tokens[order] * np.uint64(buckets) + bucket, owner[order], held[order]
        for h, at in _slices(home[order]):
            own, counts = np.unique(owner[at], return_counts=True)
            columns = (sets[own], sizes[own], counts.astype(np.int32), tokens[at], held[at])
            rows.append((h, None, *(c.tobytes() for c in columns)))
    columns = list(zip(*rows, strict=True)) or [()] * 7
    names = ["home", "doc_ids", "sets", "sizes", "counts", "tokens", "held"]
    kinds = [pa.int32()] + [pa.binary()] * 6
    return pa.table({n: pa.array(c, k) for n, c, k in zip(names, columns, kinds, strict=True)})


_OPEN = "id long, size int, tokens binary, prefix binary, keys array<long>"


def _mark_prefix(table: pa.Table, percent: int) -> pa.Table:
    """Sets that could still have a partner, with their shared shingles and the prefix among them."""
    sets, sizes = _arrays(table, "sets", np.int64), _arrays(table, "sizes", np.int32)
    owner = np.repeat(np.arange(len(sets)), _arrays(table, "counts", np.int32))
    names, first, same = np.unique(sets, return_index=True, return_inverse=True)
    sizes, owner = sizes[first].astype(np.int64), same[owner]
    tokens, held = _arrays(table, "tokens", np.uint64), _arrays(table, "held", np.uint8)
    shared = np.bincount(owner, minlength=len(names))
    prefix = may_differ(sizes, percent) + 1 - (sizes - shared)  # shingles of one set alone come first
    going = prefix > 0
    kept = going[owner]
    tokens, held, owner = tokens[kept], held[kept], owner[kept]
    order = np.lexsort((tokens, held, owner))
    tokens, owner = tokens[order], owner[order]
    rows: dict[str, list] = {"id": [], "size": [], "tokens": [], "prefix": [], "keys": []}
    for i, at in _slices(owner):
        own = tokens[at]
        rows["id"].append(int(names[i]))
        rows["size"].append(int(sizes[i]))
        rows["tokens"].append(np.sort(own).tobytes())
        rows["prefix"].append(own[: prefix[i]].tobytes())
        rows["keys"].append([int(mix(own + np.uint64(p)).min().view(np.int64)) for p in range(PASSES)])
    kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
    return pa.table({n: pa.array(c, k) for (n, c), k in zip(rows.items(), kinds, strict=True)})


def _sets(table: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    tokens = [np.frombuffer(t, np.uint64) for t in table.column("tokens").to_pylist()]
    return table.column("id").to_numpy(), table.column("size").to_numpy().astype(np.int64), tokens


def _links_inside(table: pa.Table, percent: int) -> pa.Table:
    """Each set of a group with its first linked set, comparing all of the group."""
    ids, sizes, tokens = _sets(table)
    return links_inside(ids, sizes, overlaps(tokens, tokens), percent)


def _links_across(members: pa.Table, queries: pa.Table, percent: int) -> pa.Table:
    """Open a group for the queries that its token union lets through."""
    links: tuple[list, list] = ([], [])
    if members.num_rows and queries.num_rows:
        ids, sizes, tokens = _sets(members)
        asked, asked_sizes, asked_tokens = _sets(queries)
        union = np.unique(np.concatenate(tokens))
        within = np.array([np.isin(t, union, assume_unique=True).sum() for t in asked_tokens])
        at = np.flatnonzero(100 * within >= percent * asked_sizes)
        common = overlaps(tokens, [asked_tokens[i] for i in at])
        linked = 100 * common >= percent * (asked_sizes[at][:, None] + sizes - common)
        component = members.column("component").to_numpy()
        for i, row in zip(at, linked, strict=True):
            partner = np.flatnonzero(row & (ids != asked[i]))
            one_each = partner[np.unique(component[partner], return_index=True)[1]]
            links[0].extend([int(asked[i])] * len(one_each))
            links[1].extend(ids[one_each].tolist())
    return as_links(*links)


def _grouped(sets: DataFrame, key: str) -> DataFrame:
    """``group`` and ``part``: sets with the same key, in parts of about ``GROUP``."""
    sizes = sets.groupBy(F.col(key).alias("group")).agg(F.ceil(F.count("*") / GROUP).alias("_parts"))
    return (
        sets.withColumnRenamed(key, "group")
        .join(sizes, "group")
        .withColumn("part", F.pmod(F.xxhash64("id", F.lit(key)), F.col("_parts")))
        .drop("_parts")
    )


def _links_by_matrix(sets: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Links between different components, from the shingle-group matrix."""
    sizes = components.groupBy("component").agg(F.count("*").alias("_n"))
    labels = components.join(sizes, "component").select("id", "component", "_n")
    known = (
        _grouped(sets.withColumn("key", F.col("keys")[0]), "key")
        .join(labels, "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
        # the smaller component asks the larger one, so that a large one is not compared with itself
        .withColumn("rank", F.struct(F.coalesce("_n", F.lit(1)).alias("n"), F.col("component").alias("c")))
        .drop("_n", "keys")
    )
    path = new_output_dir(sets.sparkSession, "similar-groups")
    known.write.parquet(path)
    known = sets.sparkSession.read.parquet(path)

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix = [np.frombuffer(p, np.int64) for p in batch.column("prefix").to_pylist()]
            at = np.repeat(np.arange(len(prefix)), [len(p) for p in prefix])
            rest = batch.select(["id", "size", "group", "rank"]).take(pa.array(at))
            token = pa.array(np.concatenate([np.zeros(0, np.int64), *prefix]))
            yield pa.RecordBatch.from_arrays([token, *rest.columns], ["token", *rest.schema.names])

    schema = "token long, id long, size int, group long, rank struct<n: long, c: long>"
    held = known.select("id", "size", "group", "rank", "prefix").mapInArrow(explode, schema)
    several = held.groupBy("token").agg(F.min("rank").alias("_low"), F.max("rank").alias("_high"))
    several = several.filter("_low < _high").select("token")
    matrix = held.join(several, "token", "left_semi").groupBy("token", "group").agg(F.max("rank").alias("top"))
    # a shingle leads to a group once, however many parts of it hold the shingle
    led = held.select("token", "id", "size", "rank").join(matrix, "token").filter(F.col("rank") < F.col("top"))
    parts = known.groupBy("group", "part").agg(
        F.max("rank").alias("top"), F.min("size").alias("least"), F.max("size").alias("most")
    )
    near = (100 * F.col("size") >= percent * F.col("least")) & (100 * F.col("most") >= percent * F.col("size"))
    asks = (
        led.select("id", "size", "rank", "group")
        .distinct()
        .join(parts, "group")
        .filter((F.col("rank") < F.col("top")) & near)
        .select("id", "group", "part")
    )
    loads = asks.groupBy("group", "part").agg(F.ceil(F.count("*") / QUERIES).alias("shares"))
    queries = (
        asks.join(loads, ["group", "part"])
        .withColumn("share", F.pmod(F.xxhash64("id"), F.col("shares")))
        .select("id", "group", "part", "share")
        .join(known.select("id", "size", "tokens"), "id")
    )
    members = known.join(loads, ["group", "part"]).withColumn("share", F.explode(F.sequence(F.lit(0), "shares")))
    members = members.filter("share < shares").select("group", "part", "share", "id", "size", "tokens", "component")
    by = ["group", "part", "share"]
    members = members.withColumn("share", F.col("share").cast("long"))
    return members.groupBy(*by).cogroup(queries.groupBy(*by)).applyInArrow(
        lambda m, q: _links_across(m, q, percent), "a long, b long"
    )


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document (``doc_id``, ``text``).

    ``component_id`` is the smallest id that links reach. A document without
    words has an empty set and is alone. Copies always share a component, rows
    that repeat an id are documents of their own, and a null id is taken as
    ``NO_ID``.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    path = new_output_dir(spark, "shared-shingles")
    (
        rows.mapInArrow(partial(_deal, width=width, buckets=buckets), _DEALT)
        .groupBy("bucket")
        .applyInArrow(lambda t: _keep_shared(t, buckets), _SHARED)
        .withColumn("documents", F.col("home") < 0)
        .write.partitionBy("documents")
        .parquet(path)
    )
    shared = spark.read.schema(_SHARED + ", documents boolean").parquet(path)
    open_path = new_output_dir(spark, "open-sets")
    (
        shared.filter("not documents")
        .groupBy("home")
        .applyInArrow(lambda t: _mark_prefix(t, percent), _OPEN)
        .write.parquet(open_path)
    )
    sets = spark.read.schema(_OPEN).parquet(open_path)

    links = None
    for p in range(PASSES):
        groups = _grouped(sets.select("id", "size", "tokens", F.col("keys")[p].alias(f"key{p}")), f"key{p}")
        found = groups.groupBy("group", "part").applyInArrow(lambda t: _links_inside(t, percent), "a long, b long")
        links = found if links is None else links.union(found)
    components = connected_components(links)
    rest = _links_by_matrix(sets, components, percent)
    known = components.select(F.col("id").alias("a"), F.col("component").alias("b"))
    components = connected_components(known.union(rest))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (("doc_ids", np.int64), ("sets", np.int64), ("sizes", np.int32))
            arrays = [pa.array(_arrays(batch, c, kind)) for c, kind in columns]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "id", "n"])

    listed = (
        shared.filter("documents")
        .select("doc_ids", "sets", "sizes")
        .mapInArrow(unpack, "doc_id long, id long, n int")
    )
    return name_components(listed, components)


def one_of_each(docs: DataFrame) -> DataFrame:
    """The row of ``docs`` with the smallest ``doc_id`` of each component; all columns stay.

    A null id counts as ``NO_ID``. Rows that share an id are told apart by their
    text; of rows that repeat both id and text one is left.
    """
    row = F.xxhash64("doc_id", "text")
    found = near_duplicates(docs.select(row.alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    ids = docs.select(row.alias("_row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("_id"))
    first = found.join(ids.distinct(), "_row").groupBy("component_id").agg(F.min(F.struct("_id", "_row")).alias("first"))
    kept = docs.withColumn("_row", row).join(first.select(F.col("first._row").alias("_row")), "_row", "left_semi")
    return kept.dropDuplicates(["_row", "doc_id", "text"]).drop("_row")
