"""Nearest vectors by cosine, visiting hash buckets in order of estimated success.

Several tables hash every vector by Gaussian (2-stable) projections cut into
slots. For a query, each bucket's chance to hold a vector of a given nearness
follows from how the projections of two such vectors are related; buckets are
visited in that order until the chances add up to the wanted success. Whatever
lies in a visited bucket is compared exactly with the query.

The nearer the neighbours that matter, the fewer buckets hold them. Where even
the nearest vectors are almost at right angles, as with unstructured data of
many dimensions, most buckets have to be visited.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import erf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetspark.functions.ordering import top_n_per_group

CELL = 4096  # indexed vectors and queries compared in one call, about

_normal = np.vectorize(lambda x: 0.5 * (1 + erf(x / 2**0.5)))


@dataclass(frozen=True)
class Tables:
    """``success`` is the chance to visit the bucket of a vector whose cosine is ``nearness``,
    per table; with two tables a neighbour is missed when both miss it."""

    tables: int = 2
    projections: int = 3
    width: float = 1.0
    slots: int = 4  # the outermost ones take the tails
    nearness: float = 0.4
    success: float = 0.8

    def lines(self, dims: int) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(29)
        n = self.tables * self.projections
        return rng.standard_normal((dims, n)), rng.uniform(-self.width / 2, self.width / 2, n)

    def place(self, unit: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        lines, shift = self.lines(unit.shape[1])
        slot = np.floor((unit @ lines + shift) / self.width).astype(int) + self.slots // 2
        slot = np.clip(slot, 0, self.slots - 1).reshape(len(unit), self.tables, self.projections)
        return slot @ self.slots ** np.arange(self.projections)

    def visit(self, unit: np.ndarray, held: np.ndarray, least: int) -> Iterator[tuple[int, int, np.ndarray]]:
        """``(row, table, buckets)`` with the buckets to visit, likeliest first.

        ``held`` is the number of vectors by table and bucket. Visits go on until
        ``least`` vectors are met, or all there are.
        """
        lines, shift = self.lines(unit.shape[1])
        edges = (np.arange(1, self.slots) - self.slots // 2) * self.width
        spread = (1 - self.nearness**2) ** 0.5
        mean = self.nearness * (unit @ lines)
        below = _normal((edges - shift[:, None] - mean[:, :, None]) / spread)
        ends = np.zeros((*mean.shape, 1))
        chance = np.diff(np.concatenate([ends, below, ends + 1], axis=2), axis=2)
        chance = chance.reshape(len(unit), self.tables, self.projections, self.slots)
        for row, tables in enumerate(chance):
            for table, slots in enumerate(tables):
                joint = np.ones(1)
                for s in slots:  # the first projection is the lowest digit of the bucket
                    joint = np.multiply.outer(s, joint).ravel()
                order = np.argsort(-joint, kind="stable")
                likely = np.searchsorted(np.cumsum(joint[order]), self.success)
                enough = np.searchsorted(np.cumsum(held[table][order]), least)
                yield row, table, order[: int(max(likely, enough)) + 1]


def _vectors(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    column = table.column("vector")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1)[:, None]


_CELLS = "cell long, part int, share int, id long, vector array<double>"
_FOUND = "query_id long, vec_id long, score double"


def _nearest(index: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest of the indexed vectors for each query, scored pair by pair."""
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if index.num_rows and queries.num_rows:
        ids, x, asked, q = index["id"].to_numpy(), _vectors(index), queries["id"].to_numpy(), _vectors(queries)
        close = _unit(q) @ _unit(x).T
        close[asked[:, None] == ids] = -2
        size = np.sqrt((x * x).sum(1))
        for i, row in enumerate(close):
            least = np.partition(row, -k)[-k] if len(row) > k else -1.5
            at = np.flatnonzero((row >= least - 1e-9) & (row > -1.5))  # ties beyond rounding are settled below
            score = (x[at] * q[i]).sum(1) / (size[at] * np.sqrt((q[i] * q[i]).sum()))
            best = np.lexsort((ids[at], -score))[:k]
            out.append((np.full(len(best), asked[i]), ids[at][best], score[best]))
    columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [[], [], []]
    kinds = (pa.int64(), pa.int64(), pa.float64())
    names = ("query_id", "vec_id", "score")
    return pa.table({n: pa.array(c, t) for n, c, t in zip(names, columns, kinds, strict=True)})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, tables: Tables = Tables()) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest vectors found for each query.

    Both inputs have ``vec_id`` and ``embedding``. A query never finds its own
    id. Nulls, zero vectors and vectors with null or non-finite components take
    no part; equal scores go to the smaller id, and a repeated id counts once.
    A query gets fewer than ``k`` rows only if there are no more other vectors.
    All vectors must have one length.
    """

    def usable(df: DataFrame) -> DataFrame:
        v = F.col("embedding").cast("array<double>")
        finite = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        rows = df.select(F.col("vec_id").cast("long").alias("id"), v.alias("vector"))
        return rows.filter(finite & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull())

    # of equal vectors only the smallest ids can be among the nearest, one of them perhaps the query itself
    distinct = usable(vectors).dropDuplicates(["id"])
    indexed = top_n_per_group(distinct, ["vector"], [F.col("id")], k + 1, "_copy").drop("_copy")
    buckets = tables.slots**tables.projections

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            cells = tables.place(_unit(_vectors(batch))) + np.arange(tables.tables) * buckets
            rows = batch.take(pa.array(np.repeat(np.arange(batch.num_rows), tables.tables)))
            yield pa.RecordBatch.from_arrays([pa.array(cells.ravel()), *rows.columns], ["cell", "id", "vector"])

    placed = indexed.select("id", "vector").mapInArrow(place, "cell long, id long, vector array<double>")
    # one row per bucket, of which there is a fixed number
    counts = dict(map(tuple, placed.groupBy("cell").count().collect()))
    parts = {cell: -(-n // CELL) for cell, n in counts.items()}
    held = np.array([counts.get(c, 0) for c in range(tables.tables * buckets)]).reshape(tables.tables, buckets)
    asked = usable(queries).dropDuplicates(["id"])
    shares = -(-asked.count() // CELL) or 1

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            at, cells, part = [], [], []
            # one more than wanted, as the query itself may be among them
            for row, table, visited in tables.visit(_unit(_vectors(batch)), held, k + 1):
                for cell in (visited + table * buckets).tolist():
                    for p in range(parts.get(cell, 0)):
                        at.append(row)
                        cells.append(cell)
                        part.append(p)
            rows = batch.take(pa.array(at, pa.int64()))
            share = pa.array((rows.column(0).to_numpy() * 0x9E3779B1 >> 20) % shares, pa.int32())
            columns = [pa.array(cells, pa.int64()), pa.array(part, pa.int32()), share, *rows.columns]
            yield pa.RecordBatch.from_arrays(columns, ["cell", "part", "share", "id", "vector"])

    sizes = F.create_map(*[F.lit(x) for pair in parts.items() for x in pair]) if parts else F.create_map()
    by = ["cell", "part", "share"]
    index = (
        placed.withColumn("part", F.pmod(F.xxhash64("id"), F.element_at(sizes, F.col("cell"))).cast("int"))
        if parts
        else placed.withColumn("part", F.lit(0))
    ).withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    found = (
        index.groupBy(*by)
        .cogroup(asked.select("id", "vector").mapInArrow(visit, _CELLS).groupBy(*by))
        .applyInArrow(lambda x, q: _nearest(x, q, k), _FOUND)
    )
    best = top_n_per_group(
        found.distinct(), ["query_id"], [F.col("score").desc(), F.col("vec_id")], k, "rank"
    )
    return best.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
