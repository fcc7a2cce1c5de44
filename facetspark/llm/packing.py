"""Packing tokenised documents into training sequences of a fixed length.

Only the lengths decide which pieces share a sequence, and there are at most
``capacity`` different lengths. So the plan is made on a histogram: for the
longest open length, the exact complement is looked up among single lengths,
pairs and triples of lengths that are still available, and the combination is
used as many times as its scarcest length allows. What no combination fills
exactly goes to the best-fitting gap. The plan then meets the pieces again by
their number within their length. Each piece is numbered where it is encoded, so
its token ids are written once and never dealt out again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetspark.llm.tokens import byte_level_encoder
from facetspark.tables import new_output_dir

PIECES = "doc_id long, piece int, start long, length long, ids binary, number long"
SHARES = 4096  # tasks that encode and number pieces, at most; bounds the table of their counts


def cut(n: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of each piece: all full but the first, which takes the remainder."""
    first = n % capacity or min(n, capacity)
    return [(0, first)] + [(s, capacity) for s in range(first, n, capacity)]


def _encode(batches: Iterator[pa.RecordBatch], path: str, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    """The pieces of each text; ``number`` counts those of one length within the task."""
    encode, end = byte_level_encoder(path), np.uint32(end_id).tobytes()
    seen: Counter[int] = Counter()
    for batch in batches:
        rows: tuple[list, ...] = ([], [], [], [], [], [])
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids = encode(text.as_py()) + end
            for i, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                own = ids[4 * start : 4 * (start + length)]
                for column, value in zip(rows, (doc_id, i, start, length, own, seen[length]), strict=True):
                    column.append(value)
                seen[length] += 1
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(rows, kinds, strict=True)],
            ["doc_id", "piece", "start", "length", "ids", "number"],
        )


class _Lengths:
    """How many pieces of each length are left, with exact-sum lookups over one, two and three lengths."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = np.zeros(capacity + 1, np.int64)
        for length, n in counts.items():
            self.left[length] = n

    def take(self, lengths: tuple[int, ...], times: int) -> None:
        for length in lengths:
            self.left[length] -= times

    def times(self, lengths: tuple[int, ...]) -> int:
        """How often the combination can be used; a length may stand in it more than once."""
        return min(int(self.left[n]) // lengths.count(n) for n in lengths)

    def pair(self, gap: int) -> tuple[int, int] | None:
        """Two available lengths that sum to ``gap``, the longer one as long as possible."""
        if gap < 2:
            return None
        short = np.arange(1, gap // 2 + 1)
        fits = (self.left[short] > 0) & (self.left[gap - short] > 0)
        if gap % 2 == 0 and self.left[gap // 2] < 2:
            fits[-1] = False
        at = np.flatnonzero(fits)
        return (gap - int(short[at[0]]), int(short[at[0]])) if len(at) else None

    def complement(self, gap: int) -> tuple[int, ...] | None:
        """The fewest available lengths, three at most, that fill ``gap`` exactly."""
        if gap > 0 and self.left[gap]:
            return (gap,)
        if two := self.pair(gap):
            return two
        for long in np.flatnonzero(self.left[: max(gap - 1, 0)])[::-1].tolist():
            self.left[long] -= 1
            two = self.pair(gap - long)
            self.left[long] += 1
            if two:
                return (long, *two)
        return None

    def longest(self, most: int) -> int:
        at = np.flatnonzero(self.left[: most + 1])
        return int(at[-1]) if len(at) else 0


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths, none summing over ``capacity``, with how often each is used.

    Every piece of ``counts`` (length to number) is used once. The work depends
    on the number of different lengths, not on the number of pieces.
    """
    lengths, plan = _Lengths(counts, capacity), []
    while first := lengths.longest(capacity):
        lengths.left[first] -= 1
        rest = lengths.complement(capacity - first) if first < capacity else ()
        lengths.left[first] += 1
        if rest is None:  # nothing fills the gap exactly: the longest that fits, again and again
            rest, gap = (), capacity - first
            lengths.left[first] -= 1
            while gap and (n := lengths.longest(gap)):
                lengths.left[n] -= 1
                rest, gap = (*rest, n), gap - n
            for n in (first, *rest):
                lengths.left[n] += 1
        whole = (first, *rest)
        times = lengths.times(whole)
        lengths.take(whole, times)
        plan.append((whole, times))
    return plan


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """``(length, from, to, sequence, offset)``: pieces ``from <= number < to`` of a length go to
    sequences ``sequence``, ``sequence + 1``, ... at ``offset``."""
    used: dict[int, int] = {}
    out, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for n in lengths:
            at = used.get(n, 0)
            out.append((n, at, at + times, sequence, offset))
            used[n], offset = at + times, offset + n
        sequence += times
    return out


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Cut documents (``doc_id``, ``text``) into pieces and place each in a sequence.

    A document is its token ids followed by ``end_id``; only one longer than
    ``capacity`` is cut. Returns ``doc_id, piece, start, length, ids,
    sequence_id, offset``, where ``ids`` are the piece's own token ids as packed
    little-endian unsigned 32-bit integers: those of one ``sequence_id`` in order
    of ``offset`` are the training sequence. A null or empty text is the single
    token ``end_id``; rows that repeat an id, or have none, are packed like all
    others. An empty table gives no rows.

    Texts are encoded once: the pieces are written to the shared folder, since
    both the histogram and the placing read them.
    """
    spark = docs.sparkSession
    path = new_output_dir(spark, "pieces")
    (
        docs.select(F.col("doc_id").cast("long"), "text")
        .coalesce(SHARES)
        .mapInArrow(partial(_encode, path=vocabulary, end_id=end_id, capacity=capacity), PIECES)
        .withColumn("share", F.spark_partition_id())
        .write.parquet(path)
    )
    pieces = spark.read.parquet(path)
    # at most capacity * SHARES rows, whatever the input
    counted = pieces.groupBy("length", "share").agg(F.count("*").alias("n")).toArrow()
    length, share, n = (counted.column(c).to_numpy() for c in ("length", "share", "n"))
    sizes = np.zeros((capacity + 1, int(share.max(initial=0)) + 1), np.int64)
    sizes[length, share] = n
    bases = np.cumsum(sizes, axis=1) - sizes  # number of the first piece of each length in each share
    totals = sizes.sum(axis=1)
    slots: dict[int, list] = {}
    for size, *rest in _slots(plan_sequences({int(i): int(totals[i]) for i in np.flatnonzero(totals)}, capacity)):
        slots.setdefault(size, []).append(rest)
    arrays = {size: np.array(s, np.int64).T for size, s in slots.items()}

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, share: pd.Series, number: pd.Series) -> pd.DataFrame:
        lengths = length.to_numpy()
        numbers = bases[lengths, share.to_numpy()] + number.to_numpy()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for size in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == size)
            first, _, to, start = arrays[size]
            k = np.searchsorted(first, numbers[rows], "right") - 1
            sequence[rows], offset[rows] = to[k] + numbers[rows] - first[k], start[k]
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    placed = pieces.withColumn("place", place("length", "share", "number"))
    return placed.select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset")
