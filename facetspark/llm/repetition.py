"""Periodic runs of words: stretches that say the same thing over and over.

A run is a stretch of consecutive words with a smallest period that it repeats at
least ``times`` times, over at least ``shortest`` words, and that no neighbouring
word extends. All runs of a text are found, however long the text or the period:

1. The words of a slice of documents are sorted as suffixes, by doubling, together
   with the length that neighbours in that order have in common (the enhanced
   suffix array). Words of different documents always differ, so nothing crosses
   from one document to the next.
2. Every interval of suffixes with a common prefix of ``depth`` words splits in two
   where that depth is reached. For each suffix of the smaller side, the suffixes
   ``depth`` words before and after it are looked up in the inverse array: one on
   the other side means that two equal blocks of ``depth`` words stand next to each
   other and a different word follows. Each run ends in just one such square of its
   period.
3. The square is rotated to the left as far as the words allow. Squares of several
   periods with the same extent are one run, of the smallest period.

A word is a run of bytes other than ASCII white space, compared byte for byte.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE = 1 << 18  # words that are sorted together, about; a longer text is sorted alone

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The suffixes in order, the place of each, and ranks of their first 1, 2, 4 ... words.

    The last word of each document must occur nowhere else.
    """
    order = np.argsort(words, kind="stable")
    key, at = words[order], np.arange(len(words))
    rank = np.empty(len(words), np.int32 if len(words) < 1 << 31 else np.int64)
    reach, levels = 0, []
    while True:
        new = np.ones(len(at), bool)
        new[1:] = key[1:] != key[:-1]
        if reach:
            rank = rank.copy()
        rank[order[at]] = np.maximum.accumulate(np.where(new, at, 0))
        levels.append(rank)
        alone = new & np.append(new[1:], True)
        at = at[~alone]  # places whose suffixes are not told apart yet
        if not len(at):
            return order, rank, levels
        reach = max(1, 2 * reach)
        here = order[at]
        key = rank[here].astype(np.int64) * len(words) + rank[here + reach]
        by = np.argsort(key)
        order[at], key = here[by], key[by]


def _common_prefixes(order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """How many first words each suffix shares with the one before it in order."""
    at = 1 + np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]])
    a, b = order[at - 1], order[at]
    start = a.copy()
    for k in range(len(levels) - 1, -1, -1):
        step = (levels[k][a] == levels[k][b]) * (1 << k)
        a, b = a + step, b + step
    common = np.zeros(len(order) + 1, np.int64)
    common[at] = a - start
    return common


def _nearest_below(common: np.ndarray, at: np.ndarray, step: int) -> np.ndarray:
    """For each place the nearest one on a side with a smaller value (on the left: or an equal one)."""
    near = np.arange(len(common)) + step
    going = at
    while len(going):
        there = common[near[going]]
        going = going[there >= common[going] if step > 0 else there > common[going]]
        near[going] = near[near[going]]
    return near[at]


def _squares(order: np.ndarray, place: np.ndarray, common: np.ndarray, times: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of each square that the next word does not continue."""
    at = np.flatnonzero(common)
    low, high = _nearest_below(common, at, -1), _nearest_below(common, at, 1)
    many = high - low >= times  # a run has at least so many suffixes here
    at, low, high = at[many], low[many], high[many]
    left = at - low <= high - at
    size = np.where(left, at - low, high - at)
    node = np.repeat(np.arange(len(at)), size)
    first = np.where(left, low, at) - (np.cumsum(size) - size)
    suffix, depth = order[first[node] + np.arange(len(node))], common[at][node]
    other_low, other_high = np.where(left, at, low)[node], np.where(left, high, at)[node]
    found = []
    for start, other in ((suffix, suffix + depth), (suffix - depth, suffix - depth)):
        to = place[np.maximum(other, 0)]
        hit = (other >= 0) & (to >= other_low) & (to < other_high)
        found.append((start[hit], depth[hit]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def find_runs(words: np.ndarray, times: int = 4, shortest: int = 6) -> np.ndarray:
    """``start, length, period`` of all runs, in order of start and period.

    ``words`` are whole numbers; the last one must occur nowhere else.
    """
    if len(words) < 2:
        return np.zeros((0, 3), np.int64)
    order, place, levels = _suffix_order(words)
    start, period = _squares(order, place, _common_prefixes(order, levels), times)
    end = start + 2 * period
    for k in range(len(levels) - 1, -1, -1):  # rotate to the left in halving steps
        before = start - (1 << k)
        same = levels[k][np.maximum(before, 0)] == levels[k][np.maximum(before, 0) + period]
        start = np.where(same & (before >= 0), before, start)
    runs = np.stack([start, end - start, period], axis=1)[end - start >= np.maximum(shortest, times * period)]
    runs = runs[np.lexsort(runs.T[[2, 1, 0]])]
    smallest = np.ones(len(runs), bool)
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _slices(texts: Iterator[str | None]) -> Iterator[list[list[bytes]]]:
    """The words of each text, in lists of about ``SLICE`` words."""
    held, size = [], 0
    for text in texts:
        words = (text or "").encode("utf-8", "replace").split()
        if held and size + len(words) > SLICE:
            yield held
            held, size = [], 0
        held.append(words)
        size += len(words) + 1
    if held:
        yield held


def _runs_of(texts: list[list[bytes]], times: int, shortest: int) -> Iterator[tuple[np.ndarray, bytes]]:
    """The runs of each text, numbered from its first word, and the text without their repeats."""
    number = defaultdict(count().__next__)
    length = np.array([len(t) for t in texts])
    first = np.cumsum(length + 1) - length - 1
    words = np.empty(int(length.sum()) + len(texts), np.int64)
    for t, a in zip(texts, first.tolist(), strict=True):
        words[a : a + len(t)] = np.fromiter(map(number.__getitem__, t), np.int64, len(t))
    words[first + length] = len(number)
    words += np.repeat(np.arange(len(texts)), length + 1) * (len(number) + 1)
    runs = find_runs(words, times, shortest)
    bounds = np.searchsorted(runs[:, 0], np.append(first, len(words)))
    for k, t in enumerate(texts):
        own = runs[bounds[k] : bounds[k + 1]] - [first[k], 0, 0]
        if len(own):
            change = np.zeros(len(t) + 1, np.int64)
            np.add.at(change, own[:, 0] + own[:, 2], 1)
            np.add.at(change, own[:, 0] + own[:, 1], -1)
            t = [t[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
        yield own, b" ".join(t)


def repeated_runs(docs: DataFrame, times: int = 4, shortest: int = 6) -> DataFrame:
    """``doc_id, runs, collapsed`` of every document (``doc_id``, ``text``).

    ``runs`` are structs of ``start`` (word number from 0), ``length`` and
    ``period`` in order of start and period; ``collapsed`` has the words that are
    left when each run keeps only its first period, joined by one space. A text that
    is null or has no words has no runs and collapses to the empty string. Every
    row is answered by itself, so repeated and null ids are kept as they are.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in _slices(t.as_py() for t in batch.column("text")):
                runs, collapsed = zip(*_runs_of(texts, times, shortest), strict=True)
                ends = np.cumsum([0, *map(len, runs)])
                flat = np.concatenate(runs)
                structs = pa.StructArray.from_arrays([pa.array(c) for c in flat.T.copy()], fields=list(_RUN))
                listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), structs)
                text = pa.array(collapsed, pa.binary()).cast(pa.string())
                ids = batch.column("doc_id").slice(done, len(texts))
                done += len(texts)
                yield pa.RecordBatch.from_arrays([ids, listed, text], ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    run = "struct<start: bigint, length: bigint, period: bigint>"
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, runs array<{run}>, collapsed string")


def describe_runs(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the one that repeats most often, and digests of all.

    ``start, length, period, exponent_milli`` are of the run with the largest
    ratio of length to period (then the smallest start, then the smallest period), null without runs.
    """
    ranked = F.transform(
        "runs", lambda r: F.struct((r["length"] / r["period"]).alias("ratio"), -r["start"], -r["period"], r["length"])
    )
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    best = found.select("doc_id", "runs", "collapsed", F.array_max(ranked).alias("best"))
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.col2")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.col3")).alias("period"),
        F.expr("1000 * best.length div -best.col3").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
