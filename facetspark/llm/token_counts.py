"""Token counts per document, each distinct content encoded once and remembered in a table.

The cache table has one row per content and vocabulary: the digest of the
text, the digest of the vocabulary file and the count. Documents are joined to
it by digest, so a second run over the same or overlapping documents encodes
only what is new, and another vocabulary never reads these counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetspark.llm.tokens import byte_level_encoder

CACHE = "content binary, tokenizer string, n_tokens long"


def tokenizer_digest(path: str) -> str:
    """Names a vocabulary by its content, so a changed file never meets old counts."""
    with open(path, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()


def _count(batches: Iterator[pa.RecordBatch], path: str, tokenizer: str) -> Iterator[pa.RecordBatch]:
    encode = byte_level_encoder(path)
    for batch in batches:
        counts = [len(encode(text.as_py())) // 4 for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).cast(pa.binary()),
                pa.array([tokenizer] * len(counts), pa.string()),
                pa.array(counts, pa.int64()),
            ],
            ["content", "tokenizer", "n_tokens"],
        )


def _read_cache(docs: DataFrame, cache_dir: str, tokenizer: str) -> DataFrame | None:
    """Stored counts of one vocabulary; None before the first run. Two runs at once may both
    have stored a text, always with the same count."""
    try:
        cache = docs.sparkSession.read.schema(CACHE).parquet(cache_dir)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return cache.filter(F.col("tokenizer") == tokenizer).select("content", "n_tokens").distinct()


def count_tokens(docs: DataFrame, vocabulary: str, cache_dir: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every document (``doc_id``, ``text``).

    A null text counts as an empty one, with no bytes and no tokens. Rows that
    repeat a text or an id each get their row. ``cache_dir`` is a folder that
    all executors reach; it is made on first use and only ever appended to.
    """
    tokenizer = tokenizer_digest(vocabulary)
    text = F.coalesce(F.col("text"), F.lit(""))
    content = F.unhex(F.sha2(text, 256))
    texts = docs.select(content.alias("content"), text.alias("text"))
    known = _read_cache(docs, cache_dir, tokenizer)
    if known is not None:
        texts = texts.join(known.select("content"), "content", "left_anti")
    # copies meet in the map-side aggregation first, so a text copied many times is sent once a task
    misses = texts.groupBy("content").agg(F.first("text").alias("text"))
    misses.mapInArrow(partial(_count, path=vocabulary, tokenizer=tokenizer), CACHE).write.mode("append").parquet(
        cache_dir
    )
    counts = _read_cache(docs, cache_dir, tokenizer)
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        content.alias("content"),
    )
    return sized.join(counts, "content").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
