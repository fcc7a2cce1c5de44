"""The operators applied to whole tables below one folder; long ids and texts are given as digests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetspark.llm import (
    bpe_codec,
    language,
    near_duplicates,
    neighbours,
    packing,
    quality,
    secret_scan,
    sketch_duplicates,
    token_counts,
    toxicity,
)
from facetspark.llm.tokens import default_folder
from facetspark.tables import new_output_dir, read_table


def near_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents say nearly the same, as components of linked documents."""
    return near_duplicates.near_duplicates(read_table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens, with a checksum of its ids."""
    vocabulary = os.path.join(default_folder(), "byte_bpe_50k.json")
    packed = packing.pack_documents(read_table(spark, base_dir, "documents"), vocabulary)
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of each document, with a cache of counts that this run starts anew."""
    vocabulary = os.path.join(default_folder(), "byte_bpe_50k.json")
    cache = new_output_dir(spark, "token-counts")
    return token_counts.count_tokens(read_table(spark, base_dir, "documents"), vocabulary, cache)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where credentials stand in each document."""
    return secret_scan.scan_secrets(read_table(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The expected grade of each document, learnt from the rated ones."""
    docs, labels = (read_table(spark, base_dir, t) for t in ("documents", "labels"))
    model = quality.fit_quality(docs, labels.select("doc_id", F.col("quality").alias("grade")))
    return quality.rate_quality(docs, model)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document, learnt from those that name one and are not held out."""
    return language.identify_languages(read_table(spark, base_dir, "documents"))


def document_encodings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of the token ids of each document and of the text they decode to."""
    vocabulary = os.path.join(default_folder(), "word_bpe_49k.json")
    return bpe_codec.encoding_digests(read_table(spark, base_dir, "documents"), vocabulary)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all others."""
    vectors = read_table(spark, base_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The expected severity of each document, learnt from the rated ones."""
    docs, labels = (read_table(spark, base_dir, t) for t in ("documents", "labels"))
    model = toxicity.fit_severity(docs, labels.select("doc_id", F.col("toxic").alias("grade")))
    return toxicity.rate_severity(docs, model)


def sketched_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents use nearly the same pairs of words, and the one to keep of each group."""
    return sketch_duplicates.similar_documents(read_table(spark, base_dir, "documents"))
