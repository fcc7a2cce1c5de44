"""From raw documents to packed training sequences.

Each stage takes what the one before it kept. Run as
``corpus_pipeline.run(spark, folder)``, where the folder holds
``documents.parquet`` and ``labels.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetspark.llm import near_duplicates, packing, quality, secret_scan, toxicity
from facetspark.llm.tokens import default_folder
from facetspark.tables import new_output_dir, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are likely abusive, by a model of the rated ones."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("grade"))
    model = toxicity.fit_severity(docs, labels)
    return docs.filter(~toxicity.is_toxic(docs["text"], model))


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are unlikely to be of use, by a model of the rated ones."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("grade"))
    model = quality.fit_quality(docs, labels)
    return docs.filter(quality.is_good(docs["text"], model))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that says nearly the same."""
    return near_duplicates.one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a mark; ``n_chars`` follows the new text."""
    text = docs.withColumn("text", secret_scan.masked(docs["text"]))
    return text.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), F.col("n_chars")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of what is left in training sequences; the ids stay with their places."""
    return packing.pack_documents(docs, os.path.join(default_folder(), "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn, each written to the shared folder and read again."""
    out = new_output_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{out}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
