"""Reading the input tables and locating the job output folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# The input tables of a catalogue search deployment.
TABLE_NAMES = (
    "record_changes",
    "record_fields",
    "xml_uploads",
    "search_log",
    "request_attrs",
    "peer_counts",
    "response_log",
    "schema_rules",
    "field_weights",
)


def use_utc(spark: SparkSession) -> None:
    """Calendar buckets and ISO 8601 parsing are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet`` (or a folder of parts)."""
    use_utc(spark)
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def output_root(spark: SparkSession) -> str:
    """The shared folder where jobs write their tables.

    It is the session's checkpoint directory (``spark.checkpoint.dir``), which
    on a cluster names storage every executor can reach. The library never
    picks a folder of its own.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
        )
    return root


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under :func:`output_root`."""
    return os.path.join(output_root(spark), "facetspark", f"{job}-{uuid.uuid4().hex[:12]}")
