"""Request attribute combinations counted in one-second buckets as events stream in.

Two chained streaming aggregations under one event-time watermark: the first
gathers the events of each request (all share the request's ``ts``), the
second counts every value combination of every statistic key per second.
Buckets are written to the sink once the watermark has passed them, so the
sink holds closed buckets only; state is checkpointed and a restarted query
resumes where it stopped. Events older than the watermark are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from facetspark.operators import logstats as ls

DEFAULT_WATERMARK = "6 hours"


def bucket_counts(
    events: DataFrame, keys: Sequence[Sequence[str]] = ls.DEFAULT_KEYS, watermark: str = DEFAULT_WATERMARK
) -> DataFrame:
    """``stat, bucket, vals, count`` from a (streaming or batch) table of request events."""
    ev = events.withColumn("ts", F.col("ts").cast("timestamp")).withWatermark("ts", watermark)
    per_request = ev.groupBy("request_id", "ts").agg(
        F.array_sort(F.collect_set(F.struct("name", "seq", "value"))).alias("nsv")
    )
    names = F.array_distinct(F.transform("nsv", lambda x: x["name"]))
    attrs = F.transform(
        names,
        lambda n: F.struct(
            n.alias("name"),
            F.transform(F.filter("nsv", lambda x: x["name"] == n), lambda x: x["value"]).alias("vals"),
        ),
    )
    requests = per_request.select("request_id", "ts", attrs.alias("attrs"))
    combos = ls.combinations(requests, keys)
    counted = combos.groupBy("stat", F.window("ts", "1 second").alias("w"), "vals").agg(F.count("*").alias("count"))
    return counted.select("stat", F.col("w.start").alias("bucket"), "vals", F.col("count").cast("long"))


def start_statistics_stream(
    events_stream: DataFrame,
    sink_path: str,
    checkpoint: str,
    keys: Sequence[Sequence[str]] = ls.DEFAULT_KEYS,
    watermark: str = DEFAULT_WATERMARK,
    processing_time: str | None = "1 second",
    available_now: bool = False,
) -> StreamingQuery:
    """Append closed one-second buckets to a Parquet table at ``sink_path``."""
    w = (
        bucket_counts(events_stream, keys, watermark)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()
