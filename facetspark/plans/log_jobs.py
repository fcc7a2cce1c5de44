"""Search-log jobs: clause labels, request records, combination counts and calendar statistics.

Counts are exact. Bucket counts are kept at second grain and every coarser
view (rollup, compaction, ranges, merges with another node) is computed from
them, so one written table serves all reads.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetspark.functions.ordering import top_n_per_group
from facetspark.operators import logstats as ls
from facetspark.tables import new_output_dir, read_table

DEFAULT_T0 = (2024, 1)
DEFAULT_T1 = (2024, 3)
TOP_N = 100


def _combos(spark: SparkSession, base_dir: str, keys: Sequence[Sequence[str]] = ls.DEFAULT_KEYS) -> DataFrame:
    events = read_table(spark, base_dir, "request_attrs")
    return ls.combinations(ls.log_requests(events), keys)


def log_clauses(spark: SparkSession, base_dir: str) -> DataFrame:
    """``request_id, pos, label``: one normalised label per logged clause, filters first."""
    return ls.log_clauses(read_table(spark, base_dir, "search_log"))


def log_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """``request_id, ts, attrs``: logged name/value events gathered per request."""
    return ls.log_requests(read_table(spark, base_dir, "request_attrs"))


def stat_combinations(
    spark: SparkSession, base_dir: str, keys: Sequence[Sequence[str]] = ls.DEFAULT_KEYS
) -> DataFrame:
    """``stat, vals, count``: cross products of each request's values per statistic key."""
    return ls.stat_combinations(_combos(spark, base_dir, keys))


def stat_top(
    spark: SparkSession,
    base_dir: str,
    stat: str | None = None,
    keys: Sequence[Sequence[str]] = ls.DEFAULT_KEYS,
    n: int = TOP_N,
) -> DataFrame:
    """``stat, rank, vals, count``: the ``n`` most frequent combinations per key (or of one key)."""
    ls.check_stat(keys, stat)
    counts = ls.stat_combinations(_combos(spark, base_dir, keys))
    if stat is not None:
        counts = counts.filter(F.col("stat") == stat)
    return ls.top_per_stat(counts, n)


def stat_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """``stat, grain, bucket, vals, count`` for every calendar grain and overall."""
    return ls.rollup(ls.second_counts(_combos(spark, base_dir)))


def stat_compact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compacted bucket counts: only the two newest buckets per parent keep finer detail."""
    return ls.compact(ls.second_counts(_combos(spark, base_dir)))


def stat_range(
    spark: SparkSession,
    base_dir: str,
    t0: Sequence[int] | None = DEFAULT_T0,
    t1: Sequence[int] | None = DEFAULT_T1,
    n: int = TOP_N,
) -> DataFrame:
    """Top ``n`` combinations per stat between two calendar prefixes, read from compacted counts."""
    compacted = ls.compact(ls.second_counts(_combos(spark, base_dir)))
    rows = ls.range_rows(compacted, t0, t1)
    counts = rows.groupBy("stat", "vals").agg(F.sum("count").alias("count"))
    return ls.top_per_stat(counts, n)


def peer_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "peer_counts").select(
        "stat", "grain", F.col("bucket").cast("timestamp").alias("bucket"), "vals", "count"
    )


def stat_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compacted local counts plus another node's counts; coarse on either side stays coarse."""
    local = ls.compact(ls.second_counts(_combos(spark, base_dir)))
    return ls.merge(local, peer_counts(spark, base_dir))


def stat_custom_measure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mergeable measures (n, first_ts, last_ts, n_requests) per day and month bucket."""
    return ls.custom_measures(_combos(spark, base_dir))


def merge_peer_statistics(spark: SparkSession, base_dir: str, out_dir: str | None = None, n: int = TOP_N) -> DataFrame:
    """Local second-grain counts merged with a peer's counts; the combined top ``n`` per stat.

    The merged bucket counts are written; the top list is read from them.
    Neither input is changed.
    """
    out = out_dir or new_output_dir(spark, "merge_peer_statistics")
    local = ls.second_counts(_combos(spark, base_dir)).withColumn("grain", F.lit("second"))
    merged = ls.merge(local, peer_counts(spark, base_dir))
    path = os.path.join(out, "merged_counts")
    merged.write.mode("overwrite").partitionBy("grain").parquet(path)
    back = spark.read.parquet(path)
    totals = back.groupBy("stat", "vals").agg(F.sum("count").alias("count"))
    return ls.top_per_stat(totals, n)


def search_log_statistics(spark: SparkSession, base_dir: str, out_dir: str | None = None, n: int = TOP_N) -> DataFrame:
    """Clause-label counts per second bucket (written by day); top ``n`` labels per collection."""
    out = out_dir or new_output_dir(spark, "search_log_statistics")
    log = read_table(spark, base_dir, "search_log")
    labels = ls.log_clauses(log, carry=("collection", "ts"))
    seconds = labels.groupBy(
        "collection", F.date_trunc("second", F.col("ts")).alias("bucket"), "label"
    ).agg(F.count("*").alias("count"))
    path = os.path.join(out, "clause_counts")
    # days are gathered for writing, and a day too large for one task is split
    by_day = seconds.withColumn("day", F.to_date("bucket")).hint("rebalance", "day")
    by_day.write.mode("overwrite").partitionBy("day").parquet(path)
    back = spark.read.parquet(path)
    totals = back.groupBy("collection", "label").agg(F.sum("count").alias("count"))
    top = top_n_per_group(totals, ["collection"], [F.col("count").desc(), F.col("label").asc()], n)
    return top.select("collection", F.col("rank").cast("int"), "label", F.col("count").cast("long"))


def approx_top_clauses(spark: SparkSession, base_dir: str, error: float = 0.001) -> DataFrame:
    """Frequent clause values per calendar month within a stated error.

    Per month with ``N`` clause events, reports every value whose count is at
    least ``error * N``; reported counts are exact (so within ``error * N`` of
    the truth), every value of at least ``2 * error * N`` is present and at
    most ``1 / error`` values are reported per month. Counting is a partial
    (map-side) aggregation keyed by month and value, so a value logged by a
    third of all requests is one partial row per map task.
    """
    events = read_table(spark, base_dir, "request_attrs").filter(F.col("name") == "clause")
    e = events.select(F.date_trunc("month", F.col("ts").cast("timestamp")).alias("month"), "value")
    counts = e.groupBy("month", "value").agg(F.count("*").alias("count"))
    totals = e.groupBy("month").agg(F.count("*").alias("n"))
    kept = counts.join(F.broadcast(totals), "month").filter(F.col("count") >= F.lit(error) * F.col("n"))
    return kept.select("month", "value", F.col("count").cast("long"))


# ---------------------------------------------------------------- DuckDB statements of the defaults

_LABELS = """
cl AS (
  SELECT request_id, collection, ts, unnest(range(len(filters) + len(clauses))) AS pos,
         unnest(filters || clauses) AS c
  FROM search_log
),
lab AS (
  SELECT request_id, collection, ts, CAST(pos AS INTEGER) AS pos,
         CASE WHEN c.field IS NULL THEN lower(c.term)
              ELSE concat_ws(' ', c.field,
                     CASE WHEN c.modifier IS NOT NULL THEN c.relation || '/' || c.modifier ELSE c.relation END,
                     CASE WHEN contains(lower(c.term), ' ') THEN '"' || lower(c.term) || '"' ELSE lower(c.term) END)
         END AS label
  FROM cl
)"""
LOG_CLAUSES_SQL = f"WITH {_LABELS} SELECT request_id, pos, label FROM lab"
SEARCH_LOG_STATISTICS_SQL = f"""WITH {_LABELS},
c AS (SELECT collection, label, count(*) AS count FROM lab GROUP BY collection, label)
SELECT collection, CAST(row_number() OVER (PARTITION BY collection ORDER BY count DESC, label) AS INTEGER) AS rank,
       label, count FROM c QUALIFY rank <= 100"""
LOG_REQUESTS_SQL = """WITH ev AS (SELECT DISTINCT * FROM request_attrs),
per AS (SELECT request_id, name, list(value ORDER BY seq) AS vals, min(ts) AS ts FROM ev GROUP BY request_id, name)
SELECT request_id, min(ts) AS ts, list(struct_pack(name := name, vals := vals) ORDER BY name) AS attrs
FROM per GROUP BY request_id"""
_COMBOS = """ev AS (SELECT DISTINCT * FROM request_attrs),
req AS (SELECT request_id, min(ts) AS ts FROM ev GROUP BY request_id),
c1 AS (SELECT request_id, 'clause' AS stat, [value] AS vals FROM ev WHERE name = 'clause'),
c2 AS (SELECT a.request_id, 'collection|format' AS stat, [a.value, b.value] AS vals
       FROM ev a JOIN ev b ON a.request_id = b.request_id WHERE a.name = 'collection' AND b.name = 'format'),
combos AS (SELECT c.request_id, c.stat, c.vals, r.ts FROM (SELECT * FROM c1 UNION ALL SELECT * FROM c2) c
           JOIN req r USING (request_id))"""
STAT_COMBINATIONS_SQL = f"WITH {_COMBOS} SELECT stat, vals, count(*) AS count FROM combos GROUP BY stat, vals"
STAT_TOP_SQL = f"""WITH {_COMBOS},
c AS (SELECT stat, vals, count(*) AS count FROM combos GROUP BY stat, vals)
SELECT stat, CAST(row_number() OVER (PARTITION BY stat ORDER BY count DESC, vals) AS INTEGER) AS rank, vals, count
FROM c QUALIFY rank <= 100"""
STAT_ROLLUP_SQL = f"""WITH {_COMBOS},
g AS (SELECT unnest(['second', 'minute', 'hour', 'day', 'month', 'year']) AS grain)
SELECT stat, grain, date_trunc(grain, ts) AS bucket, vals, count(*) AS count FROM combos, g GROUP BY ALL
UNION ALL
SELECT stat, 'all' AS grain, NULL AS bucket, vals, count(*) AS count FROM combos GROUP BY ALL"""
STREAM_STATISTICS_SQL = f"""WITH {_COMBOS}
SELECT stat, date_trunc('second', ts) AS bucket, vals, count(*) AS count FROM combos GROUP BY ALL"""
STAT_CUSTOM_MEASURE_SQL = f"""WITH {_COMBOS},
g AS (SELECT unnest(['day', 'month']) AS grain)
SELECT stat, grain, date_trunc(grain, ts) AS bucket, vals, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT request_id) AS n_requests
FROM combos, g GROUP BY ALL"""
MERGE_PEER_STATISTICS_SQL = f"""WITH {_COMBOS},
both_sides AS (SELECT stat, vals, count(*) AS count FROM combos GROUP BY ALL
               UNION ALL SELECT stat, vals, count FROM peer_counts),
t AS (SELECT stat, vals, sum(count) AS count FROM both_sides GROUP BY ALL)
SELECT stat, CAST(row_number() OVER (PARTITION BY stat ORDER BY count DESC, vals) AS INTEGER) AS rank, vals,
       CAST(count AS BIGINT) AS count
FROM t QUALIFY rank <= 100"""
