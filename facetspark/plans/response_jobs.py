"""Jobs over the response log: where users give up, which facets they follow, how good answers are."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetspark.functions.analysis import analyze_sql
from facetspark.operators import responses as rs
from facetspark.tables import new_output_dir, read_table


def session_queries(
    spark: SparkSession, base_dir: str, gap: timedelta = rs.GAP, out_dir: str | None = None
) -> DataFrame:
    """Reformulation chains (see :func:`facetspark.operators.responses.query_steps`).

    Writes ``steps/``, which it returns, and ``given_up/``: per collection and
    query the number of chains that ended on it without an opened hit.
    """
    out = out_dir or new_output_dir(spark, "session_queries")
    path = os.path.join(out, "steps")
    rs.query_steps(read_table(spark, base_dir, "response_log"), gap).write.parquet(path)
    steps = spark.read.parquet(path)
    given_up = steps.filter("given_up").groupBy("collection", "q").agg(F.count("*").alias("n_chains"))
    given_up.write.parquet(os.path.join(out, "given_up"))
    return steps


def query_rewrites(spark: SparkSession, base_dir: str, gap: timedelta = rs.GAP) -> DataFrame:
    """Successful reformulations of queries that found nothing, to offer as suggestions."""
    return rs.query_rewrites(read_table(spark, base_dir, "response_log"), gap)


def facet_drilldown_log(spark: SparkSession, base_dir: str, gap: timedelta = rs.GAP) -> DataFrame:
    """How often each offered facet value is followed by a request that filters on it."""
    return rs.facet_use(read_table(spark, base_dir, "response_log"), gap)


def search_quality_by_period(
    spark: SparkSession,
    base_dir: str,
    measures: Mapping[str, Column] | None = None,
    t0: Sequence[int] | None = None,
    t1: Sequence[int] | None = None,
) -> DataFrame:
    """Search quality, or the caller's own measures, per collection and calendar period."""
    return rs.measures_by_period(read_table(spark, base_dir, "response_log"), measures, t0, t1)


# ---------------------------------------------------------------- DuckDB statements of the defaults

_STEPS_SQL = f"""r AS (
  SELECT DISTINCT client, collection, ts, response_id, total, len(opened) AS n_opened,
         coalesce(array_to_string({analyze_sql('query_text')}, ' '), '') AS q
  FROM response_log WHERE client IS NOT NULL),
a AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTES, true) AS chain_starts, lag(q) OVER w AS last_q
      FROM r WINDOW w AS (PARTITION BY client, collection ORDER BY ts, response_id)),
b AS (SELECT *, sum(chain_starts::int) OVER w AS chain, sum((chain_starts OR q <> last_q)::int) OVER w AS place
      FROM a WINDOW w AS (PARTITION BY client, collection ORDER BY ts, response_id)),
s AS (SELECT client, collection, chain, place, any_value(q) AS q, min(ts) AS ts, count(*) AS n_responses,
             CAST(sum(n_opened) AS BIGINT) AS n_opened,
             bool_and(coalesce(total = 0, false)) AS found_nothing FROM b GROUP BY ALL)"""

SESSION_QUERIES_SQL = f"""WITH {_STEPS_SQL}
SELECT client, collection, min(ts) OVER c AS chain_start, CAST(place - min(place) OVER c + 1 AS INTEGER) AS step, q,
       n_responses, n_opened, place = max(place) OVER c AND n_opened = 0 AS given_up
FROM s WINDOW c AS (PARTITION BY client, collection, chain)"""

QUERY_REWRITES_SQL = f"""WITH {_STEPS_SQL},
x AS (SELECT f.client, f.collection, f.chain, f.place, f.q, arg_min(n.q, n.place) AS rewrite
      FROM s f LEFT JOIN s n ON n.client = f.client AND n.collection = f.collection AND n.chain = f.chain
                            AND n.place > f.place AND n.n_opened > 0 AND n.q <> '' AND n.q <> f.q
      WHERE f.found_nothing AND f.q <> '' GROUP BY ALL)
SELECT collection, q, rewrite, count(*) AS n_steps, count(DISTINCT client) AS n_clients FROM x GROUP BY ALL"""

FACET_DRILLDOWN_SQL = """WITH r AS (SELECT DISTINCT ON (response_id) * FROM response_log WHERE client IS NOT NULL),
f AS (SELECT DISTINCT response_id, client, collection, ts, f.field AS field, f.term AS value
      FROM (SELECT *, unnest(filters) AS f FROM r) WHERE f.relation IN ('exact', '=')),
o AS (SELECT DISTINCT response_id, client, collection, ts, field, t.term AS value
      FROM (SELECT *, x.field AS field, unnest(x.terms) AS t FROM (SELECT *, unnest(facets) AS x FROM r))),
offers AS (SELECT * FROM o WHERE field IS NOT NULL AND value IS NOT NULL AND NOT EXISTS (
             SELECT 1 FROM f WHERE f.response_id = o.response_id AND f.field = o.field AND f.value = o.value)),
followed AS (SELECT DISTINCT o.response_id, o.field, o.value
             FROM offers o JOIN f ON f.client = o.client AND f.collection = o.collection AND f.field = o.field
              AND f.value = o.value AND (f.ts, f.response_id) > (o.ts, o.response_id) AND f.ts <= o.ts + INTERVAL 30 MINUTES)
SELECT collection, field, value, count(*) AS n_offered, count(w.response_id) AS n_followed
FROM offers LEFT JOIN followed w USING (response_id, field, value) GROUP BY ALL"""

SEARCH_QUALITY_SQL = """WITH r AS (SELECT DISTINCT ON (response_id) * FROM response_log),
g AS (SELECT *, unnest(['all', 'year', 'month', 'day', 'hour']) AS grain FROM r),
b AS (SELECT *, CASE WHEN grain <> 'all' THEN date_trunc(grain, ts) END AS bucket FROM g)
SELECT collection, grain, bucket, count(*) AS n, avg((total = 0)::int) AS zero_share, avg((len(opened) > 0)::int) AS open_share,
       max(total) AS max_total, count(DISTINCT client) AS n_clients
FROM b GROUP BY ALL"""
