"""What users do with the responses they get: reformulation chains, facet use, quality over time.

Responses: ``response_id, ts, collection, client, query_text, filters, total,
facets, opened``. Identical copies of a response count once.

One client may send a large share of all requests, so no step holds all
responses of a client: they are sorted over the cluster, and each row learns from
the one before it (:mod:`facetspark.functions.ordering`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetspark.functions.analysis import analyze
from facetspark.functions.ordering import last_before, running_count, sorted_rows
from facetspark.operators.logstats import prefix_instant, trunc

GAP = timedelta(minutes=30)
GRAINS = ("year", "month", "day", "hour")


def _steps(responses: DataFrame, gap: timedelta) -> DataFrame:
    """One row per step, with the numbers of its ``chain`` and of the step itself (``at``) over all clients."""
    q = F.coalesce(F.array_join(analyze(F.col("query_text")), " "), F.lit(""))
    rows = responses.filter("client is not null").select(
        "client", "collection", "ts", "response_id", "total", q.alias("q"), F.size("opened").alias("n_opened")
    )
    rows = sorted_rows(rows.distinct(), [F.col(c) for c in ("client", "collection", "ts", "response_id")])
    rows = last_before(rows, F.struct("client", "collection", "ts", "q"), "before")
    before = F.col("before")
    goes_on = (
        (before["client"] == F.col("client"))
        & (before["collection"] == F.col("collection"))
        & (F.col("ts") <= before["ts"] + F.lit(gap))
    )
    rows = rows.withColumn("new_chain", ~F.coalesce(goes_on, F.lit(False)))
    rows = rows.withColumn("new_step", F.col("new_chain") | (before["q"] != F.col("q"))).drop("before")
    rows = running_count(running_count(rows, "new_chain", "chain"), "new_step", "at")
    return rows.groupBy("client", "collection", "chain", "at", "q").agg(
        F.min("ts").alias("ts"),
        F.count("*").alias("n_responses"),
        F.sum("n_opened").alias("n_opened"),
        F.bool_and(F.coalesce(F.col("total") == 0, F.lit(False))).alias("found_nothing"),
    )


def query_steps(responses: DataFrame, gap: timedelta = GAP) -> DataFrame:
    """Chains of queries that a client tries in one collection, one row per query of a chain.

    A chain goes on while each response comes at most ``gap`` after the one before;
    consecutive responses to the same folded words are one step. Columns:
    ``client, collection, chain_start, step, q, n_responses, n_opened, given_up``.
    """
    steps = _steps(responses, gap)
    chains = steps.groupBy("chain").agg(
        F.min("ts").alias("chain_start"), F.min("at").alias("first"), F.max("at").alias("last")
    )
    return steps.join(chains, "chain").select(
        "client",
        "collection",
        "chain_start",
        (F.col("at") - F.col("first") + 1).cast("int").alias("step"),
        "q",
        "n_responses",
        "n_opened",
        ((F.col("at") == F.col("last")) & (F.col("n_opened") == 0)).alias("given_up"),
    )


def query_rewrites(responses: DataFrame, gap: timedelta = GAP) -> DataFrame:
    """What clients typed next, with success, after a query that found nothing.

    The rewrite of a failed step is the query of the first later step of its chain
    that led to an opened hit and says something else; null if there is none.
    Returns ``collection, q, rewrite, n_steps, n_clients``.
    """
    latest_first = [F.col("chain").desc(), F.col("at").desc()]
    rows = sorted_rows(_steps(responses, gap), latest_first)
    helped = (F.col("n_opened") > 0) & (F.col("q") != "")
    rows = last_before(rows, F.when(helped, F.struct("chain", "q")), "next")
    follows = F.coalesce(F.col("next.chain") == F.col("chain"), F.lit(False))
    # where successful steps repeat a query, the last of them knows the other query that came after
    other = F.when(follows, F.col("next.q"))
    turns = helped & ~F.coalesce(other == F.col("q"), F.lit(False))
    rows = last_before(rows, F.when(turns, F.struct(other.alias("q"))), "after")
    rewrite = F.when(follows, F.when(F.col("next.q") != F.col("q"), F.col("next.q")).otherwise(F.col("after.q")))
    failed = rows.filter(F.col("found_nothing") & (F.col("q") != ""))
    return failed.groupBy("collection", "q", rewrite.alias("rewrite")).agg(
        F.count("*").alias("n_steps"), F.count_distinct("client").alias("n_clients")
    )


def facet_use(responses: DataFrame, gap: timedelta = GAP) -> DataFrame:
    """How often an offered facet value is followed by a request of the client that filters on it.

    A value is not offered to somebody who already filters on it. One row per
    ``collection, field, value`` with ``n_offered`` and ``n_followed``: offers with
    a filtering response in the same collection at most ``gap`` later.
    """
    pair = lambda field, value: F.struct(field.alias("field"), value.alias("value"))
    chosen = F.filter("filters", lambda f: f["relation"].isin("exact", "="))
    chosen = F.array_distinct(F.transform(chosen, lambda f: pair(f["field"], f["term"])))
    offered = F.flatten(F.transform("facets", lambda f: F.transform(f["terms"], lambda t: pair(f["field"], t["term"]))))
    rows = responses.filter("client is not null").select(
        "response_id", "client", "collection", "ts", chosen.alias("chosen"), F.array_distinct(offered).alias("offered")
    )
    rows = rows.dropDuplicates(["response_id"])
    key = ["client", "collection", "field", "value"]

    def listed(pairs: Column) -> DataFrame:
        return rows.select("client", "collection", "ts", "response_id", F.inline(pairs)).dropna(subset=["field", "value"])

    offers = listed(F.array_except("offered", "chosen"))
    filters = listed(F.col("chosen"))
    offers_met = offers.join(filters.select(*key).distinct(), key, "left_semi")
    both = filters.withColumn("filters", F.lit(True)).unionByName(offers_met.withColumn("filters", F.lit(False)))
    # the latest first, so that what comes before a row is what the client did next
    latest_first = [*map(F.col, key), F.col("ts").desc(), F.col("response_id").desc()]
    both = last_before(sorted_rows(both, latest_first), F.when(F.col("filters"), F.struct(*key, "ts")), "next")
    follows = F.lit(True)
    for c in key:
        follows = follows & (F.col("next")[c] == F.col(c))
    follows = follows & (F.col("next")["ts"] <= F.col("ts") + F.lit(gap))
    by = key[1:]
    followed = both.filter(~F.col("filters") & follows).groupBy(*by).agg(F.count("*").alias("n_followed"))
    counts = offers.groupBy(*by).agg(F.count("*").alias("n_offered"))
    return counts.join(followed, by, "left").select(*by, "n_offered", F.coalesce("n_followed", F.lit(0)).alias("n_followed"))


def search_quality() -> dict[str, Column]:
    """Measures of how well searches are answered."""
    return {
        "n": F.count("*"),
        "zero_share": F.avg((F.col("total") == 0).cast("double")),
        "open_share": F.avg((F.size("opened") > 0).cast("double")),
        "max_total": F.max("total"),
        "n_clients": F.count_distinct("client"),
    }


def measures_by_period(
    responses: DataFrame,
    measures: Mapping[str, Column] | None = None,
    t0: Sequence[int] | None = None,
    t1: Sequence[int] | None = None,
) -> DataFrame:
    """``collection, grain, bucket`` and a column per measure, for all time and each year, month, day and hour.

    A measure is any Spark aggregate over the columns of a response, one of the
    caller's own included. Every value is computed from the responses of its own
    bucket, so shares and distinct counts are exact at every grain. ``t0`` and
    ``t1`` are calendar prefixes such as ``(2024, 3)``, both inclusive.
    """
    rows = responses.dropDuplicates(["response_id"])
    if t0:
        rows = rows.filter(F.col("ts") >= F.lit(prefix_instant(t0)[0]).cast("timestamp"))
    if t1:
        rows = rows.filter(F.col("ts") < F.lit(prefix_instant(t1)[1]).cast("timestamp"))
    buckets = [F.struct(F.lit("all").alias("grain"), F.lit(None).cast("timestamp").alias("bucket"))]
    buckets += [F.struct(F.lit(g).alias("grain"), trunc(g, F.col("ts")).alias("bucket")) for g in GRAINS]
    rows = rows.withColumn("_bucket", F.explode(F.array(*buckets)))
    columns = [m.alias(name) for name, m in (measures or search_quality()).items()]
    by = "collection", F.col("_bucket.grain").alias("grain"), F.col("_bucket.bucket").alias("bucket")
    return rows.groupBy(*by).agg(*columns)
