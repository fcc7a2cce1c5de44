"""Laws that hold for any input: cut-off independence, paging, error bounds, plan shape."""

import pytest
from pyspark.sql import functions as F

from facetspark.plans import indexing as ix
from facetspark.plans import log_jobs as lj
from facetspark.plans import search_jobs as sj


def _set(df):
    return sorted(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect())


def test_incremental_update_does_not_depend_on_cutoff(spark, sf001):
    full = _set(ix.index_record_changes(spark, sf001))
    for cut in ("2024-01-01T00:00:00Z", "2025-03-01T00:00:00Z"):
        assert _set(ix.incremental_index_update(spark, sf001, cutoff=cut)) == full


def test_pages_concatenate_to_the_full_order(spark, sf001):
    order = [(r["pos"], r["rec_id"]) for r in sj.sort_hits(spark, sf001).orderBy("pos").collect()]
    pages = []
    for start in range(0, 40, 10):
        pages += [(r["pos"], r["rec_id"]) for r in sj.page_hits(spark, sf001, start, start + 10).orderBy("pos").collect()]
    assert pages == order[:40]
    with pytest.raises(ValueError):
        sj.page_hits(spark, sf001, 10, 5)


def test_approx_top_clauses_within_bound(spark, sf001):
    got = {(r["month"], r["value"]): r["count"] for r in lj.approx_top_clauses(spark, sf001).collect()}
    ev = spark.read.parquet(f"{sf001}/request_attrs.parquet").filter(F.col("name") == "clause")
    ev = ev.select(F.date_trunc("month", "ts").alias("month"), "value")
    true = {(r[0], r[1]): r[2] for r in ev.groupBy("month", "value").count().collect()}
    n = {r[0]: r[1] for r in ev.groupBy("month").count().collect()}
    for (m, v), c in got.items():
        assert true[(m, v)] <= c <= true[(m, v)] + 0.001 * n[m]
    for (m, v), c in true.items():
        if c >= 0.002 * n[m]:
            assert (m, v) in got
        if c < 0.001 * n[m]:
            assert (m, v) not in got
    per_month = {}
    for m, _ in got:
        per_month[m] = per_month.get(m, 0) + 1
    assert max(per_month.values()) <= 1000


def test_stat_merge_keeps_totals(spark, sf001):
    merged = lj.stat_merge(spark, sf001).groupBy("stat").agg(F.sum("count").alias("n"))
    local = lj.stat_combinations(spark, sf001).groupBy("stat").agg(F.sum("count").alias("n"))
    peer = lj.peer_counts(spark, sf001).groupBy("stat").agg(F.sum("count").alias("n"))
    both = local.unionByName(peer).groupBy("stat").agg(F.sum("n").alias("n"))
    assert _set(merged) == _set(both)


def test_stat_range_inside_collapsed_bucket_is_an_error(spark, sf001):
    with pytest.raises(ValueError, match="grain"):
        lj.stat_range(spark, sf001, t0=(2023, 3, 5), t1=None).collect()


def test_stat_top_unknown_key_is_an_error(spark, sf001):
    with pytest.raises(KeyError):
        lj.stat_top(spark, sf001, stat="nope")


def test_empty_query_text_is_an_error(spark, sf001):
    with pytest.raises(ValueError):
        sj.faceted_search(spark, sf001, text="  ")
    with pytest.raises(ValueError):
        sj.match_default(spark, sf001, text="")


@pytest.mark.parametrize(
    "fn", [sj.entry_top_types, sj.rank_relevance, sj.facet_pivot, sj.suggest_spelling, lj.stat_compact]
)
def test_plans_have_no_python_udf_or_cartesian_product(spark, sf001, fn):
    plan = fn(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert bad not in plan, bad
