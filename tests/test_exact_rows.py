"""Exact rows of boosted ranking, faceted search and calendar ranges, on tables made up for the test."""

import math
from datetime import datetime

import pytest

from facetspark.operators.logstats import range_rows
from facetspark.plans.search_jobs import faceted_search, rank_boosted

RECORDS = {
    "r1": {"t": ["red fox"], "s": ["sea"], "kind": ["a"]},
    "r2": {"t": ["fox"], "s": ["red red hen"], "kind": ["b"]},
    "r3": {"t": ["red"], "s": ["sun"], "kind": ["a"]},
    "r4": {"t": ["fox red"], "kind": ["a"]},
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    at = datetime(2024, 1, 1)
    changes = [(i, "c", rec, "add", i, at, at) for i, rec in enumerate(RECORDS)]
    names = {"kind": "untokenized.kind"}
    fields = [
        (i, rec, seq, names.get(f, f), v)
        for i, (rec, values) in enumerate(RECORDS.items())
        for seq, (f, v) in enumerate((f, v) for f, vs in [*values.items(), ("__all__", values["t"])] for v in vs)
    ]
    schema = "txn_id long, collection string, rec_id string, op string, change_seq long, changed_ts timestamp, received_ts timestamp"
    spark.createDataFrame(changes, schema).write.parquet(f"{path}/record_changes.parquet")
    schema = "txn_id long, rec_id string, seq long, field string, value string"
    spark.createDataFrame(fields, schema).write.parquet(f"{path}/record_fields.parquet")
    weights = [("t", 2.0), ("s", 0.5)]
    spark.createDataFrame(weights, "field string, boost double").write.parquet(f"{path}/field_weights.parquet")
    return path


def scores():
    """Each matching word and field adds its boost times root of tf times squared idf by root of the field's length."""
    found = {}
    for rec, values in RECORDS.items():
        total, words = 0.0, set()
        for field, boost in (("t", 2.0), ("s", 0.5)):
            own = " ".join(values.get(field, [])).split()
            for word in ("red", "fox"):
                df = sum(word in " ".join(v.get(field, [])).split() for v in RECORDS.values())
                if word in own:
                    words.add(word)
                    idf = 1 + math.log(len(RECORDS) / (df + 1))
                    total += boost * math.sqrt(own.count(word)) * idf**2 / math.sqrt(len(own))
        if len(words) == 2:
            found[rec] = round(total, 6)
    return sorted(found.items(), key=lambda x: (-x[1], x[0]))


def test_boosts_weigh_fields(spark, folder):
    got = [(r.rec_id, r.score) for r in rank_boosted(spark, folder, "red fox").orderBy("rank").collect()]
    assert got == [(rec, pytest.approx(score, abs=2e-6)) for rec, score in scores()] and len(got) == 3


def test_all_parts_of_a_faceted_search_describe_one_hit_set(spark, folder):
    parts = faceted_search(spark, folder, "red fox", 1, 3, facets=[("untokenized.kind", 5, "count")], suggestions=0)
    rows = sorted(tuple(r) for r in parts.filter("part <> 'suggestion'").na.fill(-1).na.fill("").collect())
    page = [("hit", i, "", rec, -1) for i, (rec, _) in enumerate(scores()[1:3])]
    kind = "untokenized.kind"
    assert rows == [("facet", 1, kind, "a", 2), ("facet", 2, kind, "b", 1), *page, ("total", -1, "", "", 3)]


def test_ranges_include_both_ends_and_never_part_of_a_bucket(spark):
    buckets = [("month", datetime(2024, 1, 1)), ("day", datetime(2024, 2, 1)), ("second", datetime(2024, 2, 29, 23, 59, 59))]
    buckets.append(("second", datetime(2024, 3, 1)))
    rows = [("s", grain, at, ["v"], i) for i, (grain, at) in enumerate(buckets)]
    counts = spark.createDataFrame(rows, "stat string, grain string, bucket timestamp, vals array<string>, count long")
    found = lambda t0, t1: sorted(r["count"] for r in range_rows(counts, t0, t1).collect())
    assert found((2024, 2), (2024, 2)) == [1, 2]
    assert found(None, (2024, 1)) == [0]
    assert found((2024, 2, 29), None) == [2, 3]
    with pytest.raises(ValueError, match="month"):
        found((2024, 1, 5), None)
