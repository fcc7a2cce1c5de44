"""Facets of the records that a query finds, on a small invented catalogue."""

import json
from datetime import datetime

import pytest

from facetspark.plans import search_jobs as sj

TYPE, YEAR, TITLE = "untokenized.rdf:type", "untokenized.dc:date", "dc:title"
# title, type, year
RECORDS = [
    ("red fox", "Book", "1950"),
    ("red hen", "Book", "1950"),
    ("Réd fox", "Book", "1951"),
    ("red map", "Map", "1950"),
    ("blue fox", "Map", "1950"),
    ("blue hen", "Film", "1952"),
]
RED = [(TITLE, "=", "red")]


@pytest.fixture(scope="module")
def catalogue(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("catalogue"))
    t = datetime(2024, 1, 1)
    changes = [(i, "catalogue", f"r{i}", "add", i, t, t) for i in range(len(RECORDS))]
    fields = [
        (i, f"r{i}", seq, field, value)
        for i, record in enumerate(RECORDS)
        for seq, (field, value) in enumerate(zip((TITLE, TYPE, YEAR), record, strict=True))
    ]
    schema = "txn_id long, collection string, rec_id string, op string, change_seq long, changed_ts timestamp, received_ts timestamp"
    spark.createDataFrame(changes, schema).write.parquet(f"{folder}/record_changes.parquet")
    schema = "txn_id long, rec_id string, seq long, field string, value string"
    spark.createDataFrame(fields, schema).write.parquet(f"{folder}/record_fields.parquet")
    spark.createDataFrame([(TITLE, 2.0)], "field string, boost double").write.parquet(f"{folder}/field_weights.parquet")
    return folder


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_flat_facets_count_found_records_only(spark, catalogue):
    assert rows(sj.facet_by_count(spark, catalogue, TYPE, clauses=RED)) == [(1, "Book", 3), (2, "Map", 1)]
    assert rows(sj.facet_by_term(spark, catalogue, YEAR, clauses=RED)) == [(1, "1950", 3), (2, "1951", 1)]
    bare = [(None, "=", "hen")]
    assert rows(sj.facet_by_term(spark, catalogue, TYPE, clauses=bare)) == [(1, "Book", 1), (2, "Film", 1)]


def test_token_facets_of_a_query(spark, catalogue):
    got = rows(sj.facet_tokens(spark, catalogue, TITLE, 2, clauses=RED))
    assert got == [(1, "red", 4), (2, "fox", 2)]


def test_limited_and_unlimited_facets_of_one_query(spark, catalogue):
    requests = [(TYPE, 1, "count"), (YEAR, 0, "value"), (TITLE, None, "count"), (TYPE, 5, "value")]
    got = rows(sj.facet_multi(spark, catalogue, requests, clauses=RED))
    titles = [(TITLE, i + 1, v, 1) for i, v in enumerate(["Réd fox", "red fox", "red hen", "red map"])]
    assert got == titles + [(YEAR, 1, "1950", 3), (YEAR, 2, "1951", 1), (TYPE, 1, "Book", 3)]


def test_pivots_and_trees_of_a_query(spark, catalogue):
    levels = [(TYPE, 1), (YEAR, 1)]
    got = rows(sj.facet_pivot(spark, catalogue, levels, clauses=RED))
    assert got == [(1, ["Book"], 3, 1), (2, ["Book", "1950"], 2, 1)]
    trees = sj.facet_tree(spark, catalogue, [(YEAR, 1, "count")], [levels], clauses=RED).orderBy("pos").collect()
    years = {"fieldname": YEAR, "terms": [{"term": "1950", "count": 3}]}
    below = {"fieldname": YEAR, "terms": [{"term": "1950", "count": 2}]}
    types = {"fieldname": TYPE, "terms": [{"term": "Book", "count": 3, "pivot": below}]}
    assert [(r.pos, r.fieldname, json.loads(r.tree)) for r in trees] == [(0, YEAR, years), (1, TYPE, types)]
