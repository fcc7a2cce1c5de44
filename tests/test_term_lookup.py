"""Looking up words and terms without indexing whole records, on records made up for the test."""

import re

import pytest

from facetspark.operators.postings import build_postings, distinct_terms, term_dictionary
from facetspark.operators.search import SearchIndex, and_query, evaluate, literal_terms
from facetspark.operators.suggest import suggest_words
from facetspark.plans.search_jobs import faceted_search

RECORDS = [
    ("a", "x", "__all__", ["Red fox", "red  sea", ""]), ("a", "x", "untokenized.type", ["Red fox", "Red fox"]),
    ("a", "y", "__all__", ["Réd"]), ("b", "z", "__all__", []), ("b", "z", "sorted.date", ["1950"]), ("b", "z", "__id__", ["z"]),
]


@pytest.fixture
def records(spark):
    return spark.createDataFrame(RECORDS, "collection string, rec_id string, field string, vals array<string>")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_terms_are_found_without_gathering_postings(records):
    terms = distinct_terms(records)
    postings = build_postings(records).select(*terms.columns)
    assert sorted(terms.collect()) == sorted(postings.collect())
    assert set(term_dictionary(terms).collect()) == set(term_dictionary(postings).collect())
    assert "Exchange" not in _plan(terms) and "Aggregate" not in _plan(terms)


def test_a_search_for_words_keeps_their_postings_alone(spark, records):
    clauses = [("__all__", "=", "RED"), ("untokenized.type", "exact", "Red fox")]
    index = SearchIndex(records, terms=literal_terms(clauses))
    assert {r.term for r in index.postings.collect()} == {"red", "fox", "Red fox"}  # not "sea"
    found = evaluate(index, and_query(spark, clauses)).collect()
    assert found == evaluate(SearchIndex(records), and_query(spark, clauses)).collect() and len(found) == 1
    assert literal_terms([("__all__", "=", "re*")]) is None and literal_terms([("__all__", ">", "red")]) is None


def test_close_terms_are_paired_once_without_gathering_pairs(spark):
    dictionary = spark.createDataFrame([("banana", 3), ("bananas", 5), ("cabana", 1), ("sea", 2)], "term string, df long")
    found = suggest_words(dictionary, spark.createDataFrame([("bananna",), ("seaa",), ("sea",)], "word string"))
    assert sorted(map(tuple, found.collect())) == [
        ("bananna", 1, "banana"), ("bananna", 2, "bananas"), ("bananna", 3, "cabana"), ("seaa", 1, "sea"),
    ]
    assert not re.search(r"Aggregate.*keys=\[word#\d+, term#", _plan(found)) and "[word#" in _plan(found)


def test_all_parts_of_an_answer_read_the_same_written_hits(spark, tmp_path):
    rows = {
        "record_changes": ([(1, "a", "x", "add", 1), (2, "a", "y", "add", 2)], "txn_id long, collection string, rec_id string, op string, change_seq long"),
        "record_fields": ([(1, 0, "__all__", "red fox"), (2, 0, "__all__", "sea"), (1, 1, "type", "Book")], "txn_id long, seq long, field string, value string"),
        "field_weights": ([("__all__", 1.0)], "field string, boost double"),
    }
    for name, (data, schema) in rows.items():
        spark.createDataFrame(data, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    answer = faceted_search(spark, str(tmp_path), "fox", filters=[("type", "=", "book")], facets=[("type", 5, "count")])
    assert any("/found-" in f for f in answer.inputFiles()) and "positions" not in _plan(answer)
    assert {(r.part, r.value, r["count"]) for r in answer.collect()} == {("total", None, 1), ("hit", "x", None), ("facet", "Book", 1)}
