"""Which records exist, on a change log made up for the test."""

import math
import re

import pytest

from facetspark.operators.search import SearchIndex
from facetspark.plans.catalog import Catalog
from facetspark.plans.search_jobs import lookup_ids, match_all, rank_boosted, rank_relevance
from facetspark.sources.changes import current_records

CHANGES = [
    (1, "a", "x", "add", 1), (1, "a", "x", "add", 1),  # delivered twice
    (2, "b", "x", "add", 5),  # moves to another collection
    (3, "a", "y", "add", 2), (4, "a", "y", "delete", 3),
    (5, "a", "z", "delete", 4), (6, "a", "z", "add", 6),
    (7, "a", "v", "add", 7), (8, "b", "v", "add", 8),  # the later one has no values
    (9, "a", "w", "add", 9),
    (10, "a", None, "add", 10),
    (11, "a", "u", "add", 11), (12, "a", "u", "delete", 11),  # the delete wins a tie
]
FIELDS = [(t, i, f, v) for t in (1, 2, 3, 6, 7, 10, 11) for i, (f, v) in enumerate([("dc:title", "fox"), ("dc:date", None)])]


@pytest.fixture
def tables(spark, tmp_path):
    changes = spark.createDataFrame(CHANGES, "txn_id long, collection string, rec_id string, op string, change_seq long")
    fields = spark.createDataFrame(FIELDS, "txn_id long, seq long, field string, value string")
    changes.write.parquet(str(tmp_path / "record_changes.parquet"))
    fields.write.parquet(str(tmp_path / "record_fields.parquet"))
    return str(tmp_path)


def _reads_values(df):
    """Whether some scan reads more of the field rows than which transaction they belong to."""
    scans = re.findall(r"ReadSchema: struct<(.*?)>", df._jdf.queryExecution().executedPlan().toString())
    assert "txn_id:bigint" in scans
    return any("field:" in columns or "value:" in columns for columns in scans)


def test_every_record_is_found_without_reading_its_values(spark, tables):
    found = match_all(spark, tables)
    assert sorted(map(tuple, found.collect())) == [("v", "a"), ("x", "b"), ("z", "a")]
    records = current_records(*(spark.read.parquet(f"{tables}/{t}.parquet") for t in ("record_changes", "record_fields")))
    assert set(found.collect()) == set(records.select("rec_id", "collection").distinct().collect())
    assert not _reads_values(found)


def test_ids_are_looked_up_without_reading_values(spark, tables):
    found = lookup_ids(spark, tables)
    assert sorted(r["rec_id"] for r in found.collect()) == ["v", "x", "z"]
    assert not _reads_values(found)


def test_records_are_counted_for_a_ranking_without_reading_their_values(spark, tables):
    cat = Catalog(spark, tables)
    sizes = SearchIndex(cat.records, scoped=True, ids=cat.record_ids()).written(f"{tables}/postings").sizes
    assert sorted(map(tuple, sizes.collect())) == [("a", 2), ("b", 1)]
    assert not _reads_values(sizes)
    hits = rank_relevance(spark, tables, "fox", "dc:title").collect()
    idf = 1 + math.log(3 / 4)
    assert [tuple(h) for h in hits] == [(i + 1, r, round(idf * idf, 6)) for i, r in enumerate("vxz")]


def test_a_boosted_ranking_reads_fields_only_for_their_words(spark, tables):
    weights = spark.createDataFrame([("dc:title", 2.0)], "field string, boost double")
    weights.write.parquet(f"{tables}/field_weights.parquet")
    ranked = rank_boosted(spark, tables, "fox")
    idf = 1 + math.log(3 / 4)
    assert [tuple(h) for h in ranked.collect()] == [(i + 1, r, round(2 * idf * idf, 6)) for i, r in enumerate("vxz")]
    scans = re.findall(r"ReadSchema: struct<(.*?)>", ranked._jdf.queryExecution().executedPlan().toString())
    assert any("value:" in columns for columns in scans)
    assert all("value:" in columns for columns in scans if "field:" in columns)
