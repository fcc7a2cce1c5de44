"""Rules checked on small invented tables, with odd rows (nulls, copies, ties)."""

import datetime as dt
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from facetspark.functions.analysis import analyze, analyze_python
from facetspark.operators import facets as fc
from facetspark.operators import logstats as ls
from facetspark.operators.suggest import complete_prefix, suggest_words
from facetspark.sources import xml as xmlsrc
from facetspark.sources.changes import current_records

CHANGES = "txn_id long, collection string, rec_id string, op string, change_seq long"
FIELDS = "txn_id long, rec_id string, seq long, field string, value string"


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_folding_and_tokens(spark):
    # made-up words for the test; the last one carries a combining acute accent inside the word
    df = spark.createDataFrame([("Morée",), ("Moree",), ("MORÈE",), ("Straße Œuvre Ørsted",), ("Morée",)], "v string")
    got = [r[0] for r in df.select(analyze(F.col("v"))).collect()]
    assert got[0] == got[1] == got[2] == ["moree"]
    assert got[3] == ["strasse", "oeuvre", "orsted"]
    assert got[4] == ["more", "e"]
    assert got == [analyze_python(r[0]) for r in df.collect()]


def test_current_records_rules(spark):
    ch = spark.createDataFrame(
        [
            (1, "c", "a", "add", 1),
            (2, "c", "a", "add", 2),  # replaces the whole document
            (3, "c", "b", "add", 3),
            (4, "c", "b", "delete", 4),
            (5, "c", "d", "delete", 5),  # unknown id: nothing happens
            (6, "c", "e", "add", 6),
            (7, "c", "e", "delete", 7),
            (8, "c", "e", "add", 8),  # add after delete restores
            (9, "c", None, "add", 9),  # no id: rejected
            (10, "c", "f", "add", 10),  # no field rows: not effective
            (2, "c", "a", "add", 2),  # delivered twice
        ],
        CHANGES,
    )
    fl = spark.createDataFrame(
        [
            (1, "a", 0, "t", "old"),
            (1, "a", 1, "x", "gone"),
            (2, "a", 0, "t", "new"),
            (2, "a", 1, "t", "new"),
            (2, "a", 2, "t", None),
            (2, "a", 3, "t", ""),
            (2, "a", 1, "t", "new"),  # copy
            (3, "b", 0, "t", "b"),
            (6, "e", 0, "t", "e1"),
            (8, "e", 0, "t", "e2"),
            (9, None, 0, "t", "z"),
        ],
        FIELDS,
    )
    got = rows(current_records(ch, fl), "rec_id", "field", "vals")
    assert got == [("a", "t", ["new", "new", ""]), ("e", "t", ["e2"])]


def test_delete_wins_a_tie(spark):
    ch = spark.createDataFrame([(1, "c", "a", "add", 5), (2, "c", "a", "delete", 5)], CHANGES)
    fl = spark.createDataFrame([(1, "a", 0, "t", "x")], FIELDS)
    assert current_records(ch, fl).count() == 0


def _records(spark, docs):
    data = [("c", rid, f, vals, len(vals)) for rid, fields in docs.items() for f, vals in fields.items()]
    return spark.createDataFrame(data, "collection string, rec_id string, field string, vals array<string>, n_vals int")


def test_pivot_parent_count_is_its_own(spark):
    docs = {
        "r1": {"type": ["Book"], "lang": ["en", "nl"]},
        "r2": {"type": ["Book"], "lang": ["en"]},
        "r3": {"type": ["Book"]},
        "r4": {"type": ["Map", "Map"], "lang": ["fr"]},
    }
    p = fc.facet_pivot(_records(spark, docs), None, [("type", 5), ("lang", 1)])
    got = rows(p, "level", "path", "count", "rank")
    assert got == [(1, ["Book"], 3, 1), (1, ["Map"], 1, 2), (2, ["Book", "en"], 2, 1), (2, ["Map", "fr"], 1, 1)]


def test_facet_ties_and_unlimited(spark):
    docs = {"r1": {"f": ["b", "a"]}, "r2": {"f": ["a", "a"]}, "r3": {"f": ["b"]}, "r4": {"f": ["c"]}}
    recs = _records(spark, docs)
    assert rows(fc.facet(recs, None, "f", 2, "count"), "rank", "value", "count") == [(1, "a", 2), (2, "b", 2)]
    assert rows(fc.facet(recs, None, "f", 0, "value"), "rank", "value", "count") == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]
    with pytest.raises(ValueError):
        fc.facet(recs, None, "f", 2, "random")


def test_completion_order(spark):
    d = spark.createDataFrame([("charles", 2), ("challenge", 1), ("chamber", 1), ("cheese", 9), ("ch", 3)], "term string, df long")
    prefixes = spark.createDataFrame([("cha",)], "prefix string")
    got = [r["term"] for r in complete_prefix(d, prefixes, 10).orderBy("rank").collect()]
    assert got == ["charles", "challenge", "chamber"]


def test_spelling_keeps_distant_candidates(spark):
    terms = [("challenge", 3), ("college", 5), ("vallen", 2), ("alleen", 2), ("gallery", 1), ("zzz", 9)]
    d = spark.createDataFrame(terms, "term string, df long")
    words = spark.createDataFrame([("callenge",), ("college",)], "word string")
    got = suggest_words(d, words, 5).orderBy("word", "rank").collect()
    assert [r["suggestion"] for r in got if r["word"] == "callenge"] == ["challenge", "college", "vallen", "alleen", "gallery"]
    assert not [r for r in got if r["word"] == "college"]


def test_read_xml_matches_python_parser(spark, sf001):
    uploads = spark.read.parquet(f"{sf001}/xml_uploads.parquet")
    got = sorted((r["upload_id"], r["seq"], r["field"], r["value"]) for r in xmlsrc.read_xml_docs(uploads).collect())
    want = []
    for r in uploads.select("upload_id", "body").collect():
        try:
            root = ET.fromstring(r["body"])
        except ET.ParseError:
            continue
        for i, el in enumerate(root.findall("field")):
            want.append((r["upload_id"], i, el.get("name"), el.text or ""))
    assert got == sorted(want)


def test_xml_messages_round_trip(spark):
    # made-up record values with characters that need escaping
    recs = spark.createDataFrame(
        [("id:007", "b", ["x & y", "<z>"], 1), ("id:007", "a", ['"q"', " sp "], 0)],
        "rec_id string, field string, vals array<string>, first_seq long",
    )
    msgs = xmlsrc.add_messages(recs).withColumnRenamed("message", "body").withColumn("upload_id", F.lit(1))
    back = rows(xmlsrc.read_xml_docs(msgs), "seq", "field", "value")
    assert back == [(0, "__id__", "id:007"), (1, "a", '"q"'), (2, "a", " sp "), (3, "b", "x & y"), (4, "b", "<z>")]


def _seconds(spark, data):
    return spark.createDataFrame(
        [(s, dt.datetime.fromisoformat(b), v, c) for s, b, v, c in data],
        "stat string, bucket timestamp, vals array<string>, count long",
    )


def test_compaction_keeps_totals_and_two_newest(spark):
    data = [
        ("k", "2021-05-01 10:00:00", ["a"], 1),
        ("k", "2022-05-01 10:00:00", ["a"], 2),
        ("k", "2023-01-03 10:00:00", ["a"], 3),
        ("k", "2023-02-03 10:00:00", ["b"], 4),
        ("k", "2023-02-04 10:00:01", ["b"], 5),
        ("k", "2023-03-05 11:00:00", ["b"], 6),
    ]
    c = ls.compact(_seconds(spark, data))
    got = rows(c, "grain", "bucket", "count")
    assert sum(x[2] for x in got) == 21
    assert got == [
        ("month", dt.datetime(2023, 1, 1), 3),
        ("second", dt.datetime(2022, 5, 1, 10), 2),
        ("second", dt.datetime(2023, 2, 3, 10), 4),
        ("second", dt.datetime(2023, 2, 4, 10, 0, 1), 5),
        ("second", dt.datetime(2023, 3, 5, 11), 6),
        ("year", dt.datetime(2021, 1, 1), 1),
    ]


def test_merge_is_symmetric(spark):
    left = _seconds(spark, [("k", "2023-02-03 10:00:00", ["a"], 1), ("k", "2023-03-03 10:00:00", ["a"], 2)]).withColumn("grain", F.lit("second"))
    right = spark.createDataFrame(
        [("k", "month", dt.datetime(2023, 2, 1), ["a"], 5)], "stat string, grain string, bucket timestamp, vals array<string>, count long"
    )
    a = rows(ls.merge(left, right), "stat", "grain", "bucket", "vals", "count")
    b = rows(ls.merge(right, left), "stat", "grain", "bucket", "vals", "count")
    assert a == b
    assert ("k", "month", dt.datetime(2023, 2, 1), ["a"], 6) in a


def test_query_word_offsets(spark):
    from facetspark.operators.suggest import query_words

    # made-up query texts with padding, a prefix star, a connective and accents
    log = spark.createDataFrame([(1, "  Ket* graur AND hulvalin"), (2, "Morée-x"), (3, None)], "request_id long, query_text string")
    got = rows(query_words(log), "request_id", "raw", "word", "start_offset", "end_offset")
    assert got == [
        (1, "AND", "and", 13, 16),
        (1, "Ket", "ket", 2, 5),
        (1, "graur", "graur", 7, 12),
        (1, "hulvalin", "hulvalin", 17, 25),
        (2, "Morée", "moree", 0, 5),
        (2, "x", "x", 6, 7),
    ]


def test_highlight_marks_first_match(spark):
    from facetspark.operators.ranking import highlight

    # made-up titles; the second value holds the word, in another case and with an accent folded away
    recs = _records(spark, {"r1": {"t": ["no match here", "The red Föx jumps over the fox"]}, "r2": {"t": ["hen"]}})
    got = rows(highlight(recs, "t", "fox", context=2), "rec_id", "snippet")
    assert got == [("r1", "red <em>Föx</em> jumps")]
    got = rows(highlight(recs, "t", "red fox", context=2), "rec_id", "snippet")
    assert got == [("r1", "The <em>red Föx</em> jumps")]
    got = rows(highlight(_records(spark, {"r": {"t": ["(Fox, fox-hen!)"]}}), "t", "Fox hen"), "rec_id", "snippet")
    assert got == [("r", "(Fox, <em>fox-hen</em>!)")]
