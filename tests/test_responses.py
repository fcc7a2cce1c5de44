"""What users do with responses, on a small log made up for the test."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from facetspark.operators.responses import facet_use, measures_by_period, query_rewrites, query_steps

T = datetime(2024, 2, 28, 23, 0)
SCHEMA = (
    "response_id long, ts timestamp, collection string, client string, query_text string, "
    "filters array<struct<field: string, relation: string, modifier: string, term: string>>, total long, "
    "facets array<struct<field: string, terms: array<struct<term: string, count: long>>>>, opened array<int>"
)


def response(i, minute, client="ann", query="", chosen=(), offered=(), total=1, opened=(), collection="c"):
    filters = [("type", relation, None, term) for relation, term in chosen]
    facets = [("type", [(v, 1) for v in offered])] if offered else []
    return (i, T + timedelta(minutes=minute), collection, client, query, filters, total, facets, list(opened))


@pytest.fixture(scope="module")
def log(spark):
    rows = [
        response(1, 0, query="Red  FOX", offered=("book", "map", "book", None)),
        response(2, 30, query="red fox", chosen=[("exact", "book")], offered=("book", "map")),
        response(4, 30, query="fox", chosen=[("=", "map"), ("<", "map")], total=0),
        response(3, 30, query="réd fox", opened=(1, 1)),  # before 4: same instant, lower id
        response(5, 61, query=None, offered=("map",)),
        response(6, 61, client="bob", query="*", chosen=[("exact", "map")], total=0),
        response(7, 62, client=None, query="red", offered=("map",), total=9),
        response(8, 63, query="red", chosen=[("exact", "map")], collection="d"),
    ]
    # one client without pause, over many partitions
    rows += [response(100 + i, i, "robot", f"q{i // 50}", offered=("map",)) for i in range(1000)]
    rows.append(response(2000, 1010, "robot", "q", chosen=[("exact", "map")]))
    return spark.createDataFrame(rows + rows[:3] + rows[-3:], SCHEMA)


def test_steps_of_chains(log):
    found = query_steps(log).collect()
    assert sum(r.n_responses for r in found) == 1008
    people = sorted(tuple(r) for r in found if r.client != "robot")
    later = T + timedelta(minutes=61)
    assert people == [
        ("ann", "c", T, 1, "red fox", 3, 2, False),
        ("ann", "c", T, 2, "fox", 1, 0, True),
        ("ann", "c", later, 1, "", 1, 0, True),
        ("ann", "d", T + timedelta(minutes=63), 1, "red", 1, 0, True),
        ("bob", "c", later, 1, "", 1, 0, True),
    ]
    robot = sorted((r.step, r.q, r.n_responses, r.chain_start, r.given_up) for r in found if r.client == "robot")
    assert robot == [(i + 1, f"q{i}", 50, T, False) for i in range(20)] + [(21, "q", 1, T, True)]


def test_offers_that_are_followed(log):
    found = {(r.collection, r.value): (r.n_offered, r.n_followed) for r in facet_use(log).collect()}
    # of the robot's offers, those of the last half hour before its filter; of Ann's, the first two
    assert found == {("c", "book"): (1, 1), ("c", "map"): (1003, 22)}


def test_measures_of_the_caller(log):
    people = log.filter("client is null or client <> 'robot'")
    own = {"spread": F.max("total") - F.min("total"), "who": F.array_sort(F.collect_set("client"))}
    rows = {(r.collection, r.grain, r.bucket): r[3:] for r in measures_by_period(people, own).collect()}
    assert rows["c", "all", None] == (9, ["ann", "bob"])
    assert rows["c", "day", datetime(2024, 2, 29)] == (9, ["ann", "bob"])
    assert rows["c", "hour", datetime(2024, 2, 28, 23)] == (1, ["ann"])
    assert len(rows) == 12
    quality = measures_by_period(people, t0=(2024, 2, 29), t1=(2024, 2)).filter("grain = 'all' and collection = 'c'")
    assert tuple(quality.first())[3:] == (3, pytest.approx(1 / 3), 0.0, 9, 2)


def test_rewrites_of_failed_queries(spark):
    rows = [
        response(1, 0, query="foks", total=0),
        response(2, 1, query="Foks!", total=0),  # the same step
        response(3, 2, query="fix", total=0, opened=()),
        response(4, 3, query="fox", opened=(1,)),
        response(5, 4, query="", opened=(1,)),
        response(6, 5, query="hen", total=0),
        response(7, 6, query="hen", total=3),  # found something after all
        response(8, 90, query="foks", total=0),  # a new chain, without success
        response(9, 0, client="bob", query="owl", total=0),
        response(10, 1, client="bob", query="red", total=2),
        response(11, 2, client="bob", query="owl", opened=(0,)),
        response(12, 3, client="bob", query="*", total=2),
        response(13, 4, client="bob", query="owl", opened=(0,)),
        response(14, 5, client="bob", query="owls", opened=(0,)),
        response(15, 0, client="cat", query="foks", total=0),
        response(16, 1, client="cat", query="fox", opened=(2,)),
    ]
    found = query_rewrites(spark.createDataFrame(rows + rows[:4], SCHEMA)).collect()
    assert {(r.q, r.rewrite): (r.n_steps, r.n_clients) for r in found} == {
        ("foks", "fox"): (2, 2),
        ("foks", None): (1, 1),
        ("fix", "fox"): (1, 1),
        ("owl", "owls"): (1, 1),
    }
