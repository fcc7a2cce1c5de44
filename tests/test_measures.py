"""Measures of logged requests by calendar bucket, on events made up for the test."""

from datetime import UTC, datetime

from pyspark.sql import functions as F

from facetspark.operators import logstats as ls


def test_requests_are_counted_once_a_bucket_without_keeping_their_ids(spark):
    at = [datetime(2024, 3, d, 12, tzinfo=UTC) for d in (1, 1, 2)]
    values = [["a", "a", "b"], ["a"], ["a", "a"]]
    events = [(r, at[r], i, "kind", v) for r, held in enumerate(values) for i, v in enumerate(held)]
    events = spark.createDataFrame(events, "request_id long, ts timestamp, seq int, name string, value string")
    measures = ls.custom_measures(ls.combinations(ls.log_requests(events), [("kind",)]))
    rows = measures.select("grain", F.dayofmonth("bucket"), F.col("vals")[0], "n", "n_requests").collect()
    assert sorted(map(tuple, rows)) == [
        ("day", 1, "a", 3, 2), ("day", 1, "b", 1, 1), ("day", 2, "a", 2, 1), ("month", 1, "a", 5, 3), ("month", 1, "b", 1, 1),
    ]
    assert "count(distinct" not in measures._jdf.queryExecution().optimizedPlan().toString()
