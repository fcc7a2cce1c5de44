"""Records from XML uploads; all bodies are made up, some of them broken on purpose."""

from datetime import datetime

from facetspark.plans.indexing import load_xml_uploads


def body(*fields):
    return "<doc>" + "".join(f'<field name="{n}">{v}</field>' for n, v in fields) + "</doc>"


UPLOADS = [
    # upload, day of arrival, body
    (1, 1, body(("__id__", "up:01"), ("title", "old"), ("note", "gone after the replacement"))),
    (2, 3, '<?xml version="1.0"?>' + body(("title", "a &amp; b"), ("__id__", "up:01"), ("title", "second"))),
    (3, 2, body(("__id__", "up:01"), ("title", "late but older"))),
    (4, 1, body(("__id__", "up:02"), ("title", "tie, lower upload"))),
    (5, 1, body(("__id__", "up:02"), ("title", "tie, higher upload"))),
    (6, 9, body(("__id__", "up:01"), ("title", "cut"))[:-9]),
    (7, 9, body(("title", "no id"))),
    (8, 9, body(("__id__", ""), ("title", "empty id"))),
]


def test_latest_upload_replaces_the_record_and_broken_ones_are_set_aside(spark, tmp_path):
    rows = [(i, "archive", f"up_{i}", datetime(2024, 1, day), text) for i, day, text in UPLOADS]
    schema = "upload_id long, collection string, ident string, received_ts timestamp, body string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/xml_uploads.parquet")
    records = load_xml_uploads(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert sorted((r.rec_id, r.upload_id, r.collection, r.field, r.vals) for r in records) == [
        ("up:01", 2, "archive", "title", ["a & b", "second"]),
        ("up:02", 5, "archive", "title", ["tie, higher upload"]),
    ]
    aside = spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    assert sorted(tuple(r) for r in aside) == [(6, "not_well_formed"), (7, "missing_id"), (8, "missing_id")]
