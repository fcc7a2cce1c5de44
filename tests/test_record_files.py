"""XML bodies and record files; all of them are made up, some broken on purpose."""

from datetime import datetime

from facetspark.plans.indexing import index_record_files
from facetspark.sources.xml import read_fields, write_record_files

ONE = '<doc><field name="a">{}</field></doc>'


def value(text):
    fields = read_fields(ONE.format(text))
    return fields and fields[0]["value"]


def test_values_are_read_as_written():
    assert value("  \n ") == "  \n "
    assert value("x<!-- c -->y") == "xy"
    assert value("<![CDATA[<!-- kept -->]]>&amp;&#233;") == "<!-- kept -->&é"
    assert value("") == "" and read_fields('<doc><field name="a"/></doc>') == [{"name": "a", "value": ""}]
    assert read_fields("<!DOCTYPE doc>" + ONE.format("x")) == [{"name": "a", "value": "x"}]
    assert read_fields('<?xml version="1.0" encoding="latin1"?>' + ONE.format("é"))[0]["value"] == "é"


def test_only_one_well_formed_document_counts():
    whole = ONE.format("x")
    for broken in (None, "", whole + whole, whole.replace("</field>", ""), whole + "text", whole[:-3], whole.replace("doc", "add")):
        assert read_fields(broken) is None
    assert read_fields('<doc><field name="a">x</field></doc>text</doc>') is None
    assert read_fields("<doc/>") == []


def test_files_give_the_same_index_however_records_are_spread(spark, tmp_path):
    body = lambda key, *v: f'<doc><field name="__id__">{key}</field>' + "".join(ONE.format(x)[5:-6] for x in v) + "</doc>"
    bodies = [body("r1", "Old"), body("r1", "Red\nfox", "red"), body("r2", "rèd"), body("r2", "x")[:-4], "\x1e\x1fred", body("", "y")]
    rows = [(i, "c", datetime(2024, 1, 1 + i), b) for i, b in enumerate(bodies)]
    schema = "upload_id long, collection string, received_ts timestamp, body string"
    found = []
    for files, order in ((1, 1), (3, -1)):
        path = f"{tmp_path}/{files}"
        write_record_files(spark.createDataFrame(rows[::order], schema).repartition(files), path)
        found.append(sorted(map(tuple, index_record_files(spark, path, f"{path}-out").collect())))
        aside = spark.read.parquet(f"{path}-out/quarantine").collect()
        assert {(3, "not_well_formed"), (5, "missing_id")} < {tuple(r) for r in aside}
    assert found[0] == found[1] == [("c", "a", "fox", 1), ("c", "a", "red", 2)]
