"""Letters with marks and XML with a prolog, on values made up for the tests."""

from pyspark.sql import functions as F

from facetspark.functions.analysis import analyze, analyze_python
from facetspark.sources.xml import read_xml_docs, read_xml_files


def test_letters_with_marks_or_strokes_fold_to_their_base(spark):
    text = "Ǿre ǽon Łódź ĐẸ İzmir Straße œuvre ệ ħ Smørrebrød"
    want = ["ore", "aeon", "lodz", "de", "izmir", "strasse", "oeuvre", "e", "h", "smorrebrod"]
    assert spark.createDataFrame([(text,)], "t string").select(analyze(F.col("t"))).first()[0] == want
    assert analyze_python(text) == want


BODIES = {
    1: '<?xml version="1.0" encoding="UTF-8"?>\n<doc><field name="a">x</field></doc>',
    2: '<!-- first --><!-- second -->\n<doc><field name="a">x</field></doc>\n<!-- last -->',
    3: '<doc><field name="a">x</field><!-- within --></doc>',
    4: '<?xml version="1.0"?><doc><field name="a">x</fie',
    5: '<!-- <doc></doc> -->',
    6: '<doc><field name="a">x</field></doc> more',
    7: None,
}


def test_well_formed_bodies_may_have_declarations_and_comments(spark):
    rows = read_xml_docs(spark.createDataFrame(list(BODIES.items()), "upload_id long, body string")).collect()
    assert sorted(tuple(r) for r in rows) == [(i, 0, "a", "x") for i in (1, 2, 3)]


def test_files_are_read_whole(spark, tmp_path):
    for i in (1, 2, 4):
        (tmp_path / f"{i}.xml").write_text(BODIES[i])
    rows = read_xml_files(spark, str(tmp_path)).collect()
    assert sorted((r.file[-5:], r.seq, r.field, r.value) for r in rows) == [("1.xml", 0, "a", "x"), ("2.xml", 0, "a", "x")]
