"""Facet values that differ only in spelling, on records made up for the test."""

from facetspark.operators.facets import value_variants


def test_forms_of_a_value_share_their_records(spark):
    field = "untokenized.type"
    rows = [
        ("c", "1", field, ["Book", "book", "Book"]),
        ("c", "2", field, ["Book"]),
        ("c", "3", field, ["BÓOK!", None, "--"]),
        ("c", "4", field, ["Map", "-"]),
        ("d", "5", field, ["map", "Map"]),
        ("c", "6", "dc:title", ["map"]),
    ]
    records = spark.createDataFrame(rows, "collection string, rec_id string, field string, vals array<string>")
    assert {tuple(r) for r in value_variants(records).collect()} == {
        ("c", field, "Book", 2, "Book", 3),
        ("c", field, "book", 1, "Book", 3),
        ("c", field, "BÓOK!", 1, "Book", 3),
        ("d", field, "map", 1, "Map", 1),
        ("d", field, "Map", 1, "Map", 1),
    }
