"""XML records in and out.

Input bodies are one ``<doc>`` of ``<field name="...">value</field>`` elements. An
XML parser reads each body as a whole, so a body is either well-formed or gives
nothing: values keep their white space, entities, character references and CDATA
are decoded, comments are left out, and a declaration or document type may come
first. An empty element is the empty string.

Record files hold many records. Two control characters that no XML document may
contain separate the records and their parts, so a body can hold line breaks, and a
broken one cannot reach into the next. Spark splits such files anywhere.

Output messages escape ``& < > " '`` in names and values, and put the id
field first, so reading the add messages back gives the same values.
"""

from __future__ import annotations

from collections.abc import Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

RECORD_END, PART_END = "\x1e", "\x1f"

_FIELDS = pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))


def read_fields(body: str | None) -> list[dict[str, str | None]] | None:
    """``name`` and ``value`` of each field element of a body; None if it is not one well-formed ``<doc>``."""
    fields: list[dict[str, str | None]] = []
    path: list[str] = []
    text: list[str] = []

    def start(tag: str, attributes: dict[str, str]) -> None:
        path.append(tag)
        if path == ["doc", "field"]:
            text.clear()
            fields.append({"name": attributes.get("name"), "value": ""})

    def end(tag: str) -> None:
        if path == ["doc", "field"]:
            fields[-1]["value"] = "".join(text)
        path.pop()
        if not path and tag != "doc":
            raise ValueError(tag)

    parser = expat.ParserCreate("utf-8")
    parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, text.append
    try:
        parser.Parse((body or "").encode("utf-8"), True)
    except (expat.ExpatError, ValueError):
        return None
    return fields


def parse_bodies(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``doc`` (the fields of a well-formed body, else null) and ``well_formed``."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = pa.array([read_fields(b.as_py()) for b in batch.column(body)], _FIELDS)
            yield pa.RecordBatch.from_arrays([*batch.columns, doc], [*batch.schema.names, "doc"])

    # a step of its own, so that no later one makes Spark parse a body again
    parsed = df.mapInArrow(parse, StructType([*df.schema.fields, StructField("doc", from_arrow_type(_FIELDS))]))
    return parsed.withColumn("well_formed", F.col("doc").isNotNull())


def field_rows(parsed: DataFrame, key: str = "upload_id") -> DataFrame:
    """``key, seq, field, value`` for every field element of well-formed bodies."""
    rows = parsed.select(F.col(key), F.posexplode("doc").alias("seq", "f"))
    return rows.select(F.col(key), F.col("seq").cast("int").alias("seq"), F.col("f.name").alias("field"), "f.value")


def read_xml_docs(uploads: DataFrame) -> DataFrame:
    """Uploaded bodies as field rows in value order: ``upload_id, seq, field, value``."""
    return field_rows(parse_bodies(uploads))


def read_xml_files(spark: SparkSession, path: str) -> DataFrame:
    """Files of one ``<doc>`` each as field rows: ``file, seq, field, value``."""
    files = spark.read.text(path, wholetext=True)
    bodies = files.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("body"))
    return field_rows(parse_bodies(bodies), "file")


def write_record_files(records: DataFrame, path: str) -> None:
    """Write ``upload_id, collection, received_ts, body`` as record files below ``path``."""
    parts = F.col("upload_id"), F.col("collection"), F.unix_micros("received_ts"), F.col("body")
    line = F.concat_ws(PART_END, *(p.cast("string") for p in parts))
    records.select(line).write.option("lineSep", RECORD_END).text(path)


def read_record_files(spark: SparkSession, path: str) -> DataFrame:
    """The records of all files below ``path``, as :func:`write_record_files` takes them."""
    lines = spark.read.option("lineSep", RECORD_END).text(path)
    part = F.split("value", PART_END, 4)
    return lines.select(
        F.get(part, 0).try_cast("long").alias("upload_id"),
        F.get(part, 1).alias("collection"),
        F.timestamp_micros(F.get(part, 2).try_cast("long")).alias("received_ts"),
        F.get(part, 3).alias("body"),
    )


def escape_xml(c: Column) -> Column:
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for ch, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;")):
        out = F.replace(out, F.lit(ch), F.lit(ent))
    return out


def field_elements(name: Column, values: Column) -> Column:
    """Concatenated ``<field name=...>v</field>`` elements for an array of values."""
    n = escape_xml(name)
    return F.array_join(
        F.transform(
            values,
            lambda v: F.concat(F.lit('<field name="'), n, F.lit('">'), escape_xml(v), F.lit("</field>")),
        ),
        "",
    )


def add_messages(records: DataFrame, id_field: str = "__id__") -> DataFrame:
    """One ``<doc>`` per record: ``rec_id, kind='add', message``.

    ``records`` are long-form rows with ``first_seq`` giving each field's
    first appearance; fields follow in that order after the id field.
    """
    r = records.filter(F.col("field") != id_field)
    per_rec = r.groupBy("rec_id").agg(
        F.array_sort(F.collect_list(F.struct("first_seq", "field", "vals"))).alias("fs")
    )
    body = F.array_join(F.transform("fs", lambda x: field_elements(x["field"], x["vals"])), "")
    msg = F.concat(
        F.lit("<doc>"),
        field_elements(F.lit(id_field), F.array(F.col("rec_id"))),
        body,
        F.lit("</doc>"),
    )
    return per_rec.select("rec_id", F.lit("add").alias("kind"), msg.alias("message"))


def delete_messages(ids: DataFrame) -> DataFrame:
    """``rec_id, kind='delete', message`` for ids whose record was deleted."""
    msg = F.concat(F.lit("<delete><id>"), escape_xml(F.col("rec_id")), F.lit("</id></delete>"))
    return ids.select("rec_id", F.lit("delete").alias("kind"), msg.alias("message"))
