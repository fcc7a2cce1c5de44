"""Indexing jobs: change log to current records, XML uploads, postings and dictionary.

Each job reads the input tables, writes its tables under an output folder
(by default a fresh folder below the session's ``spark.checkpoint.dir``) and
returns the written table read back, so the returned DataFrame has a short
lineage and survives lost executors.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetspark.operators.postings import build_postings, term_dictionary, write_sorted
from facetspark.sources import xml as xmlsrc
from facetspark.sources.changes import (
    public_columns,
    current_records,
    delete_marks,
    record_fields_of,
    rejected_adds,
    winning_changes,
)
from facetspark.tables import new_output_dir, read_table

DEFAULT_CUTOFF = "2025-01-01T00:00:00Z"


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir or new_output_dir(spark, job)


def index_record_changes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current record per id from the whole change log; written partitioned by collection.

    Writes ``records/`` (partitioned by collection) and ``rejects/`` (adds
    without an id). Rerunning over the same input writes the same rows.
    """
    out = _out(spark, out_dir, "index_record_changes")
    changes = read_table(spark, base_dir, "record_changes")
    fields = read_table(spark, base_dir, "record_fields")
    recs = public_columns(current_records(changes, fields))
    recs.write.mode("overwrite").partitionBy("collection").parquet(os.path.join(out, "records"))
    rejected_adds(changes, fields).write.mode("overwrite").parquet(os.path.join(out, "rejects"))
    back = spark.read.parquet(os.path.join(out, "records"))
    return back.select("collection", "rec_id", "field", "vals", "n_vals")


def route_collections(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records keyed by ``(collection, rec_id)``, written per collection, with counts per collection.

    A change only affects the record of its own collection. Reading one
    collection back prunes to its partition folder.
    """
    out = _out(spark, out_dir, "route_collections")
    changes = read_table(spark, base_dir, "record_changes")
    fields = read_table(spark, base_dir, "record_fields")
    recs = public_columns(current_records(changes, fields, key=("collection", "rec_id")))
    path = os.path.join(out, "records")
    recs.write.mode("overwrite").partitionBy("collection").parquet(path)
    back = spark.read.parquet(path)
    return back.groupBy("collection").agg(
        F.count_distinct("rec_id").alias("n_records"), F.sum("n_vals").cast("long").alias("n_values")
    )


def read_collection(spark: SparkSession, records_path: str, collection: str) -> DataFrame:
    """One collection of a routed record table; the filter prunes to its partition."""
    return spark.read.parquet(records_path).filter(F.col("collection") == collection)


def build_postings_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Postings of current records, written sorted by field and term."""
    out = _out(spark, out_dir, "build_postings")
    changes = read_table(spark, base_dir, "record_changes")
    fields = read_table(spark, base_dir, "record_fields")
    p = build_postings(current_records(changes, fields)).select(
        "rec_id", "field", "term", "tf", "positions", "field_len"
    )
    path = os.path.join(out, "postings")
    write_sorted(p, path, ["field", "term", "rec_id"])
    return spark.read.parquet(path)


def build_search_index(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write postings (sorted by term) and the term dictionary of one snapshot.

    Both tables derive from the same written postings, so they always agree.
    Returns the dictionary: ``collection, field, term, df``.
    """
    out = _out(spark, out_dir, "build_search_index")
    changes = read_table(spark, base_dir, "record_changes")
    fields = read_table(spark, base_dir, "record_fields")
    p = build_postings(current_records(changes, fields))
    ppath = os.path.join(out, "postings")
    write_sorted(p, ppath, ["term", "field", "rec_id"])
    dpath = os.path.join(out, "dictionary")
    d = term_dictionary(spark.read.parquet(ppath))
    write_sorted(d, dpath, ["field", "term", "collection"])
    return spark.read.parquet(dpath).select("collection", "field", "term", "df")


def _write_snapshot(state: DataFrame, records: DataFrame, path: str) -> None:
    state.write.mode("overwrite").parquet(os.path.join(path, "state"))
    records.write.mode("overwrite").partitionBy("collection").parquet(os.path.join(path, "records"))


def snapshot_changes(
    spark: SparkSession, changes: DataFrame, fields: DataFrame, path: str
) -> None:
    """Write a snapshot: per-id winning change (with delete marks) and current records."""
    state = winning_changes(changes, fields)
    recs = record_fields_of(state, fields, ("rec_id",))
    _write_snapshot(state, recs, path)


def apply_changes(
    spark: SparkSession, snapshot: str, changes: DataFrame, fields: DataFrame, path: str
) -> None:
    """Merge new changes into a snapshot and write the result to ``path``.

    Only ids touched by the new changes are re-decided: their old state row
    and their new winner are compared on ``(change_seq, is_delete)``, so a
    late change older than the applied one loses, and a remembered delete
    keeps a late older add from restoring the record. Untouched state and
    records pass through anti-joins.
    """
    old_state = spark.read.parquet(os.path.join(snapshot, "state"))
    old_recs = spark.read.parquet(os.path.join(snapshot, "records"))
    new_w = winning_changes(changes, fields)
    touched = new_w.select("rec_id")
    both = old_state.join(touched, "rec_id", "left_semi").unionByName(new_w)
    best = both.groupBy("rec_id").agg(
        F.max(F.struct("change_seq", "is_delete", "txn_id", "collection")).alias("w")
    ).select("rec_id", "w.collection", "w.txn_id", "w.change_seq", "w.is_delete")
    changed = best.join(
        old_state.select("rec_id", F.col("txn_id").alias("old_txn")), "rec_id", "left"
    ).filter(F.col("old_txn").isNull() | (F.col("old_txn") != F.col("txn_id")))
    changed = changed.drop("old_txn")
    state = old_state.join(changed.select("rec_id"), "rec_id", "left_anti").unionByName(changed)
    kept_recs = old_recs.join(changed.select("rec_id"), "rec_id", "left_anti")
    new_recs = record_fields_of(changed, fields, ("rec_id",))
    recs = kept_recs.unionByName(new_recs.select(*old_recs.columns))
    _write_snapshot(state, recs, path)


def incremental_index_update(
    spark: SparkSession, base_dir: str, cutoff: str = DEFAULT_CUTOFF, out_dir: str | None = None
) -> DataFrame:
    """Snapshot of changes received before ``cutoff``, then merge the later ones.

    The result equals :func:`index_record_changes` over all input for any
    cut-off.
    """
    out = _out(spark, out_dir, "incremental_index_update")
    changes = read_table(spark, base_dir, "record_changes")
    fields = read_table(spark, base_dir, "record_fields")
    c = F.lit(cutoff).try_cast("timestamp")
    snap = os.path.join(out, "snapshot-0")
    snapshot_changes(spark, changes.filter(F.col("received_ts") < c), fields, snap)
    nxt = os.path.join(out, "snapshot-1")
    apply_changes(spark, snap, changes.filter(F.col("received_ts") >= c), fields, nxt)
    return public_columns(spark.read.parquet(os.path.join(nxt, "records")))


def load_xml_uploads(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse XML uploads, quarantine broken ones, upsert parsed records by the id inside."""
    return load_records(read_table(spark, base_dir, "xml_uploads"), _out(spark, out_dir, "load_xml_uploads"))


def load_records(uploads: DataFrame, out: str) -> DataFrame:
    """Records from ``upload_id, collection, received_ts, body``, written below ``out``.

    Writes ``quarantine/`` (upload_id, reason), ``field_rows/`` and
    ``records/``. Per key the upload with the latest ``received_ts`` wins,
    ties to the higher ``upload_id``, and replaces the whole record.
    """
    spark = uploads.sparkSession
    path = os.path.join(out, "parsed")
    parsed = xmlsrc.parse_bodies(uploads).select("upload_id", "collection", "received_ts", "well_formed", "doc")
    parsed.write.mode("overwrite").parquet(path)
    parsed = spark.read.parquet(path)
    xmlsrc.field_rows(parsed).write.mode("overwrite").parquet(os.path.join(out, "field_rows"))
    keys = F.filter("doc", lambda f: f["name"] == "__id__")
    parsed = parsed.withColumn("key", F.get(keys, 0)["value"])
    reason = F.when(~F.col("well_formed"), "not_well_formed").when(F.coalesce("key", F.lit("")) == "", "missing_id")
    parsed = parsed.withColumn("reason", reason)
    aside = parsed.filter("reason is not null").select("upload_id", "reason")
    aside.write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    good = parsed.filter("reason is null")
    latest = good.groupBy("key").agg(F.max(F.struct("received_ts", "upload_id")).alias("w")).select("w.upload_id")
    rows = good.join(latest, "upload_id", "left_semi").select(
        F.col("key").alias("rec_id"), "upload_id", "collection", F.posexplode("doc").alias("seq", "f")
    )
    recs = rows.filter("f.name <> '__id__'").groupBy("rec_id", F.col("f.name").alias("field")).agg(
        F.first("upload_id").alias("upload_id"),
        F.first("collection").alias("collection"),
        F.array_sort(F.collect_list(F.struct("seq", "f.value"))).alias("sv"),
    )
    recs = recs.select(
        "rec_id", "upload_id", "collection", "field", F.transform("sv", lambda x: x["value"]).alias("vals")
    )
    recs.write.mode("overwrite").partitionBy("collection").parquet(os.path.join(out, "records"))
    back = spark.read.parquet(os.path.join(out, "records"))
    return back.select("rec_id", "upload_id", "collection", "field", "vals")


def index_record_files(spark: SparkSession, files: str, out_dir: str | None = None) -> DataFrame:
    """Load the XML record files below ``files`` and index the terms of the latest version of each record.

    Writes what :func:`load_records` does, and ``dictionary/``, which it returns:
    ``collection, field, term, df``. The result depends on the records alone, not
    on how they are spread over files.
    """
    out = _out(spark, out_dir, "index_record_files")
    records = load_records(xmlsrc.read_record_files(spark, files), out)
    path = os.path.join(out, "dictionary")
    write_sorted(term_dictionary(build_postings(records)), path, ["field", "term", "collection"])
    return spark.read.parquet(path).select("collection", "field", "term", "df")


def write_xml_updates(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current records as ``<doc>`` add messages and deleted ids as delete messages.

    Writes the messages as text files under ``xml/`` (one message per line)
    and as a table under ``messages/``.
    """
    out = _out(spark, out_dir, "write_xml_updates")
    changes = read_table(spark, base_dir, "record_changes")
    fields = read_table(spark, base_dir, "record_fields")
    recs = current_records(changes, fields)
    msgs = xmlsrc.add_messages(recs).unionByName(xmlsrc.delete_messages(delete_marks(changes, fields)))
    mpath = os.path.join(out, "messages")
    msgs.write.mode("overwrite").parquet(mpath)
    back = spark.read.parquet(mpath)
    back.select("message").write.mode("overwrite").text(os.path.join(out, "xml"))
    return back


# ---------------------------------------------------------------- DuckDB statements of the defaults


def _terms_sql() -> str:
    from facetspark.functions.analysis import fold_sql
    from facetspark.operators.postings import KEYWORD_FIELD_SQL, TOKENS_SQL
    from facetspark.sources.changes import CURRENT_RECORDS_SQL

    return f"""cr AS ({CURRENT_RECORDS_SQL}), {TOKENS_SQL},
tm AS (SELECT collection, rec_id, field, pos, {fold_sql('token')} AS term FROM tk),
kwv AS (SELECT collection, rec_id, field, unnest(vals) AS term, unnest(range(len(vals))) AS i, len(vals) AS n
        FROM cr WHERE {KEYWORD_FIELD_SQL}),
terms AS (SELECT collection, rec_id, field, term FROM tm UNION ALL SELECT collection, rec_id, field, term FROM kwv)"""


BUILD_SEARCH_INDEX_SQL = f"""WITH {_terms_sql()}
SELECT collection, field, term, count(DISTINCT rec_id) AS df FROM terms GROUP BY ALL"""
BUILD_POSTINGS_SQL = f"""WITH {_terms_sql()},
flen AS (SELECT rec_id, field, count(*) AS field_len FROM tm GROUP BY ALL)
SELECT rec_id, field, term, CAST(count(*) AS INTEGER) AS tf, list(pos ORDER BY pos) AS positions,
       CAST(any_value(field_len) AS INTEGER) AS field_len
FROM tm JOIN flen USING (rec_id, field) GROUP BY rec_id, field, term
UNION ALL
SELECT rec_id, field, term, CAST(count(*) AS INTEGER), list(CAST(i * 100 AS INTEGER) ORDER BY i), CAST(any_value(n) AS INTEGER)
FROM kwv GROUP BY rec_id, field, term"""
ROUTE_COLLECTIONS_SQL = """WITH ch AS (SELECT DISTINCT * FROM record_changes),
fl AS (SELECT DISTINCT * FROM record_fields),
eff AS (SELECT * FROM ch WHERE rec_id IS NOT NULL
        AND (op = 'delete' OR (op = 'add' AND txn_id IN (SELECT txn_id FROM fl)))),
win AS (SELECT * FROM eff QUALIFY row_number() OVER (
          PARTITION BY collection, rec_id ORDER BY change_seq DESC, (op = 'delete') DESC) = 1),
live AS (SELECT * FROM win WHERE op = 'add')
SELECT live.collection, count(DISTINCT live.rec_id) AS n_records,
       CAST(coalesce(sum((SELECT count(*) FROM fl WHERE fl.txn_id = live.txn_id AND fl.value IS NOT NULL)), 0) AS BIGINT)
         AS n_values
FROM live GROUP BY live.collection"""
