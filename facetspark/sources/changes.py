"""Current records from a change log of add and delete transactions.

Inputs
------
changes: ``txn_id, collection, rec_id, op ('add'|'delete'), change_seq, ...``
fields:  ``txn_id, rec_id, seq, field, value`` - one row per value of an add.

Rules
-----
* Rows delivered twice (identical copies) count once.
* A change is *effective* if it is a delete, or an add with at least one field
  row. Adds without an id are rejected, not applied.
* Per key the effective change with the highest ``change_seq`` wins; a delete
  wins a tie. The record exists only if the winner is an add, and its document
  is exactly that add's values (whole-document replacement).

Scale notes
-----------
Winner selection is one aggregation keyed by record id, with partial
(map-side) aggregation, so a record re-harvested millions of times costs one
partial row per map task. Field rows are joined to the winners on ``txn_id``
*before* grouping, so superseded versions never reach the grouping shuffle.
The grouping is keyed by ``(rec_id, field)``, which keeps the output hash
partitioned on the record id for the postings build that follows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def effective_changes(changes: DataFrame, fields: DataFrame) -> DataFrame:
    """Deletes plus adds that carry at least one field row (with their ids)."""
    field_txns = fields.select("txn_id").distinct()
    adds = changes.filter(F.col("op") == "add").join(field_txns, "txn_id", "left_semi")
    deletes = changes.filter(F.col("op") == "delete")
    return adds.unionByName(deletes).filter(F.col("rec_id").isNotNull())


def winning_changes(
    changes: DataFrame, fields: DataFrame, key: Sequence[str] = ("rec_id",)
) -> DataFrame:
    """One row per key: the winning change (``txn_id, change_seq, collection, is_delete``)."""
    eff = effective_changes(changes, fields)
    win = F.max(
        F.struct(
            F.col("change_seq"),
            (F.col("op") == "delete").alias("is_delete"),
            F.col("txn_id"),
            F.col("collection"),
        )
    ).alias("w")
    out = eff.groupBy(*key).agg(win)
    cols = [F.col(k) for k in key]
    if "collection" not in key:
        cols.append(F.col("w.collection").alias("collection"))
    return out.select(
        *cols,
        F.col("w.txn_id").alias("txn_id"),
        F.col("w.change_seq").alias("change_seq"),
        F.col("w.is_delete").alias("is_delete"),
    )


def values_in_order(seq_values: F.Column) -> F.Column:
    """From a set of ``struct(seq, value)``: non-null values in seq order."""
    ordered = F.array_sort(seq_values)
    return F.transform(F.filter(ordered, lambda x: x["value"].isNotNull()), lambda x: x["value"])


def record_fields_of(winners: DataFrame, fields: DataFrame, key: Sequence[str]) -> DataFrame:
    """Group the field rows of the winning adds into ``vals`` per record and field.

    Identical redelivered rows collapse in the ``collect_set`` of
    ``(seq, value)``; a repeated value at another ``seq`` is kept.
    """
    adds = winners.filter(~F.col("is_delete")).drop("is_delete")
    f = fields.select("txn_id", "seq", "field", "value")
    joined = f.join(adds, "txn_id")
    group = list(key) + ["field"]
    carry = [c for c in ("collection", "txn_id", "change_seq") if c not in group]
    out = joined.groupBy(*group).agg(
        *[F.first(c).alias(c) for c in carry],
        F.collect_set(F.struct("seq", "value")).alias("sv"),
    )
    return out.select(
        "collection",
        "rec_id",
        "field",
        values_in_order(F.col("sv")).alias("vals"),
        F.element_at(F.array_sort("sv"), 1)["seq"].alias("first_seq"),
        "txn_id",
        "change_seq",
    ).withColumn("n_vals", F.size("vals"))


def current_records(
    changes: DataFrame, fields: DataFrame, key: Sequence[str] = ("rec_id",)
) -> DataFrame:
    """Current records in long form: one row per record and field.

    Columns: ``collection, rec_id, field, vals array<string>, n_vals int,
    first_seq, txn_id, change_seq``. ``key`` is ``("rec_id",)`` for one id space over all
    collections, or ``("collection", "rec_id")`` for ids local to each
    collection.
    """
    winners = winning_changes(changes, fields, key)
    return record_fields_of(winners, fields, key)


def current_ids(changes: DataFrame, fields: DataFrame) -> DataFrame:
    """``collection, rec_id`` of every current record, once each.

    An add wins only if it carries field rows, so the winners tell which records
    exist, and no value has to be joined or grouped.
    """
    return winning_changes(changes, fields).filter(~F.col("is_delete")).select("collection", "rec_id")


def rejected_adds(changes: DataFrame, fields: DataFrame) -> DataFrame:
    """Adds with field rows but no record id: ``txn_id, collection, reason``."""
    field_txns = fields.select("txn_id").distinct()
    return (
        changes.filter((F.col("op") == "add") & F.col("rec_id").isNull())
        .join(field_txns, "txn_id", "left_semi")
        .select("txn_id", "collection", F.lit("missing_id").alias("reason"))
        .distinct()
    )


def delete_marks(changes: DataFrame, fields: DataFrame) -> DataFrame:
    """Ids whose winning change is a delete: ``rec_id, collection, txn_id, change_seq``."""
    w = winning_changes(changes, fields)
    return w.filter(F.col("is_delete")).drop("is_delete")


def public_columns(records: DataFrame) -> DataFrame:
    """The public shape of current records."""
    return records.select("collection", "rec_id", "field", "vals", F.col("n_vals").cast("int"))


# DuckDB statement of the current records (tables registered as views).
CURRENT_RECORDS_SQL = """
WITH ch AS (SELECT DISTINCT * FROM record_changes),
fl AS (SELECT DISTINCT * FROM record_fields),
eff AS (
  SELECT * FROM ch
  WHERE rec_id IS NOT NULL
    AND (op = 'delete' OR (op = 'add' AND txn_id IN (SELECT txn_id FROM fl)))
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY rec_id ORDER BY change_seq DESC, (op = 'delete') DESC) AS rn
  FROM eff
),
win AS (SELECT * FROM ranked WHERE rn = 1 AND op = 'add')
SELECT w.collection, w.rec_id, f.field,
       coalesce(list(f.value ORDER BY f.seq) FILTER (WHERE f.value IS NOT NULL), []) AS vals,
       CAST(count(f.value) AS INTEGER) AS n_vals
FROM win w JOIN fl f ON f.txn_id = w.txn_id
GROUP BY w.collection, w.rec_id, f.field
"""
