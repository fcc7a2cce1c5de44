"""Field kinds, tokens, folded terms, postings and the term dictionary.

Field kinds follow the field name:

* ``__id__`` is the key;
* ``untokenized.*`` and ``meta.*`` are keyword fields (whole values, case kept);
* ``sorted.*`` are sort keys, ``range.double.*`` numbers and ``_timestamp_.*``
  instants (whole values, not in the postings);
* every other field is analysed text.

Postings hold one row per record, field and term, never one row per term with
a list of ids, so a term found in most records is spread over the cluster
like any other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetspark.functions.analysis import POSITION_GAP, explode_tokens, fold, tokenize, with_positions

KEYWORD_PREFIXES = ("untokenized.", "meta.")
SORT_PREFIX = "sorted."
DOUBLE_PREFIX = "range.double."
TIMESTAMP_PREFIX = "_timestamp_."
ID_FIELD = "__id__"
DEFAULT_FIELD = "__all__"


def field_kind(field: Column) -> Column:
    """``id``, ``keyword``, ``sort``, ``double``, ``timestamp`` or ``text``."""
    kw = F.lit(False)
    for p in KEYWORD_PREFIXES:
        kw = kw | field.startswith(p)
    return (
        F.when(field == ID_FIELD, "id")
        .when(kw, "keyword")
        .when(field.startswith(SORT_PREFIX), "sort")
        .when(field.startswith(DOUBLE_PREFIX), "double")
        .when(field.startswith(TIMESTAMP_PREFIX), "timestamp")
        .otherwise("text")
    )


def field_kind_python(field: str) -> str:
    if field == ID_FIELD:
        return "id"
    if field.startswith(KEYWORD_PREFIXES):
        return "keyword"
    if field.startswith(SORT_PREFIX):
        return "sort"
    if field.startswith(DOUBLE_PREFIX):
        return "double"
    if field.startswith(TIMESTAMP_PREFIX):
        return "timestamp"
    return "text"


def _text_rows(records: DataFrame) -> DataFrame:
    return records.filter(field_kind(F.col("field")) == "text")


def tokenize_corpus(records: DataFrame) -> DataFrame:
    """Positioned tokens of every text value: ``rec_id, field, pos, token``.

    The k-th token of value i has position
    ``tokens in values 0..i-1 + 100 * i + k``.
    """
    t = with_positions(_text_rows(records), "vals", tokenize)
    return t.select("collection", "rec_id", "field", explode_tokens("toks")).filter(F.col("pos").isNotNull())


def fold_corpus(tokens: DataFrame) -> DataFrame:
    """Folded terms of positioned tokens: ``rec_id, field, pos, term``."""
    return tokens.select("collection", "rec_id", "field", "pos", fold(F.col("token")).alias("term"))


def term_occurrences(records: DataFrame, include_values: bool = False) -> DataFrame:
    """One row per occurrence: ``collection, rec_id, field, kind, term, pos, field_len``.

    Text fields give folded tokens; keyword fields give their whole values at
    positions ``value index * 100`` with ``field_len`` = number of values.
    With ``include_values`` the sort, number and instant fields are added the
    same way as keyword fields (used by clause evaluation).
    """
    kind = field_kind(F.col("field"))
    text = with_positions(
        records.filter(kind == "text").select("collection", "rec_id", "field", "vals"),
        "vals",
        lambda v: F.transform(tokenize(v), fold),
    ).withColumn("kind", F.lit("text"))
    text = text.select(
        "collection",
        "rec_id",
        "field",
        "kind",
        F.size("toks").alias("field_len"),
        explode_tokens("toks"),
    ).filter(F.col("pos").isNotNull()).withColumnRenamed("token", "term")
    kinds = ["keyword"] + (["sort", "double", "timestamp"] if include_values else [])
    kw = records.filter(kind.isin(kinds)).select(
        "collection",
        "rec_id",
        "field",
        kind.alias("kind"),
        F.size("vals").alias("field_len"),
        F.posexplode("vals").alias("idx", "term"),
    )
    kw = kw.select(
        "collection",
        "rec_id",
        "field",
        "kind",
        "field_len",
        (F.col("idx") * POSITION_GAP).cast("int").alias("pos"),
        "term",
    )
    return text.unionByName(kw)


def build_postings(records: DataFrame, include_values: bool = False) -> DataFrame:
    """Postings: ``collection, rec_id, field, kind, term, tf, positions, field_len``.

    The grouping key starts with ``(rec_id, field)``; records produced by
    :func:`facetspark.sources.changes.current_records` are already hash
    partitioned that way, so Spark adds no shuffle here.
    """
    occ = term_occurrences(records, include_values)
    return occ.groupBy("rec_id", "field", "term").agg(
        F.first("collection").alias("collection"),
        F.first("kind").alias("kind"),
        F.count("*").cast("int").alias("tf"),
        F.sort_array(F.collect_list("pos")).alias("positions"),
        F.first("field_len").cast("int").alias("field_len"),
    )


def distinct_terms(records: DataFrame) -> DataFrame:
    """``collection, rec_id, field, term``: the terms of :func:`build_postings`, without places and counts.

    Takes one row per record and field. Each row gives its distinct terms by
    itself, so counting them moves a row per term, not one per record and term.
    """
    kind = field_kind(F.col("field"))
    tokens = F.array_distinct(F.flatten(F.transform("vals", tokenize)))
    terms = F.when(kind == "text", F.array_distinct(F.transform(tokens, fold))).when(kind == "keyword", F.array_distinct("vals"))
    # the outer form keeps Spark from working out the terms once more to filter the rows
    rows = records.select("collection", "rec_id", "field", F.explode_outer(terms).alias("term"))
    return rows.filter(F.col("term").isNotNull())


def term_dictionary(postings: DataFrame, by: tuple[str, ...] = ("collection",)) -> DataFrame:
    """Document frequency per ``by`` columns, field and term."""
    return postings.groupBy(*by, "field", "term").agg(F.count("*").alias("df"))


def write_sorted(df: DataFrame, path: str, sort_cols: list[str]) -> None:
    """Write a table range-partitioned and sorted on ``sort_cols``.

    Callers include a high-cardinality column (the record id) last, so a term
    held by a third of all records still spreads over many files.
    """
    df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols).write.mode(
        "overwrite"
    ).parquet(path)


# DuckDB statements over a view ``cr`` of current records (collection, rec_id,
# field, vals), used to check the Spark plans on small tables.
TEXT_FIELD_SQL = (
    "field <> '__id__' AND NOT (starts_with(field, 'untokenized.') OR starts_with(field, 'meta.') "
    "OR starts_with(field, 'sorted.') OR starts_with(field, 'range.double.') OR starts_with(field, '_timestamp_.'))"
)
KEYWORD_FIELD_SQL = "(starts_with(field, 'untokenized.') OR starts_with(field, 'meta.'))"

# Positioned tokens of text fields: tk(collection, rec_id, field, pos, token).
TOKENS_SQL = rf"""
tv AS (
  SELECT collection, rec_id, field, i, regexp_extract_all(v, '[\p{{L}}\p{{N}}]+') AS toks
  FROM (SELECT collection, rec_id, field, unnest(vals) AS v, unnest(range(len(vals))) AS i
        FROM cr WHERE {TEXT_FIELD_SQL})
),
tvo AS (
  SELECT *, coalesce(sum(len(toks)) OVER (PARTITION BY rec_id, field ORDER BY i
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 100 * i AS off
  FROM tv
),
tk AS (
  SELECT collection, rec_id, field, CAST(off + k AS INTEGER) AS pos, toks[k + 1] AS token
  FROM (SELECT *, unnest(range(len(toks))) AS k FROM tvo)
)"""
