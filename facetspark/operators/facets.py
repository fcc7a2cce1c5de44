"""Facets over a hit set: flat, multi, token, pivot and nested trees.

A hit set is any DataFrame with a ``rec_id`` column; records are current
records in long form (``rec_id, field, vals``). A record counts once per
distinct value of the faceted field; zero counts never appear.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetspark.functions.analysis import analyze, analyze_values
from facetspark.functions.ordering import global_positions, ranked_top, top_n_per_group
from facetspark.operators.postings import field_kind

SORT_ORDERS = ("count", "index", "value")


def _check_order(order: str | None) -> str:
    if order is None:
        return "count"
    if order not in SORT_ORDERS:
        raise ValueError(f"unsupported facet order {order!r}; use 'count' or 'value'")
    return "value" if order == "index" else order


def facet_order(order: str) -> list[Column]:
    if order == "count":
        return [F.col("count").desc(), F.col("value").asc()]
    return [F.col("value").asc()]


def facet_values(records: DataFrame, hits: DataFrame | None, field: str) -> DataFrame:
    """``rec_id, value``: distinct values of ``field`` in hit records."""
    r = records.filter(F.col("field") == field)
    if hits is not None:
        r = r.join(hits.select("rec_id").distinct(), "rec_id", "left_semi")
    return r.select("rec_id", F.explode(F.array_distinct("vals")).alias("value"))


def facet_token_values(records: DataFrame, hits: DataFrame | None, field: str) -> DataFrame:
    """``rec_id, value``: distinct analysed terms of a text field in hit records."""
    r = records.filter(F.col("field") == field)
    if hits is not None:
        r = r.join(hits.select("rec_id").distinct(), "rec_id", "left_semi")
    terms = F.array_distinct(F.flatten(F.transform("vals", analyze)))
    return r.select("rec_id", F.explode(terms).alias("value"))


def facet_counts(values: DataFrame) -> DataFrame:
    return values.groupBy("value").agg(F.count("*").alias("count"))


def facet(
    records: DataFrame,
    hits: DataFrame | None,
    field: str,
    n: int | None = 10,
    order: str | None = "count",
    tokens: bool = False,
) -> DataFrame:
    """One flat facet: ``rank, value, count``."""
    o = _check_order(order)
    vals = (facet_token_values if tokens else facet_values)(records, hits, field)
    return ranked_top(facet_counts(vals), facet_order(o), n).select(
        "rank", "value", F.col("count").cast("long")
    )


def facet_multi(
    records: DataFrame,
    hits: DataFrame | None,
    requests: Sequence[tuple[str, int | None, str | None]],
) -> DataFrame:
    """Several facets of one hit set in one aggregation: ``field, rank, value, count``.

    A field requested twice is answered once, by its first request. Values of
    all requested fields are counted by one ``groupBy(field, value)``. Fields with
    a limit are cut to it before the shuffle; the values of the others are
    numbered in one distributed sort.
    """
    seen: dict[str, tuple[int | None, str]] = {}
    for f, n, order in requests:
        if f not in seen:
            seen[f] = (n, _check_order(order))
    fields = list(seen)
    r = records.filter(F.col("field").isin(fields))
    if hits is not None:
        r = r.join(hits.select("rec_id").distinct(), "rec_id", "left_semi")
    counts = (
        r.select("field", F.explode(F.array_distinct("vals")).alias("value"))
        .groupBy("field", "value")
        .agg(F.count("*").alias("count"))
    )
    # per-field limit and order as columns, from the (bounded) request list
    spec = F.create_map(
        *[x for f in fields for x in (F.lit(f), F.struct(F.lit(seen[f][0] or 0).alias("n"), F.lit(seen[f][1]).alias("o")))]
    )
    counts = counts.withColumn("_spec", spec[F.col("field")])
    by_count = F.when(F.col("_spec.o") == "count", F.col("count")).otherwise(F.lit(0))
    order = [by_count.desc(), F.col("value").asc()]
    columns = ["field", F.col("rank").cast("int"), "value", F.col("count").cast("long")]
    limits = [n for n, _ in seen.values()]
    parts = []
    if any(limits):
        limited = top_n_per_group(counts.filter(F.col("_spec.n") > 0), ["field"], order, max(n or 0 for n in limits))
        parts.append(limited.filter(F.col("rank") <= F.col("_spec.n")).select(*columns))
    if not all(limits):
        placed = global_positions(counts.filter(F.col("_spec.n") == 0), [F.col("field"), *order])
        first = placed.groupBy("field").agg(F.min("pos").alias("first"))  # one row per requested field
        ranked = placed.join(F.broadcast(first), "field").withColumn("rank", F.col("pos") - F.col("first") + 1)
        parts.append(ranked.select(*columns))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def value_variants(records: DataFrame) -> DataFrame:
    """Keyword values that differ only in case, accents, punctuation or spacing.

    One row per ``collection, field, value`` that has a variant, with ``n_records``,
    the most frequent form (``preferred``, ties to the smallest) and ``n_merged``, the
    records that hold any of the forms. Values without letters and digits are left out.
    """
    held = records.filter(field_kind(F.col("field")) == "keyword").withColumn("vals", F.array_distinct("vals"))
    value, form = ["collection", "field", "value"], ["collection", "field", "terms"]
    counts = held.withColumn("value", F.explode("vals")).groupBy(*value).agg(F.count("*").alias("n_records"))
    counts = counts.withColumn("terms", analyze(F.col("value"))).filter(F.size("terms") > 0)
    best = F.min(F.struct(-F.col("n_records"), "value"))["value"].alias("preferred")
    shared = counts.groupBy(*form).agg(F.count("*").alias("n_forms"), best).filter("n_forms > 1")
    forms = held.withColumn("terms", F.explode(F.array_distinct(analyze_values(F.col("vals")))))
    merged = forms.groupBy(*form).agg(F.count("*").alias("n_merged"))
    return counts.join(shared, form).join(merged, form).select(*value, "n_records", "preferred", "n_merged")


def facet_pivot(
    records: DataFrame,
    hits: DataFrame | None,
    levels: Sequence[tuple[str, int | None]],
) -> DataFrame:
    """Hierarchical facet: ``level, path, count, rank``.

    Level k+1 counts, among records holding every value of a kept path, the
    values of the next field. A parent's count is its own record count, never
    the sum of its children. Records are pruned to the kept parents before the
    next field is exploded, so the pivot never multiplies unpruned arrays.
    """
    out = []
    # (rec_id, path) pairs for records under each kept path of the level above
    members: DataFrame | None = None
    for depth, (field, n) in enumerate(levels, start=1):
        vals = facet_values(records, hits, field)  # rec_id, value
        if members is None:
            cand = vals.select("rec_id", F.array("value").alias("path"))
            parent_key: list[str] = []
        else:
            cand = members.join(vals, "rec_id").select(
                "rec_id", F.concat("path", F.array("value")).alias("path")
            )
            parent_key = ["parent"]
        counts = cand.groupBy("path").agg(F.count("*").alias("count"))
        counts = counts.withColumn("parent", F.slice("path", 1, depth - 1))
        order = [F.col("count").desc(), F.element_at("path", -1).asc()]
        if n:
            kept = top_n_per_group(counts, ["parent"], order, n)
        else:
            w = Window.partitionBy("parent").orderBy(*order)
            kept = counts.withColumn("rank", F.row_number().over(w))
        kept = kept.select(
            F.lit(depth).alias("level"), "path", F.col("count").cast("long"), F.col("rank").cast("int")
        )
        out.append(kept)
        members = cand.join(kept.select("path"), "path", "left_semi")
        del parent_key
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    return res


def pivot_tree_json(pivot: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Nest a pivot (``level, path, count, rank``) into one JSON tree: ``tree``.

    Built bottom-up with one aggregation per level keyed by the parent path.
    A term without children gets a null ``pivot``, which ``to_json`` leaves
    out, so childless terms have no ``pivot`` key and no pivot is empty.
    """
    child: DataFrame | None = None
    for level in range(len(fields), 0, -1):
        rows = pivot.filter(F.col("level") == level)
        term = F.element_at("path", -1).alias("term")
        if child is None:
            node = F.struct(term, F.col("count").alias("count"))
        else:
            rows = rows.join(child, "path", "left")
            node = F.struct(term, F.col("count").alias("count"), F.col("pivot").alias("pivot"))
        grouped = rows.groupBy(F.slice("path", 1, level - 1).alias("parent")).agg(
            F.array_sort(F.collect_list(F.struct(F.col("rank"), node.alias("node")))).alias("nodes")
        )
        sub = F.struct(
            F.lit(fields[level - 1]).alias("fieldname"),
            F.transform("nodes", lambda x: x["node"]).alias("terms"),
        )
        child = grouped.select(F.col("parent").alias("path"), sub.alias("pivot"))
    assert child is not None
    return child.select(F.to_json("pivot").alias("tree"))


def flat_tree_json(flat: DataFrame, field: str) -> DataFrame:
    """One flat facet (``rank, value, count``) as a JSON tree: ``tree``."""
    nodes = flat.agg(
        F.array_sort(
            F.collect_list(F.struct("rank", F.struct(F.col("value").alias("term"), "count").alias("node")))
        ).alias("nodes")
    )
    sub = F.struct(F.lit(field).alias("fieldname"), F.transform("nodes", lambda x: x["node"]).alias("terms"))
    return nodes.select(F.to_json(sub).alias("tree"))
