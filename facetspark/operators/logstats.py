"""Search-log statistics: clause labels, request records, combination counts by calendar bucket.

Counts are exact and kept at second grain; coarser grains, compaction and
top-N lists are computed from those counts. All calendar arithmetic is UTC
(the session time zone is set to UTC when tables are read).

Bucket-count tables have the columns ``stat, grain, bucket, vals, count``
with ``grain`` one of ``year, month, day, hour, minute, second`` (and ``all``
with a null bucket in rollups).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetspark.functions.ordering import top_n_per_group

LEVELS = ("year", "month", "day", "hour", "minute", "second")
DEFAULT_KEYS: tuple[tuple[str, ...], ...] = (("clause",), ("collection", "format"))


def stat_name(key: Sequence[str]) -> str:
    return "|".join(key)


# ---------------------------------------------------------------- labels and requests


def clause_label(c: Column) -> Column:
    """Normalised label of one clause struct ``(field, relation, modifier, term)``."""
    term = F.lower(c["term"])
    quoted = F.when(term.contains(" "), F.concat(F.lit('"'), term, F.lit('"'))).otherwise(term)
    rel = F.when(c["modifier"].isNotNull(), F.concat(c["relation"], F.lit("/"), c["modifier"])).otherwise(
        c["relation"]
    )
    qualified = F.concat_ws(" ", c["field"], rel, quoted)
    return F.when(c["field"].isNull(), term).otherwise(qualified)


def log_clauses(search_log: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """``request_id, pos, label`` and the columns ``carry``: filters first, then clauses, in array order."""
    allc = F.concat(F.coalesce("filters", F.array()), F.coalesce("clauses", F.array()))
    x = search_log.select("request_id", *carry, F.posexplode(allc).alias("pos", "c"))
    return x.select("request_id", F.col("pos").cast("int"), clause_label(F.col("c")).alias("label"), *carry)


def log_requests(events: DataFrame) -> DataFrame:
    """``request_id, ts, attrs array<struct<name, vals>>``: one record per request.

    One aggregation keyed by request id; names in binary order, values in
    ``seq`` order with repeats kept.
    """
    g = events.groupBy("request_id").agg(
        F.min("ts").alias("ts"),
        F.array_sort(F.collect_list(F.struct("name", "seq", "value"))).alias("nsv"),
    )
    names = F.array_distinct(F.transform("nsv", lambda x: x["name"]))
    attrs = F.transform(
        names,
        lambda n: F.struct(
            n.alias("name"),
            F.transform(F.filter("nsv", lambda x: x["name"] == n), lambda x: x["value"]).alias("vals"),
        ),
    )
    return g.select("request_id", "ts", attrs.alias("attrs"))


def _cross(arrays: list[Column]) -> Column:
    """Cross product of value arrays as ``array<array<string>>`` (repeats kept)."""
    out = F.transform(arrays[0], lambda x: F.array(x))
    for a in arrays[1:]:
        out = F.flatten(F.transform(out, lambda prefix: F.transform(a, lambda y: F.concat(prefix, F.array(y)))))
    return out


def combinations(requests: DataFrame, keys: Sequence[Sequence[str]] = DEFAULT_KEYS) -> DataFrame:
    """``request_id, ts, stat, vals, is_first``: every value combination of every key, per request.

    A request lacking a name of a key adds nothing to it. ``is_first`` marks the first
    of equal combinations of a request, so requests can be counted by adding up.
    """
    m = F.map_from_entries(F.transform("attrs", lambda a: F.struct(a["name"], a["vals"])))
    per_key = []
    for key in keys:
        arrays = [F.coalesce(m[F.lit(n)], F.array().cast("array<string>")) for n in key]
        per_key.append(F.struct(F.lit(stat_name(key)).alias("stat"), _cross(arrays).alias("combos")))
    x = requests.select("request_id", "ts", F.explode(F.array(*per_key)).alias("k"))
    combos = F.col("k.combos")
    marked = F.transform(combos, lambda v, i: F.struct(v.alias("vals"), (F.array_position(combos, v) == i + 1).alias("is_first")))
    return x.select("request_id", "ts", F.col("k.stat").alias("stat"), F.inline(marked))


def stat_combinations(combos: DataFrame) -> DataFrame:
    """``stat, vals, count`` over the whole log."""
    return combos.groupBy("stat", "vals").agg(F.count("*").alias("count"))


def top_per_stat(counts: DataFrame, n: int = 100, value: str = "vals") -> DataFrame:
    """``stat, rank, vals, count``: the ``n`` largest counts per stat, ties by value."""
    r = top_n_per_group(counts, ["stat"], [F.col("count").desc(), F.col(value).asc()], n)
    return r.select("stat", F.col("rank").cast("int"), value, F.col("count").cast("long"))


def check_stat(keys: Sequence[Sequence[str]], stat: str | None) -> None:
    if stat is not None and stat not in {stat_name(k) for k in keys}:
        raise KeyError(stat)


# ---------------------------------------------------------------- calendar buckets


def trunc(level: str, ts: Column) -> Column:
    return F.date_trunc(level, ts)


def bucket_end(grain: Column, bucket: Column) -> Column:
    """Exclusive end of a bucket of the given grain."""
    return (
        F.when(grain == "year", F.timestamp_add("YEAR", F.lit(1), bucket))
        .when(grain == "month", F.timestamp_add("MONTH", F.lit(1), bucket))
        .when(grain == "day", F.timestamp_add("DAY", F.lit(1), bucket))
        .when(grain == "hour", F.timestamp_add("HOUR", F.lit(1), bucket))
        .when(grain == "minute", F.timestamp_add("MINUTE", F.lit(1), bucket))
        .when(grain == "second", F.timestamp_add("SECOND", F.lit(1), bucket))
    )


def second_counts(combos: DataFrame) -> DataFrame:
    """``stat, bucket, vals, count`` at second grain (partial aggregation map-side)."""
    return combos.groupBy("stat", trunc("second", F.col("ts")).alias("bucket"), "vals").agg(
        F.count("*").alias("count")
    )


def rollup(seconds: DataFrame) -> DataFrame:
    """Counts by second, minute, hour, day, month, year and overall, from second counts."""
    grains = F.array(
        *[F.struct(F.lit(g).alias("grain"), trunc(g, F.col("bucket")).alias("b")) for g in LEVELS],
        F.struct(F.lit("all").alias("grain"), F.lit(None).cast("timestamp").alias("b")),
    )
    x = seconds.select("stat", "vals", "count", F.explode(grains).alias("g"))
    return x.groupBy("stat", F.col("g.grain").alias("grain"), F.col("g.b").alias("bucket"), "vals").agg(
        F.sum("count").cast("long").alias("count")
    )


def kept_buckets(instants: DataFrame) -> list[DataFrame]:
    """Per level (year .. minute) the buckets that keep finer detail.

    At the year level, and within each kept parent at lower levels, the two
    newest buckets holding any event keep children. Each table holds at most
    ``2 ** (level + 1)`` rows, so they are broadcast.
    """
    out: list[DataFrame] = []
    parent_kept: DataFrame | None = None
    for i, level in enumerate(LEVELS[:-1]):
        b = instants.select(trunc(level, F.col("bucket")).alias("b")).distinct()
        if i == 0:
            b = b.withColumn("p", F.lit(None).cast("timestamp"))
        else:
            b = b.withColumn("p", trunc(LEVELS[i - 1], F.col("b")))
            b = b.join(F.broadcast(parent_kept), "p", "left_semi")
        k = top_n_per_group(b, ["p"], [F.col("b").desc()], 2).select(F.col("b").alias("p"))
        out.append(k)
        parent_kept = k
    return out


def compact(seconds: DataFrame) -> DataFrame:
    """Age detail out: each row moves to the coarsest level whose bucket keeps no children.

    ``seconds`` are second-grain counts of all stats (they share one
    calendar tree). Returns ``stat, grain, bucket, vals, count``.
    """
    instants = seconds.select("bucket").distinct()
    kept = kept_buckets(instants)
    x = seconds
    for i, level in enumerate(LEVELS[:-1]):
        flag = kept[i].select(F.col("p").alias(f"_k{i}"), F.lit(True).alias(f"_f{i}"))
        x = x.join(F.broadcast(flag), trunc(level, F.col("bucket")) == F.col(f"_k{i}"), "left").drop(f"_k{i}")
    # coarsest level whose bucket keeps no children
    expr = None
    for i, level in enumerate(LEVELS[:-1]):
        cond = F.col(f"_f{i}").isNull()
        expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    grain = expr.otherwise(F.lit("second"))
    x = x.withColumn("grain", grain)
    b = _trunc_by(F.col("grain"), F.col("bucket"))
    x = x.select("stat", "grain", b.alias("bucket"), "vals", "count")
    return x.groupBy("stat", "grain", "bucket", "vals").agg(F.sum("count").cast("long").alias("count"))


def _trunc_by(grain: Column, ts: Column) -> Column:
    out = None
    for level in LEVELS:
        cond = grain == level
        out = F.when(cond, trunc(level, ts)) if out is None else out.when(cond, trunc(level, ts))
    return out


def prefix_instant(prefix: Sequence[int]) -> tuple[str, str, str]:
    """Start (inclusive) and end (exclusive) instants of a calendar prefix, and its level."""
    import datetime as dt

    if not 1 <= len(prefix) <= 6:
        raise ValueError("a calendar prefix has 1 to 6 parts")
    parts = list(prefix) + [1, 1, 0, 0, 0][len(prefix) - 1 :]
    y, mo, d, h, mi, s = (list(parts) + [0] * 6)[:6]
    start = dt.datetime(y, mo or 1, d or 1, h, mi, s)
    level = LEVELS[len(prefix) - 1]
    if level == "year":
        end = start.replace(year=y + 1)
    elif level == "month":
        end = start.replace(year=y + (mo == 12), month=1 if mo == 12 else mo + 1)
    else:
        delta = {"day": dt.timedelta(days=1), "hour": dt.timedelta(hours=1),
                 "minute": dt.timedelta(minutes=1), "second": dt.timedelta(seconds=1)}[level]
        end = start + delta
    fmt = "%Y-%m-%dT%H:%M:%SZ"
    return start.strftime(fmt), end.strftime(fmt), level


def range_rows(compacted: DataFrame, t0: Sequence[int] | None, t1: Sequence[int] | None) -> DataFrame:
    """Rows of compacted counts inside ``[start of t0, end of t1)``.

    A bound that falls strictly inside a collapsed bucket raises
    ``ValueError`` naming that bucket's grain; no partial bucket is returned.
    The check collects at most one offending row.
    """
    start = F.lit(prefix_instant(t0)[0]).try_cast("timestamp") if t0 else None
    end = F.lit(prefix_instant(t1)[1]).try_cast("timestamp") if t1 else None
    b, e = F.col("bucket"), bucket_end(F.col("grain"), F.col("bucket"))
    cut = F.lit(False)
    if start is not None:
        cut = cut | ((b < start) & (e > start))
    if end is not None:
        cut = cut | ((b < end) & (e > end))
    bad = compacted.filter(cut).select("grain").limit(1).collect()
    if bad:
        raise ValueError(f"bound falls inside a collapsed bucket; remaining grain is {bad[0]['grain']}")
    keep = F.lit(True)
    if start is not None:
        keep = keep & (b >= start)
    if end is not None:
        keep = keep & (e <= end)
    return compacted.filter(keep)


def merge(left: DataFrame, right: DataFrame) -> DataFrame:
    """Add two bucket-count tables; where either side is coarse the result is coarse.

    A (grain, bucket) other than second seen on either side, for any stat, is
    coarse. Every row moves to the coarsest coarse bucket containing it. The
    coarse-bucket tables are joined per level (adaptive execution broadcasts
    them when small); both inputs are left untouched.
    """
    cols = ["stat", "grain", "bucket", "vals", "count"]
    both = left.select(*cols).unionByName(right.select(*cols))
    coarse = both.filter(F.col("grain") != "second").select("grain", "bucket").distinct()
    x = both
    level_idx = {lvl: i for i, lvl in enumerate(LEVELS)}
    for i, level in enumerate(LEVELS[:-1]):
        c = coarse.filter(F.col("grain") == level).select(F.col("bucket").alias(f"_c{i}"), F.lit(True).alias(f"_h{i}"))
        # only levels at or above the row's own grain can cover it
        x = x.join(c, trunc(level, F.col("bucket")) == F.col(f"_c{i}"), "left").drop(f"_c{i}")
    own = F.create_map(*[v for kv in level_idx.items() for v in (F.lit(kv[0]), F.lit(kv[1]))])[F.col("grain")]
    new_grain = None
    for i, level in enumerate(LEVELS[:-1]):
        cond = F.col(f"_h{i}").isNotNull() & (F.lit(i) <= own)
        new_grain = F.when(cond, F.lit(level)) if new_grain is None else new_grain.when(cond, F.lit(level))
    new_grain = new_grain.otherwise(F.col("grain"))
    x = x.withColumn("ng", new_grain)
    x = x.select("stat", F.col("ng").alias("grain"), _trunc_by(F.col("ng"), F.col("bucket")).alias("bucket"), "vals", "count")
    return x.groupBy("stat", "grain", "bucket", "vals").agg(F.sum("count").cast("long").alias("count"))


def custom_measures(combos: DataFrame, grains: Sequence[str] = ("day", "month")) -> DataFrame:
    """``n, first_ts, last_ts, n_requests`` per stat, grain, bucket and vals.

    ``n`` merges by sum, ``first_ts`` by min, ``last_ts`` by max;
    ``n_requests`` is an exact count of the requests in a bucket: each has one instant,
    so the first of its equal combinations stands for it, and no ids are kept apart.
    """
    g = F.array(*[F.struct(F.lit(x).alias("grain"), trunc(x, F.col("ts")).alias("b")) for x in grains])
    x = combos.select("ts", "stat", "vals", "is_first", F.explode(g).alias("g"))
    return x.groupBy("stat", F.col("g.grain").alias("grain"), F.col("g.b").alias("bucket"), "vals").agg(
        F.count("*").alias("n"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if("is_first").alias("n_requests"),
    )
