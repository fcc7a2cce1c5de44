"""Ranking helpers that stay distributed.

* :func:`top_n_per_group` - ``row_number() <= n`` per group with a constant
  ``n``; Spark plans a partial ``WindowGroupLimit`` before the shuffle, so a
  group holding a third of all rows is cut to ``n`` rows per map task first.
* :func:`global_positions` - 0-based positions in a total order over the whole
  table without a single-partition window: a range-partitioned sort, a row
  number inside each partition and a small table of per-partition offsets.
* :func:`last_before`, :func:`highest_before` and :func:`running_count` - what came before each row in
  a total order, with no window that has to hold a whole group.
* :func:`ranked_top` - the first ``n`` rows of a total order with 1-based
  ranks; unlimited when ``n`` is None or 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetspark.tables import new_output_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= F.lit(int(n)))


def sorted_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The rows in a total order, each with its partition (``_part``) and place in it (``_row``).

    They are written once to the shared folder, and all that follows reads that
    table: sorting twice could split the rows differently.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, "sorted")
    df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).write.parquet(path)
    place = {"_part": F.shiftright("_mid", _ROW_BITS), "_row": F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))}
    return spark.read.parquet(path).withColumns(place).drop("_mid")


def _running_total(rows: DataFrame, value: Column) -> DataFrame:
    """Per partition of sorted rows the total of ``value`` before it: one row each, safe to broadcast."""
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("_part").agg(F.sum(value).alias("_sum"))
    return F.broadcast(sums.select("_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_off")))


def global_positions(df: DataFrame, order: Sequence[Column], pos_col: str = "pos") -> DataFrame:
    """Attach 0-based positions of a total order (ties must be broken by ``order``)."""
    rows = sorted_rows(df, order)
    out = rows.join(_running_total(rows, F.lit(1)), "_part")
    return out.withColumn(pos_col, (F.col("_off") + F.col("_row")).cast("long")).drop("_part", "_row", "_off")


def running_count(rows: DataFrame, flag: str, name: str) -> DataFrame:
    """Attach how many of the :func:`sorted_rows` up to each one, itself included, have ``flag`` set."""
    one = F.col(flag).cast("long")
    so_far = F.sum(one).over(Window.partitionBy("_part").orderBy("_row"))
    return rows.join(_running_total(rows, one), "_part").withColumn(name, F.col("_off") + so_far).drop("_off")


def last_before(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """Attach the last non-null ``value`` of the :func:`sorted_rows` before each one.

    A group of any size may span many partitions: what each partition ends with
    is handed on through a table of one row per partition.
    """
    rows = rows.withColumn("_value", value)
    earlier = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy("_part").agg(F.max(F.when(F.col("_value").isNotNull(), F.struct("_row", "_value"))).alias("_end"))
    parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("_part", F.last("_end._value", ignorenulls=True).over(parts).alias("_handed"))
    here = F.last("_value", ignorenulls=True).over(earlier)
    return rows.join(F.broadcast(ends), "_part").withColumn(name, F.coalesce(here, "_handed")).drop("_value", "_handed")


def highest_before(rows: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """Attach the highest ``value`` before each of the :func:`sorted_rows` among those with its ``key``.

    The rows must be sorted by ``key`` first. As in :func:`last_before`, a key may span many partitions.
    """
    rows = rows.withColumn("_value", value)
    earlier = Window.partitionBy("_part", key).orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    last = F.broadcast(rows.groupBy("_part").agg(F.max_by(key, "_row").alias("_key")))
    tails = rows.join(last, (rows["_part"] == last["_part"]) & (rows[key] == last["_key"])).drop(last["_part"])
    tails = tails.groupBy("_part", "_key").agg(F.max("_value").alias("_tail"))
    so_far = F.max("_tail").over(Window.partitionBy("_key").orderBy("_part"))
    handed = tails.select("_part", F.struct("_key", so_far.alias("_high")).alias("_end"))
    parts = rows.select("_part").distinct().join(handed, "_part", "left")
    handed = parts.select("_part", F.lag("_end").over(Window.orderBy("_part")).alias("_handed"))
    carried = F.when(F.col("_handed._key") == F.col(key), F.col("_handed._high"))
    here = F.max("_value").over(earlier)
    return rows.join(F.broadcast(handed), "_part").withColumn(name, F.greatest(here, carried)).drop("_value", "_handed")


def ranked_top(df: DataFrame, order: Sequence[Column], n: int | None, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows with 1-based ranks, or all rows when ``n`` is None or 0."""
    if n:
        top = df.orderBy(*order).limit(int(n))
        return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    out = global_positions(df, order, "_pos")
    return out.withColumn(rank_col, (F.col("_pos") + 1).cast("int")).drop("_pos")
