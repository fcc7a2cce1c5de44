"""Relevance helpers: fuzzy and proximity matches, more-like-this, highlighting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetspark.functions.analysis import TOKEN_PATTERN, analyze, fold
from facetspark.functions.ordering import top_n_per_group
from facetspark.operators.marking import PIECES


def idf(df: Column, n_docs: Column) -> Column:
    """``1 + ln(N / (df + 1))``."""
    return F.lit(1.0) + F.log(n_docs / (df + F.lit(1)))


def query_terms(spark: SparkSession, text: str) -> DataFrame:
    """``i, term``: the analysed terms of a query text, analysed by Spark like the data."""
    q = spark.createDataFrame([(text,)], "q string")
    return q.select(F.posexplode(analyze(F.col("q"))).alias("i", "term"))


def fuzzy_matches(
    spark: SparkSession, postings: DataFrame, field: str, word: str, k: int = 2
) -> DataFrame:
    """``rec_id, best``: records with a term of ``field`` within ``k`` edits of ``word``.

    Candidate terms come from the distinct terms of the field (its
    dictionary), compared with ``levenshtein(a, b, k)`` which stops early past
    ``k``; the few matching terms are then joined back to the postings.
    """
    p = postings.filter(F.col("field") == field)
    terms = p.select("term").distinct()
    q = query_terms(spark, word).select(F.col("term").alias("w"))
    d = F.levenshtein(F.col("term"), F.col("w"), k)
    close = terms.join(F.broadcast(q), how="inner").withColumn("d", d).filter(F.col("d") >= 0)
    hits = p.join(close.select("term", "d"), "term")
    return hits.groupBy("rec_id").agg(F.min("d").cast("int").alias("best"))


def near_matches(
    spark: SparkSession, postings: DataFrame, field: str, a: str, b: str, k: int = 5
) -> DataFrame:
    """``rec_id, gap``: records where words ``a`` and ``b`` occur at most ``k`` positions apart."""
    ta = query_terms(spark, a).filter(F.col("i") == 0).select(F.col("term").alias("ta"))
    tb = query_terms(spark, b).filter(F.col("i") == 0).select(F.col("term").alias("tb"))
    p = postings.filter(F.col("field") == field).select("rec_id", "term", "positions")
    pa = p.join(F.broadcast(ta), p.term == ta.ta).select("rec_id", "ta", F.col("positions").alias("pa"))
    pb = p.join(F.broadcast(tb), p.term == tb.tb).select("rec_id", "tb", F.col("positions").alias("pb"))
    j = pa.join(pb, "rec_id")
    same = F.col("ta") == F.col("tb")
    big = F.lit(1 << 30)
    gap = F.aggregate(
        "pa",
        big,
        lambda acc, x: F.least(
            acc,
            F.aggregate(
                "pb",
                big,
                lambda acc2, y: F.least(acc2, F.when(same & (x == y), big).otherwise(F.abs(x - y))),
            ),
        ),
    )
    return j.select("rec_id", gap.alias("gap")).filter(F.col("gap") <= k).select(
        "rec_id", F.col("gap").cast("int")
    )


def more_like_this(
    postings: DataFrame,
    seeds: DataFrame,
    n_docs: DataFrame,
    field: str = "__all__",
    profile_size: int = 10,
    top: int = 5,
) -> DataFrame:
    """``seed_id, rank, rec_id, score``: records sharing the seeds' most distinctive terms.

    A seed's profile is its ``profile_size`` terms with the highest
    ``tf * idf`` (ties by term). A candidate scores the sum over profile terms
    it holds of ``sqrt(tf) * idf^2 / sqrt(field_len)``. The profile table is
    tiny (seeds x profile size), so it is broadcast into the postings scan;
    a term held by most records costs no shuffle skew.
    """
    p = postings.filter(F.col("field") == field)
    dfs = p.groupBy("term").agg(F.count("*").alias("df")).crossJoin(F.broadcast(n_docs))
    dfs = dfs.select("term", idf(F.col("df"), F.col("n")).alias("idf"))
    sp = p.join(seeds.select(F.col("rec_id")), "rec_id").join(dfs, "term")
    sp = sp.withColumn("w", F.col("tf") * F.col("idf"))
    prof = top_n_per_group(sp, ["rec_id"], [F.col("w").desc(), F.col("term").asc()], profile_size)
    prof = prof.select(F.col("rec_id").alias("seed_id"), "term", "idf")
    cand = p.join(F.broadcast(prof), "term").filter(F.col("rec_id") != F.col("seed_id"))
    part = F.sqrt(F.col("tf")) * F.col("idf") * F.col("idf") / F.sqrt(F.col("field_len"))
    scores = cand.groupBy("seed_id", "rec_id").agg(F.round(F.sum(part), 6).alias("score"))
    ranked = top_n_per_group(scores, ["seed_id"], [F.col("score").desc(), F.col("rec_id").asc()], top)
    return ranked.select("seed_id", F.col("rank").cast("int"), "rec_id", "score")


def highlight(records: DataFrame, field: str, phrase: str, context: int = 8) -> DataFrame:
    """``rec_id, field, snippet``: the first value holding ``phrase``, its first match marked with ``<em>``.

    The words are compared folded and must stand next to each other in the value;
    ``context`` pieces, words or what lies between them, are kept on either side.
    """
    spaced = lambda text: F.concat(F.lit(" "), F.array_join(analyze(text), " "), F.lit(" "))
    asked = spaced(F.lit(phrase))
    rows = records.filter(F.col("field") == field).withColumn(
        "value", F.get(F.filter("vals", lambda v: F.contains(spaced(v), asked) & (F.length(asked) > 2)), 0)
    )
    rows = rows.filter("value is not null").withColumn("words", spaced(F.col("value")))
    rows = rows.withColumn("pieces", F.regexp_extract_all("value", F.lit(PIECES), F.lit(0)))
    # words and what separates them take turns, so the place of a word follows from how many come before it
    before = F.regexp_count(F.substring(F.col("words"), F.lit(1), F.instr("words", asked)), F.lit(" ")) - 1
    first = 2 * before + F.when(F.get("pieces", 0).rlike(TOKEN_PATTERN), 0).otherwise(1)
    rows = rows.select("rec_id", "field", "pieces", first.alias("first"))
    length = 2 * F.size(analyze(F.lit(phrase))) - 1
    start = F.greatest(F.col("first") - context, F.lit(0))
    part = lambda at, n: F.array_join(F.slice("pieces", at + 1, n), "")
    snippet = F.concat(
        part(start, F.col("first") - start),
        F.lit("<em>"),
        part(F.col("first"), length),
        F.lit("</em>"),
        part(F.col("first") + length, F.lit(context)),
    )
    return rows.select("rec_id", "field", F.trim(snippet).alias("snippet"))
