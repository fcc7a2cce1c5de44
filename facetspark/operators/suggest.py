"""Prefix completion and spelling suggestions from a term dictionary.

Both work on whole tables of query words at once and find candidate terms
with equi-joins (on prefixes, or on shared character n-grams), never by
pairing every word with every term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetspark.functions.analysis import TOKEN_PATTERN, fold
from facetspark.functions.ordering import top_n_per_group

CONNECTIVES = ("AND", "OR", "NOT")


def logged_prefixes(search_log: DataFrame) -> DataFrame:
    """``prefix``: distinct words ending in ``*`` (other than ``*``), without the ``*``, unchanged."""
    words = search_log.filter(F.col("query_text").isNotNull()).select(
        F.explode(F.split(F.trim(F.col("query_text")), r"\s+")).alias("w")
    )
    pre = words.filter(F.col("w").endswith("*") & (F.col("w") != "*"))
    return pre.select(F.expr("substring(w, 1, length(w) - 1)").alias("prefix")).distinct()


def complete_prefix(dictionary: DataFrame, prefixes: DataFrame, n: int = 10) -> DataFrame:
    """``prefix, rank, term``: the ``n`` terms with highest ``df`` starting with each prefix.

    ``dictionary`` is ``term, df`` for one field. Terms are cut to every
    prefix length that some query uses (a handful of lengths), and joined to
    the prefixes on equality.
    """
    lengths = prefixes.select(F.length("prefix").alias("len")).distinct()
    cut = dictionary.join(F.broadcast(lengths), F.length("term") >= F.col("len")).select(
        "term", "df", F.expr("substring(term, 1, len)").alias("prefix")
    )
    m = cut.join(prefixes, "prefix")
    ranked = top_n_per_group(m, ["prefix"], [F.col("df").desc(), F.col("term").asc()], n)
    return ranked.select("prefix", F.col("rank").cast("int"), "term")


def word_offsets(text: Column) -> Column:
    """``array<struct<word, start, end>>``: letter/digit runs with 0-based start and exclusive end."""
    toks = F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), F.lit(0))
    init = F.struct(
        F.array().cast("array<struct<word:string,start_offset:int,end_offset:int>>").alias("out"),
        F.lit(1).alias("frm"),
    )

    def merge(acc: Column, t: Column) -> Column:
        # the token is the first occurrence of its text after the previous token
        p = F.instr(F.substring(text, acc["frm"], 1 << 30), t) + acc["frm"] - 1
        rec = F.struct(
            t.alias("word"),
            (p - 1).cast("int").alias("start_offset"),
            (p - 1 + F.length(t)).cast("int").alias("end_offset"),
        )
        return F.struct(F.concat(acc["out"], F.array(rec)).alias("out"), (p + F.length(t)).alias("frm"))

    return F.aggregate(toks, init, merge, lambda acc: acc["out"])


def _grams(word: Column, n: int) -> Column:
    """Distinct character n-grams of a word (empty when the word is shorter than n)."""
    cnt = F.length(word) - n + 1
    idx = F.when(cnt >= 1, F.sequence(F.lit(1), cnt)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(idx, lambda i: F.substring(word, i, n)))


def gram_index(dictionary: DataFrame) -> DataFrame:
    """``n, gram, grams, term, df``: bigrams and trigrams of every dictionary term, each with all of its length."""
    sized = F.array(*(F.struct(F.lit(n).alias("n"), _grams(F.col("term"), n).alias("grams")) for n in (2, 3)))
    sets = dictionary.select(F.inline(sized), "term", "df")
    return sets.select("n", F.explode_outer("grams").alias("gram"), "grams", "term", "df").filter(F.col("gram").isNotNull())


def suggest_words(
    dictionary: DataFrame, words: DataFrame, count: int = 5, min_similarity: float = 0.5
) -> DataFrame:
    """``word, rank, suggestion``: up to ``count`` close dictionary terms per (folded) word.

    Candidates share a trigram with the word (a bigram for words of at most
    five letters) and have a length within the similarity bound; similarity
    is ``1 - levenshtein / longer length``; order by similarity, then ``df``
    descending, then term. Words already in the dictionary get nothing.
    """
    w = words.select("word").distinct().join(dictionary.select(F.col("term").alias("word")), "word", "left_anti")
    # short tables that make many pairs: both are dealt out to all tasks, whichever of them is copied
    n_tasks = int(dictionary.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = F.when(F.length("word") <= 5, F.lit(2)).otherwise(F.lit(3))
    grams = F.when(F.length("word") <= 5, _grams(F.col("word"), 2)).otherwise(_grams(F.col("word"), 3))
    wg = w.select("word", n.alias("n"), grams.alias("asked")).repartition(n_tasks, "n", "word").select("*", F.explode_outer("asked").alias("gram"))
    cand = wg.join(gram_index(dictionary.repartition(n_tasks, "term", "df")), ["n", "gram"])
    lw, lt = F.length("word"), F.length("term")
    longer = F.greatest(lw, lt)
    # similarity >= m needs |lw - lt| <= (1 - m) * longer
    cand = cand.filter(F.abs(lw - lt) <= F.lit(1.0 - min_similarity) * longer)
    d = F.levenshtein(F.col("word"), F.col("term"))
    sim = F.lit(1.0) - d / longer
    scored = cand.withColumn("sim", sim).filter(F.col("sim") >= F.lit(min_similarity))
    # a pair that shares several n-grams is kept where it shares the first, so pairs need not be gathered
    first = F.get(F.array_intersect("asked", "grams"), F.lit(0))
    scored = scored.filter(F.col("gram") == first).select("word", "term", "df", "sim")
    ranked = top_n_per_group(
        scored, ["word"], [F.col("sim").desc(), F.col("df").desc(), F.col("term").asc()], count
    )
    return ranked.select("word", F.col("rank").cast("int"), F.col("term").alias("suggestion"))


def query_words(search_log: DataFrame) -> DataFrame:
    """``request_id, raw, word, start_offset, end_offset`` for every letter/digit run of the query text."""
    q = search_log.filter(F.col("query_text").isNotNull()).select(
        "request_id", F.inline(word_offsets(F.col("query_text")))
    )
    return q.select(
        "request_id",
        F.col("word").alias("raw"),
        fold(F.col("word")).alias("word"),
        "start_offset",
        "end_offset",
    )


def suggest_spelling(dictionary: DataFrame, search_log: DataFrame, count: int = 5) -> DataFrame:
    """Suggestions per request and word occurrence.

    Columns: ``request_id, word, start_offset, end_offset, rank, suggestion``.
    Distinct words are corrected once and joined back to their occurrences.
    """
    occ = query_words(search_log).filter(~F.col("raw").isin(*CONNECTIVES))
    sug = suggest_words(dictionary, occ, count)
    out = occ.join(sug, "word")
    return out.select("request_id", "word", "start_offset", "end_offset", "rank", "suggestion")
