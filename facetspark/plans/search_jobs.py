"""Search jobs over the current records of a catalogue.

Each function takes ``(spark, base_dir, ...)`` with keyword parameters and
returns a DataFrame. Searches that are not ranked filter the values of the
records; ranked ones build a one-query clause table and run it through the same
clause evaluator as the batch jobs over whole search logs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetspark.functions.analysis import analyze, analyze_sql, analyze_values, fold_sql
from facetspark.functions.ordering import ranked_top
from facetspark.operators import facets as fc
from facetspark.operators import ranking as rk
from facetspark.operators import results as rs
from facetspark.operators.filters import matching_records, records_like, records_with_prefix
from facetspark.operators.postings import (
    DEFAULT_FIELD,
    KEYWORD_FIELD_SQL,
    TOKENS_SQL,
    build_postings,
    distinct_terms,
    fold_corpus,
    tokenize_corpus,
)
from facetspark.operators.search import (
    ALL,
    SearchIndex,
    and_query,
    evaluate,
    literal_kinds,
    literal_terms,
    single_query,
)
from facetspark.operators.suggest import complete_prefix as complete
from facetspark.operators.suggest import logged_prefixes, suggest_spelling as suggest
from facetspark.plans.catalog import Catalog
from facetspark.sources.changes import CURRENT_RECORDS_SQL
from facetspark.tables import new_output_dir

BOOK = "https://types.example.org/Book"
DEFAULT_WORD = "kemlannad"
DEFAULT_WORDS = "kemlannad harlum"
DEFAULT_PHRASE = "Ñechal kemlannad"
DEFAULT_FACETS = [
    ("untokenized.rdf:type", 5, "count"),
    ("untokenized.dc:language", 0, "value"),
    ("untokenized.lh:holder", 10, "count"),
]
DEFAULT_PIVOT = [("untokenized.rdf:type", 2), ("untokenized.dc:date", 2)]
DEFAULT_SORT = [("sorted.dc:date", True), ("sorted.dc:title", False)]


def _hits(
    cat: Catalog, clauses: DataFrame, fields: Sequence[str] | None, literal: Sequence[tuple] | None = None, **kw
) -> DataFrame:
    """Evaluate a clause table; ``literal`` (the clause tuples) prunes unused branches.

    A bare word among them is searched in the configured fields.
    """
    if literal is not None and any(c[0] is None and c[2] != "*" for c in literal):
        weights = kw.setdefault("field_boosts", field_weights(cat))
        fields = None if fields is None else dict.fromkeys([*fields, *(f for f, _ in weights)])
    index = SearchIndex(cat.records, fields=tuple(fields) if fields is not None else None, ids=cat.record_ids())
    if literal is not None:
        kw["kinds"] = literal_kinds(literal)
        index.terms = literal_terms(literal)
    return evaluate(index, clauses, **kw)


def _found(cat: Catalog, *groups: Sequence[tuple], without: Sequence[tuple] = ()) -> DataFrame:
    """``rec_id`` of records that meet all clauses of some group and none of ``without``; nothing is scored."""
    bare = any(c[0] is None for group in (*groups, without) for c in group)
    fields = [f for f, _ in field_weights(cat)] if bare else []
    signed = [[(False, c) for c in group] + [(True, c) for c in without] for group in groups]
    return matching_records(cat.records, signed, fields)


def field_weights(cat: Catalog) -> list[tuple[str, float]]:
    """The configured search fields and boosts (a fixed, small table)."""
    return [(r["field"], float(r["boost"])) for r in cat.field_weights().orderBy("field").collect()]


# ---------------------------------------------------------------- corpus views


def tokenize_corpus_job(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return tokenize_corpus(cat.records).select("rec_id", "field", "pos", "token")


def fold_corpus_job(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return fold_corpus(tokenize_corpus(cat.records)).select("rec_id", "field", "pos", "term")


def term_dictionary(spark: SparkSession, base_dir: str, collection: str = "catalogue") -> DataFrame:
    """``field, term, df`` over all current records of one collection."""
    cat = Catalog(spark, base_dir)
    return cat.dictionary.filter(F.col("collection") == collection).select("field", "term", "df")


def lookup_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids named anywhere in the change log that are current records."""
    cat = Catalog(spark, base_dir)
    ids = cat.changes.select("rec_id").filter(F.col("rec_id").isNotNull()).distinct()
    return ids.join(cat.record_ids().select("rec_id"), "rec_id", "left_semi")


def match_all(spark: SparkSession, base_dir: str, field: str | None = None) -> DataFrame:
    """Every current record; ``field = *`` means the same, not "field exists"."""
    cat = Catalog(spark, base_dir)
    return cat.record_ids().select("rec_id", "collection")


def count_hits(spark: SparkSession, base_dir: str, clauses: Sequence[tuple] = ((None, "=", "*"),)) -> DataFrame:
    """``collection, total``: matches per collection (0 allowed), whatever the page."""
    cat = Catalog(spark, base_dir)
    per = _found(cat, clauses).join(cat.record_ids(), "rec_id").groupBy("collection").agg(F.count("*").alias("n"))
    return cat.collections().join(per, "collection", "left").select(
        "collection", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("total")
    )


# ---------------------------------------------------------------- predicates


def match_term(spark: SparkSession, base_dir: str, field: str = "dc:title", word: str = DEFAULT_WORD) -> DataFrame:
    """Records whose text field holds the analysed word (several words: adjacent)."""
    cat = Catalog(spark, base_dir)
    return _found(cat, [(field, "exact", word)])


def match_phrase(spark: SparkSession, base_dir: str, field: str = "dc:title", phrase: str = DEFAULT_PHRASE) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return _found(cat, [(field, "exact", phrase)])


def match_exact(
    spark: SparkSession, base_dir: str, field: str = "untokenized.rdf:type", value: str = BOOK
) -> DataFrame:
    """Whole case-sensitive value on keyword and sort fields; a phrase on text fields."""
    cat = Catalog(spark, base_dir)
    return _found(cat, [(field, "exact", value)])


def match_prefix(spark: SparkSession, base_dir: str, field: str = "dc:title", prefix: str = "kem*") -> DataFrame:
    cat = Catalog(spark, base_dir)
    return records_with_prefix(cat.records, field, prefix.removesuffix("*"))


def match_wildcard(spark: SparkSession, base_dir: str, field: str = "dc:title", pattern: str = "*ch?l") -> DataFrame:
    cat = Catalog(spark, base_dir)
    return records_like(cat.records, field, pattern)


def range_string(
    spark: SparkSession, base_dir: str, field: str = "sorted.dc:date", relation: str = ">=", bound: str = "1950"
) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return _found(cat, [(field, relation, bound)])


def _value_filter(cat: Catalog, field: str, pred) -> DataFrame:
    return cat.records.filter(F.col("field") == field).filter(pred).select("rec_id").distinct()


def range_double(
    spark: SparkSession, base_dir: str, field: str = "range.double.pages", relation: str = ">", number: float = 500.0
) -> DataFrame:
    """Some parsed numeric value ``v`` of the field satisfies ``v relation number``."""
    from facetspark.operators.documents import parse_number

    ops = {"=": lambda v: v == number, "<": lambda v: v < number, "<=": lambda v: v <= number,
           ">": lambda v: v > number, ">=": lambda v: v >= number}
    if relation not in ops:
        raise ValueError(f"unsupported relation {relation!r}")
    cat = Catalog(spark, base_dir)
    pred = F.exists("vals", lambda x: F.coalesce(ops[relation](parse_number(x)), F.lit(False)))
    return _value_filter(cat, field, pred)


def range_timestamp(
    spark: SparkSession,
    base_dir: str,
    field: str = "_timestamp_.modified",
    relation: str = ">=",
    instant: str = "2024-01-01T00:00:00Z",
) -> DataFrame:
    """The field's first value, parsed as an ISO 8601 instant, satisfies the relation."""
    from facetspark.operators.documents import parse_instant

    t = F.lit(instant).try_cast("timestamp")
    ops = {"=": lambda v: v == t, "<": lambda v: v < t, "<=": lambda v: v <= t, ">": lambda v: v > t, ">=": lambda v: v >= t}
    if relation not in ops:
        raise ValueError(f"unsupported relation {relation!r}")
    cat = Catalog(spark, base_dir)
    v = parse_instant(F.get(F.col("vals"), 0))
    return _value_filter(cat, field, F.coalesce(ops[relation](v), F.lit(False)))


def range_between(
    spark: SparkSession,
    base_dir: str,
    field: str = "range.double.pages",
    lower: float | None = 100.0,
    upper: float | None = 500.0,
) -> DataFrame:
    """One parsed value lies in ``[lower, upper]`` (either bound optional)."""
    from facetspark.operators.documents import parse_number

    def inside(x):
        v = parse_number(x)
        c = v.isNotNull()
        if lower is not None:
            c = c & (v >= F.lit(float(lower)))
        if upper is not None:
            c = c & (v <= F.lit(float(upper)))
        return F.coalesce(c, F.lit(False))

    cat = Catalog(spark, base_dir)
    return _value_filter(cat, field, F.exists("vals", inside))


def match_boolean(
    spark: SparkSession,
    base_dir: str,
    clauses: Sequence[tuple] = (
        ("dc:title", "=", "kemlannad"),
        "OR",
        ("dc:title", "=", "harlum"),
        "AND",
        ("dc:subject", "=", "golchal"),
    ),
) -> DataFrame:
    """``c1 op c2 op ...`` with AND binding tighter than OR: split on OR into conjunctions."""
    groups: list[list[tuple]] = [[]]
    for item in clauses:
        if item == "OR":
            groups.append([])
        elif item != "AND":
            groups[-1].append(item)
    return _found(Catalog(spark, base_dir), *groups)


def match_not(
    spark: SparkSession,
    base_dir: str,
    a: tuple = (None, "=", "*"),
    b: tuple = ("dc:title", "=", DEFAULT_WORD),
) -> DataFrame:
    """Records matching ``a`` and not ``b``; a record without ``b``'s field is kept."""
    return _found(Catalog(spark, base_dir), [a], without=[b])


def _bare_words(spark: SparkSession, words: str, scope: str = ALL) -> DataFrame:
    ws = words.split()
    if not ws:
        raise ValueError("empty query text")
    return single_query(spark, [(0, False, None, "=", w, 1.0) for w in ws], scope)


def match_any_field(spark: SparkSession, base_dir: str, words: str = DEFAULT_WORDS) -> DataFrame:
    """Each word (AND) must be held by some configured field; words may hit different fields."""
    cat = Catalog(spark, base_dir)
    if not field_weights(cat):
        raise ValueError("no search fields configured")
    if not words.split():
        raise ValueError("empty query text")
    return _found(cat, [(None, "=", w) for w in words.split()])


def match_default(spark: SparkSession, base_dir: str, text: str = DEFAULT_WORDS) -> DataFrame:
    """All analysed words of ``text`` in ``__all__``, in any value and order."""
    if not text or not text.strip():
        raise ValueError("empty query text")
    cat = Catalog(spark, base_dir)
    asked = analyze(F.lit(text))
    missing = F.array_except(asked, F.flatten(analyze_values(F.col("vals"))))
    return _value_filter(cat, DEFAULT_FIELD, (F.size(asked) > 0) & (F.size(missing) == 0))


def filter_queries(
    spark: SparkSession,
    base_dir: str,
    main: Sequence[tuple] = ((None, "=", "*"),),
    filters: Sequence[tuple] = (("untokenized.rdf:type", "exact", BOOK), ("dc:date", ">=", "1950")),
) -> DataFrame:
    """Hits of the main query narrowed by every filter; filters add no score."""
    cat = Catalog(spark, base_dir)
    return _found(cat, [*main, *filters])


def match_fuzzy(spark: SparkSession, base_dir: str, field: str = "dc:title", word: str = "kemlanad", k: int = 2) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return rk.fuzzy_matches(spark, build_postings(cat.records.filter(F.col("field") == field)), field, word, k)


def match_near(
    spark: SparkSession, base_dir: str, field: str = "dc:description", a: str = DEFAULT_WORD, b: str = "golchal", k: int = 5
) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return rk.near_matches(spark, build_postings(cat.records.filter(F.col("field") == field)), field, a, b, k)


# ---------------------------------------------------------------- ranking and paging


def _any_word_clauses(spark: SparkSession, text: str, field: str) -> DataFrame:
    q = spark.createDataFrame([(text,)], "q string").select(F.posexplode(analyze(F.col("q"))).alias("cid", "term"))
    return q.select(
        F.lit(0).cast("long").alias("qid"), F.col("cid").cast("int"), F.col("cid").cast("int").alias("grp"),
        F.lit(False).alias("neg"), F.lit(ALL).alias("scope"), F.lit(field).alias("field"),
        F.lit("exact").alias("relation"), "term", F.lit(1.0).alias("boost"),
    )


def _top(hits: DataFrame, k: int) -> DataFrame:
    return ranked_top(hits, [F.col("score").desc(), F.col("rec_id").asc()], k).select(
        "rank", "rec_id", "score"
    )


def rank_relevance(
    spark: SparkSession, base_dir: str, text: str = DEFAULT_WORDS, field: str = DEFAULT_FIELD, k: int = 10
) -> DataFrame:
    """Top ``k`` hits of a word query (any word may match) by TF-IDF relevance."""
    cat = Catalog(spark, base_dir)
    return _top(_hits(cat, _any_word_clauses(spark, text, field), [field], [(field, "exact", text)]), k)


def rank_boosted(spark: SparkSession, base_dir: str, words: str = DEFAULT_WORDS, k: int = 10) -> DataFrame:
    """Words over the configured fields, each (word, field) part weighted by the field's boost."""
    cat = Catalog(spark, base_dir)
    fw = field_weights(cat)
    lit = [(None, "=", w) for w in words.split()]
    h = _hits(cat, _bare_words(spark, words), [f for f, _ in fw], lit, field_boosts=fw, coord=False)
    return _top(h, k)


def sort_hits(
    spark: SparkSession,
    base_dir: str,
    clauses: Sequence[tuple] = ((None, "=", "*"),),
    keys: Sequence[tuple[str, bool]] = tuple(DEFAULT_SORT),
) -> DataFrame:
    """``pos, rec_id`` of all hits in sort-key order, missing keys last, then id."""
    from facetspark.functions.ordering import global_positions

    cat = Catalog(spark, base_dir)
    h = _found(cat, clauses)
    df, order = rs.sorted_hits(cat.records, h, keys)
    return global_positions(df, order).select("pos", "rec_id")


def page_hits(
    spark: SparkSession,
    base_dir: str,
    start: int = 0,
    stop: int = 10,
    clauses: Sequence[tuple] = ((None, "=", "*"),),
    keys: Sequence[tuple[str, bool]] = tuple(DEFAULT_SORT),
) -> DataFrame:
    """``pos, rec_id, total`` for ``start <= pos < stop`` of the sorted hits."""
    if stop < start:
        raise ValueError("stop must not be smaller than start")
    cat = Catalog(spark, base_dir)
    h = _found(cat, clauses)
    df, order = rs.sorted_hits(cat.records, h, keys)
    page = rs.positions(df, order, start, stop)
    return rs.with_total(page, h).select("pos", "rec_id", "total")


# ---------------------------------------------------------------- facets


def _facet_hits(cat: Catalog, clauses: Sequence[tuple] | None) -> DataFrame | None:
    """Ids of the records that a query finds, written once as several facets may read them.

    None, for no query, stands for every current record.
    """
    if clauses is None:
        return None
    path = new_output_dir(cat.spark, "facet_hits")
    _found(cat, clauses).write.parquet(path)
    return cat.spark.read.parquet(path)


def facet_by_count(
    spark: SparkSession, base_dir: str, field: str = "untokenized.rdf:type", n: int | None = 10,
    clauses: Sequence[tuple] | None = None,
) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return fc.facet(cat.records, _facet_hits(cat, clauses), field, n, "count")


def facet_by_term(
    spark: SparkSession, base_dir: str, field: str = "untokenized.dc:language", n: int | None = None,
    order: str = "value", clauses: Sequence[tuple] | None = None,
) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return fc.facet(cat.records, _facet_hits(cat, clauses), field, n, order)


def facet_tokens(
    spark: SparkSession, base_dir: str, field: str = DEFAULT_FIELD, n: int = 20,
    clauses: Sequence[tuple] | None = None,
) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return fc.facet(cat.records, _facet_hits(cat, clauses), field, n, "count", tokens=True).select(
        "rank", F.col("value").alias("term"), "count"
    )


def facet_multi(
    spark: SparkSession, base_dir: str, requests: Sequence[tuple] = tuple(DEFAULT_FACETS),
    clauses: Sequence[tuple] | None = None,
) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return fc.facet_multi(cat.records, _facet_hits(cat, clauses), requests)


def facet_value_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facet values whose counts are split over several spellings, with the form to keep."""
    return fc.value_variants(Catalog(spark, base_dir).records)


def facet_pivot(
    spark: SparkSession, base_dir: str, levels: Sequence[tuple] = tuple(DEFAULT_PIVOT),
    clauses: Sequence[tuple] | None = None,
) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return fc.facet_pivot(cat.records, _facet_hits(cat, clauses), levels)


def facet_tree(
    spark: SparkSession,
    base_dir: str,
    flat: Sequence[tuple] = (DEFAULT_FACETS[0],),
    pivots: Sequence[Sequence[tuple]] = (tuple(DEFAULT_PIVOT),),
    clauses: Sequence[tuple] | None = None,
) -> DataFrame:
    """``pos, fieldname, tree``: flat facets first (request order), then pivots, as JSON."""
    cat = Catalog(spark, base_dir)
    hits = _facet_hits(cat, clauses)
    parts = []
    pos = 0
    seen: set[str] = set()
    for f, n, order in flat:
        if f in seen:
            continue
        seen.add(f)
        t = fc.flat_tree_json(fc.facet(cat.records, hits, f, n, order), f)
        parts.append(t.select(F.lit(pos).alias("pos"), F.lit(f).alias("fieldname"), "tree"))
        pos += 1
    for levels in pivots:
        t = fc.pivot_tree_json(fc.facet_pivot(cat.records, hits, levels), [f for f, _ in levels])
        parts.append(t.select(F.lit(pos).alias("pos"), F.lit(levels[0][0]).alias("fieldname"), "tree"))
        pos += 1
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def entry_top_types(spark: SparkSession, base_dir: str, word: str = DEFAULT_WORD, n: int = 5) -> DataFrame:
    """Among current English catalogue records whose title holds ``word``, the top record types."""
    cat = Catalog(spark, base_dir)
    recs = cat.records.filter(F.col("collection") == "catalogue")
    q = and_query(spark, [("untokenized.dc:language", "exact", "lang/eng"), ("dc:title", "exact", word)])
    index = SearchIndex(recs, fields=("untokenized.dc:language", "dc:title"))
    hits = evaluate(index, q)
    return fc.facet(recs, hits, "untokenized.rdf:type", n, "count")


# ---------------------------------------------------------------- completion, spelling, similar


def all_field_dictionary(cat: Catalog, field: str) -> DataFrame:
    """``term, df`` of one field over all collections."""
    return distinct_terms(cat.records.filter(F.col("field") == field)).groupBy("term").agg(F.count("*").alias("df"))


def complete_prefix(spark: SparkSession, base_dir: str, field: str = DEFAULT_FIELD, n: int = 10) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return complete(all_field_dictionary(cat, field), logged_prefixes(cat.search_log()), n)


def suggest_spelling(spark: SparkSession, base_dir: str, field: str = DEFAULT_FIELD, count: int = 5) -> DataFrame:
    cat = Catalog(spark, base_dir)
    return suggest(all_field_dictionary(cat, field), cat.search_log(), count)


def more_like_this(spark: SparkSession, base_dir: str, n_seeds: int = 10, top: int = 5) -> DataFrame:
    cat = Catalog(spark, base_dir)
    ids = cat.record_ids().select("rec_id")
    seeds = ids.orderBy("rec_id").limit(n_seeds)
    n = ids.agg(F.count("*").alias("n"))
    p = build_postings(cat.records.filter(F.col("field") == DEFAULT_FIELD))
    return rk.more_like_this(p, seeds, n, DEFAULT_FIELD, 10, top)


def highlight_hits(spark: SparkSession, base_dir: str, field: str = "dc:title", word: str = DEFAULT_WORD) -> DataFrame:
    """``rec_id, field, snippet`` for every record whose field holds the word or phrase."""
    return rk.highlight(Catalog(spark, base_dir).records, field, word)


# ---------------------------------------------------------------- one request, everything


def faceted_search(
    spark: SparkSession,
    base_dir: str,
    text: str = DEFAULT_WORDS,
    start: int = 0,
    stop: int = 10,
    keys: Sequence[tuple[str, bool]] = (),
    filters: Sequence[tuple] = (),
    facets: Sequence[tuple] = tuple(DEFAULT_FACETS),
    suggestions: int = 5,
) -> DataFrame:
    """Total, a page of ids, facets and suggestions of one hit set: ``part, pos, name, value, count``."""
    if not text or not text.strip():
        raise ValueError("empty query text")
    if stop < start:
        raise ValueError("stop must not be smaller than start")
    cat = Catalog(spark, base_dir)
    fw = field_weights(cat)
    rows = [(0, False, None, "=", w, 1.0) for w in text.split()]
    rows += [(0, False, *f, 0.0) for f in filters]
    named = [f[0] for f in filters if f[0] is not None]
    path = new_output_dir(spark, "found")
    _hits(cat, single_query(spark, rows), named, [r[2:5] for r in rows], field_boosts=fw, coord=False).write.parquet(path)
    h = spark.read.parquet(path)  # every part of the answer reads the same hits
    total = h.agg(F.count("*").alias("count")).select(
        F.lit("total").alias("part"), F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("string").alias("value"), F.col("count").cast("long"),
    )
    if keys:
        df, order = rs.sorted_hits(cat.records, h, keys)
    else:
        df, order = h, [F.col("score").desc(), F.col("rec_id").asc()]
    page = rs.positions(df, order, start, stop).select(
        F.lit("hit").alias("part"), (F.col("pos") - start).cast("int").alias("pos"),
        F.lit(None).cast("string").alias("name"), F.col("rec_id").alias("value"), F.lit(None).cast("long").alias("count"),
    )
    fac = fc.facet_multi(cat.records, h, facets).select(
        F.lit("facet").alias("part"), F.col("rank").alias("pos"), F.col("field").alias("name"), "value", "count"
    )
    log = spark.createDataFrame([(0, text)], "request_id long, query_text string")
    sug = suggest(all_field_dictionary(cat, DEFAULT_FIELD), log, suggestions).select(
        F.lit("suggestion").alias("part"), F.col("rank").alias("pos"), F.col("word").alias("name"),
        F.col("suggestion").alias("value"), F.lit(None).cast("long").alias("count"),
    ).distinct()
    return total.unionByName(page).unionByName(fac).unionByName(sug)



# ---------------------------------------------------------------- DuckDB statements of the defaults
#
# Each statement computes what the function of the same name returns with its
# default parameters, over the input tables registered as views. They state the
# results independently of the Spark plans and serve as checks on small tables.

_CR = f"cr AS ({CURRENT_RECORDS_SQL})"
_TERMS = f"""{_CR}, {TOKENS_SQL},
tm AS (SELECT collection, rec_id, field, pos, {fold_sql('token')} AS term FROM tk),
kw AS (SELECT collection, rec_id, field, unnest(vals) AS term FROM cr WHERE {KEYWORD_FIELD_SQL}),
terms AS (SELECT collection, rec_id, field, term FROM tm UNION ALL SELECT collection, rec_id, field, term FROM kw),
vals AS (SELECT collection, rec_id, field, unnest(vals) AS v FROM cr)"""

TOKENIZE_CORPUS_SQL = f"WITH {_CR}, {TOKENS_SQL} SELECT rec_id, field, pos, token FROM tk"
FOLD_CORPUS_SQL = f"WITH {_TERMS} SELECT rec_id, field, pos, term FROM tm"
TERM_DICTIONARY_SQL = f"""WITH {_TERMS}
SELECT field, term, count(DISTINCT rec_id) AS df FROM terms WHERE collection = 'catalogue' GROUP BY field, term"""
LOOKUP_IDS_SQL = f"""WITH {_CR}
SELECT DISTINCT rec_id FROM record_changes WHERE rec_id IN (SELECT rec_id FROM cr)"""
MATCH_ALL_SQL = f"WITH {_CR} SELECT DISTINCT rec_id, collection FROM cr"
COUNT_HITS_SQL = f"WITH {_CR} SELECT collection, count(DISTINCT rec_id) AS total FROM cr GROUP BY collection"
MATCH_TERM_SQL = f"""WITH {_TERMS}
SELECT DISTINCT rec_id FROM tm WHERE field = 'dc:title' AND term = '{DEFAULT_WORD}'"""
MATCH_PHRASE_SQL = f"""WITH {_TERMS}
SELECT DISTINCT a.rec_id FROM tm a JOIN tm b ON a.rec_id = b.rec_id AND a.field = b.field AND b.pos = a.pos + 1
WHERE a.field = 'dc:title' AND a.term = 'nechal' AND b.term = '{DEFAULT_WORD}'"""
MATCH_EXACT_SQL = f"""WITH {_TERMS}
SELECT DISTINCT rec_id FROM vals WHERE field = 'untokenized.rdf:type' AND v = '{BOOK}'"""
MATCH_PREFIX_SQL = f"""WITH {_TERMS}
SELECT DISTINCT rec_id FROM tm WHERE field = 'dc:title' AND starts_with(term, 'kem')"""
MATCH_WILDCARD_SQL = f"""WITH {_TERMS}
SELECT DISTINCT rec_id FROM tm WHERE field = 'dc:title' AND term LIKE '%ch_l'"""
RANGE_STRING_SQL = f"""WITH {_TERMS}
SELECT DISTINCT rec_id FROM vals WHERE field = 'sorted.dc:date' AND v >= '1950'"""
_NUM = r"CASE WHEN regexp_full_match(trim(v), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(v) AS DOUBLE) END"
RANGE_DOUBLE_SQL = f"""WITH {_TERMS}
SELECT DISTINCT rec_id FROM vals WHERE field = 'range.double.pages' AND {_NUM} > 500"""
RANGE_BETWEEN_SQL = f"""WITH {_TERMS}
SELECT DISTINCT rec_id FROM vals WHERE field = 'range.double.pages' AND {_NUM} BETWEEN 100 AND 500"""
_INSTANT = (
    r"CASE WHEN regexp_full_match(trim(vals[1]), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?Z') "
    r"THEN TRY_CAST(trim(vals[1]) AS TIMESTAMPTZ) END"
)
RANGE_TIMESTAMP_SQL = f"""WITH {_CR}
SELECT DISTINCT rec_id FROM cr WHERE field = '_timestamp_.modified' AND {_INSTANT} >= TIMESTAMPTZ '2024-01-01 00:00:00+00'"""
MATCH_BOOLEAN_SQL = f"""WITH {_TERMS},
t AS (SELECT DISTINCT rec_id FROM tm WHERE field = 'dc:title' AND term = 'kemlannad'),
h AS (SELECT DISTINCT rec_id FROM tm WHERE field = 'dc:title' AND term = 'harlum'),
s AS (SELECT DISTINCT rec_id FROM tm WHERE field = 'dc:subject' AND term = 'golchal')
SELECT rec_id FROM t UNION SELECT rec_id FROM (SELECT rec_id FROM h INTERSECT SELECT rec_id FROM s)"""
MATCH_NOT_SQL = f"""WITH {_TERMS}
SELECT DISTINCT rec_id FROM cr
EXCEPT SELECT rec_id FROM tm WHERE field = 'dc:title' AND term = '{DEFAULT_WORD}'"""
MATCH_DEFAULT_SQL = f"""WITH {_TERMS}
SELECT rec_id FROM tm WHERE field = '__all__' AND term IN ('kemlannad', 'harlum')
GROUP BY rec_id HAVING count(DISTINCT term) = 2"""
MATCH_ANY_FIELD_SQL = f"""WITH {_TERMS},
per AS (SELECT DISTINCT t.rec_id, t.term FROM terms t JOIN field_weights w ON t.field = w.field
        WHERE t.term IN ('kemlannad', 'harlum'))
SELECT rec_id FROM per GROUP BY rec_id HAVING count(*) = 2"""
FILTER_QUERIES_SQL = f"""WITH {_TERMS}
SELECT rec_id FROM vals WHERE field = 'untokenized.rdf:type' AND v = '{BOOK}'
INTERSECT SELECT rec_id FROM tm WHERE field = 'dc:date' AND term >= '1950'"""
MATCH_FUZZY_SQL = f"""WITH {_TERMS}
SELECT rec_id, CAST(min(levenshtein(term, 'kemlanad')) AS INTEGER) AS best FROM tm
WHERE field = 'dc:title' AND levenshtein(term, 'kemlanad') <= 2 GROUP BY rec_id"""
MATCH_NEAR_SQL = f"""WITH {_TERMS}
SELECT a.rec_id, CAST(min(abs(a.pos - b.pos)) AS INTEGER) AS gap FROM tm a JOIN tm b
  ON a.rec_id = b.rec_id AND a.field = b.field
WHERE a.field = 'dc:description' AND a.term = '{DEFAULT_WORD}' AND b.term = 'golchal' AND abs(a.pos - b.pos) <= 5
GROUP BY a.rec_id"""
_FACET = """WITH {terms},
fv AS (SELECT DISTINCT rec_id, {value} AS value FROM {source} WHERE field = '{field}'),
c AS (SELECT value, count(*) AS count FROM fv GROUP BY value)
SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, value{alias}, count FROM c
QUALIFY rank <= {n}"""
FACET_BY_COUNT_SQL = _FACET.format(
    terms=_TERMS, value="v", source="vals", field="untokenized.rdf:type", order="count DESC, value", alias="", n=10
)
FACET_BY_TERM_SQL = _FACET.format(
    terms=_TERMS, value="v", source="vals", field="untokenized.dc:language", order="value", alias="", n=1 << 30
)
FACET_TOKENS_SQL = _FACET.format(
    terms=_TERMS, value="term", source="tm", field="__all__", order="count DESC, value", alias=" AS term", n=20
)
FACET_MULTI_SQL = f"""WITH {_TERMS},
fv AS (SELECT DISTINCT rec_id, field, v AS value FROM vals
       WHERE field IN ('untokenized.rdf:type', 'untokenized.dc:language', 'untokenized.lh:holder')),
c AS (SELECT field, value, count(*) AS count FROM fv GROUP BY field, value),
r AS (SELECT field, value, count, CAST(row_number() OVER (PARTITION BY field ORDER BY
        CASE WHEN field = 'untokenized.dc:language' THEN 0 ELSE count END DESC, value) AS INTEGER) AS rank FROM c)
SELECT field, rank, value, count FROM r
WHERE (field = 'untokenized.rdf:type' AND rank <= 5) OR field = 'untokenized.dc:language'
   OR (field = 'untokenized.lh:holder' AND rank <= 10)"""
FACET_VALUE_VARIANTS_SQL = f"""WITH cr AS ({CURRENT_RECORDS_SQL}),
v AS (SELECT DISTINCT collection, field, rec_id, unnest(vals) AS value FROM cr WHERE {KEYWORD_FIELD_SQL}),
t AS (SELECT *, {analyze_sql('value')} AS terms FROM v),
n AS (SELECT collection, field, terms, value, count(*) AS n_records FROM t WHERE len(terms) > 0 GROUP BY ALL),
m AS (SELECT collection, field, terms, count(DISTINCT rec_id) AS n_merged FROM t GROUP BY ALL)
SELECT collection, field, value, n_records, n_merged,
       first_value(value) OVER (PARTITION BY collection, field, terms ORDER BY n_records DESC, value) AS preferred
FROM n JOIN m USING (collection, field, terms)
QUALIFY count(*) OVER (PARTITION BY collection, field, terms) > 1"""
ENTRY_TOP_TYPES_SQL = f"""WITH {_TERMS},
hits AS (SELECT rec_id FROM vals WHERE collection = 'catalogue' AND field = 'untokenized.dc:language' AND v = 'lang/eng'
         INTERSECT SELECT rec_id FROM tm WHERE field = 'dc:title' AND term = '{DEFAULT_WORD}'),
fv AS (SELECT DISTINCT rec_id, v AS value FROM vals WHERE field = 'untokenized.rdf:type' AND rec_id IN (SELECT rec_id FROM hits)),
c AS (SELECT value, count(*) AS count FROM fv GROUP BY value)
SELECT CAST(row_number() OVER (ORDER BY count DESC, value) AS INTEGER) AS rank, value, count FROM c QUALIFY rank <= 5"""
_SORTED = f"""WITH {_CR},
ids AS (SELECT DISTINCT rec_id FROM cr),
k AS (SELECT i.rec_id,
        (SELECT vals[1] FROM cr WHERE cr.rec_id = i.rec_id AND field = 'sorted.dc:date') AS k0,
        (SELECT vals[1] FROM cr WHERE cr.rec_id = i.rec_id AND field = 'sorted.dc:title') AS k1
      FROM ids i),
o AS (SELECT CAST(row_number() OVER (ORDER BY k0 DESC NULLS LAST, k1 ASC NULLS LAST, rec_id) - 1 AS BIGINT) AS pos,
             rec_id FROM k)"""
SORT_HITS_SQL = f"{_SORTED} SELECT pos, rec_id FROM o"
PAGE_HITS_SQL = f"{_SORTED} SELECT pos, rec_id, (SELECT count(*) FROM ids) AS total FROM o WHERE pos >= 0 AND pos < 10"
COMPLETE_PREFIX_SQL = rf"""WITH {_TERMS},
w AS (SELECT DISTINCT unnest(regexp_split_to_array(trim(query_text), '\s+')) AS w FROM search_log WHERE query_text IS NOT NULL),
p AS (SELECT DISTINCT left(w, length(w) - 1) AS prefix FROM w WHERE ends_with(w, '*') AND w <> '*'),
d AS (SELECT term, count(DISTINCT rec_id) AS df FROM tm WHERE field = '__all__' GROUP BY term),
m AS (SELECT prefix, term, CAST(row_number() OVER (PARTITION BY prefix ORDER BY df DESC, term) AS INTEGER) AS rank
      FROM p JOIN d ON starts_with(d.term, p.prefix))
SELECT prefix, rank, term FROM m WHERE rank <= 10"""
RANK_RELEVANCE_SQL = f"""WITH {_TERMS},
n AS (SELECT count(DISTINCT rec_id) AS n FROM cr),
q AS (SELECT * FROM (VALUES ('kemlannad'), ('harlum')) q(term)),
p AS (SELECT rec_id, term, count(*) AS tf FROM tm WHERE field = '__all__' GROUP BY rec_id, term),
fl AS (SELECT rec_id, count(*) AS field_len FROM tm WHERE field = '__all__' GROUP BY rec_id),
d AS (SELECT term, count(*) AS df FROM p GROUP BY term),
s AS (SELECT p.rec_id, count(*) AS matched,
        sum(sqrt(p.tf) * pow(1 + ln((SELECT n FROM n) / (d.df + 1)), 2) / sqrt(fl.field_len)) AS raw
      FROM p JOIN q USING (term) JOIN d USING (term) JOIN fl USING (rec_id) GROUP BY p.rec_id),
r AS (SELECT rec_id, round(matched / 2.0 * raw, 6) AS score FROM s)
SELECT CAST(row_number() OVER (ORDER BY score DESC, rec_id) AS INTEGER) AS rank, rec_id, score FROM r QUALIFY rank <= 10"""
_GRAMS = "list_distinct(list_transform(range(greatest(length({w}) - {n} + 1, 0)), lambda i: substr({w}, i + 1, {n})))"
# Suggestions per request and word occurrence, without the character offsets.
SUGGEST_SPELLING_WORDS_SQL = rf"""WITH {_TERMS},
d AS (SELECT term, count(DISTINCT rec_id) AS df FROM tm WHERE field = '__all__' GROUP BY term),
occ AS (SELECT request_id, unnest(regexp_extract_all(query_text, '[\p{{L}}\p{{N}}]+')) AS raw
        FROM search_log WHERE query_text IS NOT NULL),
occw AS (SELECT request_id, {fold_sql('raw')} AS word FROM occ WHERE raw NOT IN ('AND', 'OR', 'NOT')),
ww AS (SELECT DISTINCT word, CASE WHEN length(word) <= 5 THEN 2 ELSE 3 END AS n FROM occw
       WHERE word NOT IN (SELECT term FROM d)),
wg AS (SELECT word, n, CASE WHEN n = 2 THEN {_GRAMS.format(w='word', n=2)} ELSE {_GRAMS.format(w='word', n=3)} END AS g FROM ww),
cand AS (SELECT wg.word, d.term, d.df, 1 - levenshtein(wg.word, d.term) / greatest(length(wg.word), length(d.term)) AS sim
         FROM wg JOIN d ON abs(length(wg.word) - length(d.term)) <= 0.5 * greatest(length(wg.word), length(d.term))
         WHERE len(list_intersect(wg.g, CASE WHEN wg.n = 2 THEN {_GRAMS.format(w='d.term', n=2)}
                                        ELSE {_GRAMS.format(w='d.term', n=3)} END)) > 0),
r AS (SELECT word, term, CAST(row_number() OVER (PARTITION BY word ORDER BY sim DESC, df DESC, term) AS INTEGER) AS rank
      FROM cand WHERE sim >= 0.5 QUALIFY rank <= 5)
SELECT occw.request_id, occw.word, r.rank, r.term AS suggestion FROM occw JOIN r USING (word)"""
MORE_LIKE_THIS_SQL = f"""WITH {_TERMS},
n AS (SELECT count(DISTINCT rec_id) AS n FROM cr),
p AS (SELECT rec_id, term, count(*) AS tf FROM tm WHERE field = '__all__' GROUP BY rec_id, term),
fl AS (SELECT rec_id, count(*) AS field_len FROM tm WHERE field = '__all__' GROUP BY rec_id),
i AS (SELECT term, 1 + ln((SELECT n FROM n) / (count(*) + 1)) AS idf FROM p GROUP BY term),
seeds AS (SELECT DISTINCT rec_id FROM cr ORDER BY rec_id LIMIT 10),
prof AS (SELECT p.rec_id AS seed_id, p.term, i.idf FROM p JOIN i USING (term) WHERE p.rec_id IN (SELECT rec_id FROM seeds)
         QUALIFY row_number() OVER (PARTITION BY p.rec_id ORDER BY p.tf * i.idf DESC, p.term) <= 10),
s AS (SELECT prof.seed_id, p.rec_id, round(sum(sqrt(p.tf) * prof.idf * prof.idf / sqrt(fl.field_len)), 6) AS score
      FROM prof JOIN p USING (term) JOIN fl ON fl.rec_id = p.rec_id WHERE p.rec_id <> prof.seed_id GROUP BY ALL)
SELECT seed_id, CAST(row_number() OVER (PARTITION BY seed_id ORDER BY score DESC, rec_id) AS INTEGER) AS rank, rec_id, score
FROM s QUALIFY rank <= 5"""
