"""Clause evaluation over postings, for one query or a whole table of queries.

A query is a set of *clauses* in disjunctive normal form. Each clause row:

    qid long      query id (one request of a log, or 0 for a single query)
    cid int       clause id within the query
    grp int       conjunction group: the query holds if every positive clause
                  of some group holds and no negative clause of it does
    neg boolean   negated clause (NOT)
    scope string  collection the query searches, or ALL
    field string  field name, or null for a bare word (searched over a field
                  list, any field may hold it)
    relation      '=', 'exact', '<', '<=', '>', '>=' (null means '=')
    term string   the term as typed
    boost double  weight of the clause (0 for pure filters)

Semantics per clause (field kinds as in :mod:`facetspark.operators.postings`):

* ``*`` alone is match-all, never "field exists";
* ``=`` or ``exact`` on a text field: the analysed words occur adjacently in
  one value (one word is a plain term match);
* ``=`` or ``exact`` on other fields: some whole value equals the term byte
  for byte;
* ``=`` with ``*`` in the term: wildcard (``*`` any run, ``?`` one character)
  over the lower-cased pattern, against whole terms (text) or values;
* ``<``, ``<=``, ``>``, ``>=``: some term (text) or value compares to the
  bound in binary string order; numerically on ``range.double.*`` fields.

Scores (vector-space TF-IDF): a matched term or phrase contributes
``boost * sqrt(tf) * idf^2 / sqrt(field_len)`` (no length factor outside text
fields), with ``idf = 1 + ln(N / (df + 1))`` over all records of the scope and
a phrase using its own frequency and the sum of its words' idf. Wildcard,
range and match-all clauses contribute their boost.

Every step is a join or an aggregation keyed by query, clause and record;
query-side tables are small and are broadcast by adaptive execution when their
runtime size allows, and skewed postings keys (a term held by most records)
are split by adaptive skew-join handling.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetspark.functions.analysis import analyze
from facetspark.operators.postings import build_postings, field_kind

ALL = "*"
RELATIONS = ("=", "exact", "<", "<=", ">", ">=")
RANGE_RELATIONS = ("<", "<=", ">", ">=")

CLAUSE_SCHEMA = (
    "qid long, cid int, grp int, neg boolean, scope string, field string, "
    "relation string, term string, boost double"
)


@dataclass
class SearchIndex:
    """Postings and statistics of current records, scoped by collection or not.

    ``ids`` names the records (``collection, rec_id``, once each) where they are
    known without reading their values. With ``terms`` set (an array), only the
    postings of those terms are kept, which is all that a search for words needs.
    """

    records: DataFrame
    scoped: bool = False
    fields: tuple[str, ...] | None = None
    postings_path: str | None = None
    ids: DataFrame | None = None
    terms: Column | None = None

    def _scope(self, df: DataFrame) -> DataFrame:
        s = F.col("collection") if self.scoped else F.lit(ALL)
        return df.withColumn("scope", s)

    @cached_property
    def postings(self) -> DataFrame:
        """Postings of every field but the id, with whole values for non-text fields.

        With ``fields`` set, only those fields are indexed (a single query
        needs the postings of the fields it names, not of the whole corpus).
        """
        if self.postings_path is not None:
            return self.records.sparkSession.read.parquet(self.postings_path)
        recs = self.records
        if self.fields is not None:
            recs = recs.filter(F.col("field").isin(list(self.fields)))
        postings = build_postings(recs, include_values=True)
        if self.terms is not None:
            postings = postings.filter(F.array_contains(self.terms, F.col("term")))
        return self._scope(postings)

    def written(self, path: str) -> "SearchIndex":
        """The same index with its postings written once to ``path`` and read back."""
        self.postings.write.mode("overwrite").parquet(path)
        return SearchIndex(self.records, self.scoped, self.fields, path, self.ids, self.terms)

    @cached_property
    def dictionary(self) -> DataFrame:
        return self.postings.groupBy("scope", "field", "term").agg(F.count("*").alias("df"))

    @cached_property
    def universe(self) -> DataFrame:
        ids = self.records.select("collection", "rec_id").distinct() if self.ids is None else self.ids
        return self._scope(ids)

    @cached_property
    def sizes(self) -> DataFrame:
        """``scope, n_docs``: the N of the idf."""
        return self.universe.groupBy("scope").agg(F.count("*").alias("n_docs"))

    @cached_property
    def bounds(self) -> DataFrame:
        """Smallest and largest term or value per record and field, for ranges."""
        num = F.expr("try_cast(trim(term) AS double)")
        return self.postings.groupBy("scope", "rec_id", "field").agg(
            F.min("term").alias("lo"),
            F.max("term").alias("hi"),
            F.min(num).alias("lo_num"),
            F.max(num).alias("hi_num"),
        )


def single_query(
    spark: SparkSession, clauses: Sequence[tuple], scope: str = ALL, qid: int = 0
) -> DataFrame:
    """Clause table of one query from ``(grp, neg, field, relation, term, boost)`` tuples."""
    rows = []
    for cid, (grp, neg, field, relation, term, boost) in enumerate(clauses):
        if relation is not None and relation not in RELATIONS:
            raise ValueError(f"unsupported relation {relation!r}")
        rows.append((qid, cid, grp, neg, scope, field, relation, term, float(boost)))
    return spark.createDataFrame(rows, CLAUSE_SCHEMA)


def literal_kinds(clauses: Sequence[tuple]) -> set[str]:
    """Clause kinds of ``(field, relation, term, ...)`` tuples, plus match-all for negation-only groups."""
    return {clause_kind(c[1], c[2]) for c in clauses} | {"all"}


def literal_terms(clauses: Sequence[tuple]) -> Column | None:
    """The terms that ``(field, relation, term, ...)`` tuples look up; None if some clause compares or has a pattern."""
    if not literal_kinds(clauses) <= {"terms", "all"}:
        return None
    looked_up = [F.concat(analyze(F.lit(c[2])), F.array(F.lit(c[2]))) for c in clauses]
    return F.flatten(F.array(*looked_up)) if looked_up else None


def and_query(spark: SparkSession, clauses: Sequence[tuple], scope: str = ALL) -> DataFrame:
    """One conjunction of ``(field, relation, term)`` or ``(field, relation, term, boost)``."""
    rows = []
    for c in clauses:
        field, relation, term = c[:3]
        boost = c[3] if len(c) > 3 else 1.0
        rows.append((0, False, field, relation, term, boost))
    return single_query(spark, rows, scope)


def expand_bare_words(clauses: DataFrame, field_boosts: Sequence[tuple[str, float]]) -> DataFrame:
    """Give each clause a ``sub`` id; a bare word becomes one sub-clause per listed field.

    The field list is bounded metadata (a fixed configuration table), so the
    expansion is a literal ``explode``; the boost of the field multiplies the
    clause's boost.
    """
    if field_boosts:
        fb = F.array(*[F.struct(F.lit(f).alias("f"), F.lit(float(b)).alias("b")) for f, b in field_boosts])
    else:
        fb = F.array().cast("array<struct<f:string,b:double>>")
    qualified = F.array(F.struct(F.col("field").alias("f"), F.lit(1.0).alias("b")))
    everything = (F.col("term") == "*") & (F.coalesce("relation", F.lit("=")) == "=")
    bare = F.col("field").isNull() & ~everything
    targets = F.when(bare, fb).otherwise(qualified)
    out = clauses.select("*", F.posexplode(targets).alias("sub", "fb"))
    return out.select(
        *[c for c in clauses.columns if c not in ("field", "boost")],
        F.col("sub").cast("int").alias("sub"),
        F.col("fb.f").alias("field"),
        (F.col("boost") * F.col("fb.b")).alias("boost"),
    )


def like_pattern(term: Column) -> Column:
    """Lower-cased wildcard term as a LIKE pattern with backslash escapes."""
    t = F.lower(term)
    t = F.regexp_replace(t, r"\\", r"\\\\")
    t = F.regexp_replace(t, "%", r"\\%")
    t = F.regexp_replace(t, "_", r"\\_")
    t = F.regexp_replace(t, r"\*", "%")
    return F.regexp_replace(t, r"\?", "_")


def resolve(clauses: DataFrame) -> DataFrame:
    """Attach ``kind`` (all, terms, wildcard, range, error) and ``terms`` to each sub-clause."""
    rel = F.coalesce(F.col("relation"), F.lit("="))
    fk = field_kind(F.col("field"))
    is_star = F.col("term") == "*"
    has_wild = F.col("term").contains("*")
    kind = (
        F.when(~rel.isin(*RELATIONS), "error")
        .when(is_star & (rel == "="), "all")
        .when((rel == "=") & has_wild, "wildcard")
        .when(rel.isin("=", "exact"), "terms")
        .otherwise("range")
    )
    terms = F.when(fk == "text", analyze(F.col("term"))).otherwise(F.array(F.col("term")))
    return clauses.withColumn("rel", rel).withColumn("kind", kind).withColumn(
        "terms", F.when(kind == "terms", terms)
    ).withColumn("fkind", fk)


_CARRY = ["qid", "cid", "sub", "grp", "neg", "boost"]


def _terms_matches(index: SearchIndex, cl: DataFrame) -> DataFrame:
    q = cl.filter(F.col("kind") == "terms").select(
        *_CARRY,
        "scope",
        "field",
        F.size("terms").alias("n"),
        F.posexplode("terms").alias("i", "term"),
    )
    # one row per collection (or one in all), broadcast to every query term
    q = q.join(index.dictionary, ["scope", "field", "term"], "left").join(
        F.broadcast(index.sizes), "scope", "left"
    )
    q = q.withColumn(
        "idf", F.lit(1.0) + F.log(F.col("n_docs") / (F.coalesce(F.col("df"), F.lit(0)) + F.lit(1)))
    )
    norm = F.when(F.col("kind") == "text", F.sqrt(F.col("field_len"))).otherwise(F.lit(1.0))
    post = index.postings.select("scope", "field", "term", "rec_id", "kind", "tf", "positions", "field_len")
    # one-word clauses: the postings row is the match, its tf the frequency
    single = q.filter(F.col("n") == 1).join(post.drop("positions"), ["scope", "field", "term"])
    part1 = F.col("boost") * F.sqrt(F.col("tf")) * F.col("idf") * F.col("idf") / norm
    one = single.select(*_CARRY, "rec_id", part1.alias("part"))
    # phrases: every word present, then positions shifted by the word's offset must meet
    p = q.filter(F.col("n") > 1)
    if index.postings_path is None:
        p = p.join(post, ["scope", "field", "term"])
    else:  # many phrases share their common words, so each meets only the records that hold its rarest one
        phrase = ["qid", "cid", "sub", "scope", "field"]
        rarest = p.groupBy(*phrase).agg(F.min_by("term", F.struct(F.coalesce("df", F.lit(0)), "term")).alias("term"))
        led = rarest.join(post.select("scope", "field", "term", "rec_id"), ["scope", "field", "term"]).drop("term")
        p = p.join(led, phrase).join(post, ["scope", "field", "term", "rec_id"])
    g = p.groupBy("qid", "cid", "sub", "rec_id").agg(
        *[F.first(c).alias(c) for c in ("grp", "neg", "boost", "n", "kind", "field_len")],
        F.size(F.collect_set("i")).alias("got"),
        F.sum("idf").alias("idf_sum"),
        F.collect_list(F.transform("positions", lambda x: x - F.col("i"))).alias("shifted"),
    )
    g = g.filter(F.col("got") == F.col("n"))
    inter = F.aggregate(
        F.slice("shifted", 2, F.greatest(F.size("shifted") - 1, F.lit(0))),
        F.col("shifted")[0],
        lambda acc, x: F.array_intersect(acc, x),
    )
    g = g.withColumn("ptf", F.size(inter)).filter(F.col("ptf") > 0)
    part = F.col("boost") * F.sqrt(F.col("ptf")) * F.col("idf_sum") * F.col("idf_sum") / norm
    return one.unionByName(g.select(*_CARRY, "rec_id", part.alias("part")))


def _wildcard_matches(index: SearchIndex, cl: DataFrame) -> DataFrame:
    """Wildcards joined to dictionary terms on their literal prefix (up to 3 characters)."""
    w = cl.filter(F.col("kind") == "wildcard").select(
        *_CARRY,
        "scope",
        "field",
        like_pattern(F.col("term")).alias("pattern"),
        F.substring(F.regexp_extract(F.lower(F.col("term")), r"^[^*?]*", 0), 1, 3).alias("key"),
    )
    w = w.withColumn("k", F.length("key"))
    d = index.dictionary.select(
        "scope",
        "field",
        "term",
        F.explode(F.sequence(F.lit(0), F.least(F.length("term"), F.lit(3)))).alias("k"),
    ).withColumn("key", F.expr("substring(term, 1, k)"))
    m = w.join(d, ["scope", "field", "k", "key"]).filter(F.expr("term LIKE pattern"))
    p = m.select(*_CARRY, "scope", "field", "term").join(
        index.postings.select("scope", "field", "term", "rec_id"), ["scope", "field", "term"]
    )
    return (
        p.groupBy(*_CARRY, "rec_id")
        .agg(F.lit(1).alias("x"))
        .select(*_CARRY, "rec_id", F.col("boost").alias("part"))
    )


def range_holds(rel: Column, fkind: Column, term: Column, bounds: Column) -> Column:
    """Whether some value within ``bounds`` (``lo, hi, lo_num, hi_num``) compares to ``term``."""

    def test(lo: Column, hi: Column, b: Column) -> Column:
        return F.when(rel == "<", lo < b).when(rel == "<=", lo <= b).when(rel == ">", hi > b).when(rel == ">=", hi >= b)

    by_number = test(bounds["lo_num"], bounds["hi_num"], F.trim(term).try_cast("double"))
    return F.when(fkind == "double", by_number).otherwise(test(bounds["lo"], bounds["hi"], term))


def _range_matches(index: SearchIndex, cl: DataFrame) -> DataFrame:
    """Some term or value compares to the bound: test the per-record minimum or maximum."""
    r = cl.filter(F.col("kind") == "range").select(*_CARRY, "scope", "field", "rel", "fkind", "term")
    j = r.join(index.bounds, ["scope", "field"])
    bounds = F.struct("lo", "hi", "lo_num", "hi_num")
    cond = range_holds(F.col("rel"), F.col("fkind"), F.col("term"), bounds)
    return j.filter(F.coalesce(cond, F.lit(False))).select(*_CARRY, "rec_id", F.col("boost").alias("part"))


def _all_matches(index: SearchIndex, cl: DataFrame) -> DataFrame:
    # match-all clauses are few; broadcasting them streams the records through once
    a = cl.filter(F.col("kind") == "all").select(*_CARRY, "scope")
    return index.universe.join(F.broadcast(a), "scope").select(*_CARRY, "rec_id", F.col("boost").alias("part"))


def clause_kind(relation: str | None, term: str) -> str:
    """The kind :func:`resolve` gives a clause, known up front for literal queries."""
    rel = relation or "="
    if rel not in RELATIONS:
        return "error"
    if term == "*" and rel == "=":
        return "all"
    if rel == "=" and "*" in term:
        return "wildcard"
    if rel in ("=", "exact"):
        return "terms"
    return "range"


_BRANCHES = {
    "terms": lambda i, r: _terms_matches(i, r),
    "wildcard": lambda i, r: _wildcard_matches(i, r),
    "range": lambda i, r: _range_matches(i, r),
    "all": lambda i, r: _all_matches(i, r),
}


def clause_matches(index: SearchIndex, resolved: DataFrame, kinds: Sequence[str] | None = None) -> DataFrame:
    """``qid, cid, grp, neg, rec_id, part`` for every clause a record satisfies.

    ``kinds`` limits the plan to the clause kinds present (known for literal
    queries); a batch of logged queries uses all of them.
    """
    use = [k for k in _BRANCHES if kinds is None or k in kinds]
    parts = None
    for k in use:
        b = _BRANCHES[k](index, resolved)
        parts = b if parts is None else parts.unionByName(b)
    if parts is None:
        parts = _all_matches(index, resolved.filter(F.lit(False)))
    return parts.groupBy("qid", "cid", "rec_id").agg(
        F.first("grp").alias("grp"), F.first("neg").alias("neg"), F.sum("part").alias("part")
    )


def add_universe_clauses(clauses: DataFrame) -> DataFrame:
    """Give every group that holds only negated clauses a match-all clause, with an id below 0."""
    groups = clauses.groupBy("qid", "grp").agg(
        F.max(~F.col("neg")).alias("has_pos"),
        F.first("scope").alias("scope"),
        F.max("cid").alias("max_cid"),
    )
    extra = groups.filter(~F.col("has_pos")).select(
        "qid",
        (-1 - F.col("grp")).cast("int").alias("cid"),
        "grp",
        F.lit(False).alias("neg"),
        "scope",
        F.lit(None).cast("string").alias("field"),
        F.lit("=").alias("relation"),
        F.lit("*").alias("term"),
        F.lit(0.0).alias("boost"),
    )
    return clauses.unionByName(extra.select(*clauses.columns))


def evaluate(
    index: SearchIndex,
    clauses: DataFrame,
    field_boosts: Sequence[tuple[str, float]] = (),
    coord: bool = True,
    kinds: Sequence[str] | None = None,
) -> DataFrame:
    """Hits of every query: ``qid, rec_id, score`` (score rounded to 6 places).

    ``coord`` multiplies the score by the share of positive clauses matched.
    """
    base = add_universe_clauses(clauses.select(*[c.split()[0] for c in CLAUSE_SCHEMA.split(", ")]))
    resolved = resolve(expand_bare_words(base, field_boosts))
    m = clause_matches(index, resolved, kinds)
    # clause ids are unique within a query and each belongs to one group, so
    # counts of matching rows are counts of distinct clauses
    pos_clause = ~F.col("neg")
    real = F.col("cid") >= 0  # not added to an all-negative group
    need = base.groupBy("qid", "grp").agg(F.sum(F.when(pos_clause, 1).otherwise(0)).alias("need"))
    per_grp = m.groupBy("qid", "grp", "rec_id").agg(
        F.sum(F.when(pos_clause, 1).otherwise(0)).alias("npos"),
        F.max(F.col("neg")).alias("anyneg"),
        F.sum(F.when(pos_clause & real, 1).otherwise(0)).alias("nmatch"),
        F.sum(F.when(pos_clause, F.col("part")).otherwise(F.lit(0.0))).alias("raw"),
    )
    per_grp = per_grp.join(need, ["qid", "grp"]).withColumn(
        "ok", (F.col("npos") == F.col("need")) & ~F.col("anyneg")
    )
    per_rec = per_grp.groupBy("qid", "rec_id").agg(
        F.max("ok").alias("ok"), F.sum("nmatch").alias("nmatch"), F.sum("raw").alias("raw")
    )
    total_pos = base.filter(pos_clause & real).groupBy("qid").agg(F.count("*").alias("n_pos"))
    hits = per_rec.filter(F.col("ok")).join(total_pos, "qid", "left")
    factor = (
        F.when(F.col("n_pos") > 0, F.col("nmatch") / F.col("n_pos")).otherwise(F.lit(1.0))
        if coord
        else F.lit(1.0)
    )
    score = F.round(F.coalesce(F.col("raw"), F.lit(0.0)) * factor, 6)
    return hits.select("qid", "rec_id", score.alias("score"))


def invalid_queries(clauses: DataFrame) -> DataFrame:
    """Queries with a relation outside the supported set: ``qid``."""
    rel = F.coalesce(F.col("relation"), F.lit("="))
    return clauses.filter(~rel.isin(*RELATIONS)).select("qid").distinct()
