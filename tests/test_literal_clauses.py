"""Clauses are taken literally, bare words reach the configured fields, and numbering has no gaps."""

from pyspark.sql import functions as F

from facetspark.functions.ordering import global_positions
from facetspark.operators.filters import matching_records, records_like, records_with_prefix
from facetspark.operators.search import SearchIndex, and_query, evaluate, single_query
from facetspark.plans import search_jobs as sj


def index(spark):
    values = {"r1": "19?? *", "r2": "1950", "r3": "*", "r4": "19?"}
    data = [("catalogue", r, "untokenized.dc:date", [v], 1) for r, v in values.items()]
    schema = "collection string, rec_id string, field string, vals array<string>, n_vals int"
    return SearchIndex(spark.createDataFrame(data, schema), fields=("untokenized.dc:date",))


def ids(df):
    return sorted(r.rec_id for r in df.select("rec_id").collect())


def test_star_is_literal_in_exact_clauses(spark):
    for relation, want in (("exact", ["r3"]), ("=", ["r1", "r2", "r3", "r4"])):
        assert ids(evaluate(index(spark), and_query(spark, [("untokenized.dc:date", relation, "*")]))) == want


def test_prefixes_are_literal_and_one_mark_is_one_character(spark):
    assert ids(records_with_prefix(index(spark).records, "untokenized.dc:date", "19?")) == ["r1", "r4"]
    assert ids(records_like(index(spark).records, "untokenized.dc:date", "195?")) == ["r2"]


def test_bare_words_count_like_a_search_over_the_configured_fields(spark, sf001):
    found = sj.match_any_field(spark, sf001, words=sj.DEFAULT_WORD).count()
    total = sj.count_hits(spark, sf001, clauses=[(None, "=", sj.DEFAULT_WORD)]).agg(F.sum("total")).first()[0]
    assert found == total > 0


def test_positions_are_one_to_n_with_further_columns(spark):
    rows = spark.range(0, 300_000, 1, 7).select(F.xxhash64("id").alias("k"), F.col("id").alias("other"))
    out = global_positions(rows, [F.col("k").asc()]).agg(F.countDistinct("pos"), F.min("pos"), F.max("pos")).first()
    assert tuple(out) == (300_000, 0, 299_999)


def test_filters_find_what_ranked_searches_find(spark):
    values = {
        "r1": {"t": ["Red Fox", "hen"], "untokenized.k": ["A b"], "range.double.n": ["12", "x"]},
        "r2": {"t": ["fox, red!"], "untokenized.k": ["a b", "c"], "range.double.n": ["7"]},
        "r3": {"t": ["red", "fox"], "range.double.n": [" 100 "]},
        "r4": {"sorted.d": ["1950"], "untokenized.k": ["*"], "t": []},
    }
    rows = [("c", r, f, v, len(v)) for r, fields in values.items() for f, v in fields.items()]
    records = spark.createDataFrame(rows, "collection string, rec_id string, field string, vals array<string>, n_vals int")
    weights = [("t", 1.0), ("untokenized.k", 2.0)]
    groups = [
        [(False, ("t", "=", "red fox"))],
        [(False, ("t", "exact", "!"))],
        [(False, ("t", "=", "f*x")), (True, ("t", "=", "hen"))],
        [(False, ("untokenized.k", "exact", "A b"))],
        [(False, (None, "=", "c"))],
        [(False, (None, "exact", "*"))],
        [(False, ("range.double.n", ">", "10"))],
        [(False, ("sorted.d", "<=", "1950"))],
        [(False, ("t", "<", "goat"))],
        [(True, ("t", "=", "red"))],
        [(False, (None, "=", "*")), (True, ("untokenized.k", "=", "c"))],
        [(False, ("t", "=", "red")), (False, ("untokenized.k", "=", "a*"))],
    ]
    sizes = set()
    for asked in [[g] for g in groups] + [[groups[3], groups[7]], [groups[1], groups[9]]]:
        clauses = [(g, negated, *clause, 1.0) for g, group in enumerate(asked) for negated, clause in group]
        want = ids(evaluate(SearchIndex(records), single_query(spark, clauses), field_boosts=weights))
        assert ids(matching_records(records, asked, [f for f, _ in weights])) == want, asked
        sizes.add(len(want))
    assert sizes >= {0, 1, 2, 3}
