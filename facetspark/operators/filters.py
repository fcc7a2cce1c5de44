"""Searches without ranking, as plain conditions on the values of records.

A clause is ``(field, relation, term)`` with the meaning it has in
:mod:`facetspark.operators.search`, but nothing is indexed, counted or scored: each
clause is a condition on one field's values that Spark evaluates while it reads the
records. A null field stands for any of the configured search fields.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetspark.functions.analysis import analyze
from facetspark.operators.postings import field_kind_python
from facetspark.operators.search import RELATIONS, clause_kind, like_pattern

COMPARE: dict[str, Callable[[Column, Column], Column]] = {
    "<": lambda a, b: a < b,
    "<=": lambda a, b: a <= b,
    ">": lambda a, b: a > b,
    ">=": lambda a, b: a >= b,
}


def some_term(field: str, test: Callable[[Column], Column]) -> Column:
    """Whether a folded word of a text field, or a whole value of another one, passes ``test``."""
    if field_kind_python(field) == "id":
        return F.lit(False)
    in_value = (lambda v: F.exists(analyze(v), test)) if field_kind_python(field) == "text" else test
    return (F.col("field") == field) & F.coalesce(F.exists("vals", in_value), F.lit(False))


def _holds(field: str, relation: str, term: str) -> Column:
    kind = clause_kind(relation, term)
    if kind == "wildcard":
        return some_term(field, lambda t: F.like(t, like_pattern(F.lit(term))))
    if kind == "range":
        if field_kind_python(field) == "double":
            number = lambda c: F.trim(c).try_cast("double")
            return some_term(field, lambda t: F.coalesce(COMPARE[relation](number(t), number(F.lit(term))), F.lit(False)))
        return some_term(field, lambda t: COMPARE[relation](t, F.lit(term)))
    if field_kind_python(field) == "text":
        spaced = lambda text: F.concat(F.lit(" "), F.array_join(analyze(text), " "), F.lit(" "))
        phrase = spaced(F.lit(term))
        here = F.exists("vals", lambda v: F.contains(spaced(v), phrase))
        return (F.col("field") == field) & (F.length(phrase) > 2) & F.coalesce(here, F.lit(False))
    return some_term(field, lambda v: v == term)


def condition(clause: tuple, search_fields: Sequence[str]) -> Column | None:
    """The condition of a clause on a row ``(field, vals)``; None if every record meets it."""
    field, relation, term = clause[:3]
    relation = relation or "="
    if relation not in RELATIONS:
        raise ValueError(f"unsupported relation {relation!r}")
    if clause_kind(relation, term) == "all":
        return None
    fields = search_fields if field is None else [field]
    return reduce(or_, (_holds(f, relation, term) for f in fields), F.lit(False))


def matching_records(
    records: DataFrame, groups: Sequence[Sequence[tuple[bool, tuple]]], search_fields: Sequence[str] = ()
) -> DataFrame:
    """``rec_id`` of the records that meet all clauses of at least one group.

    A group is a list of ``(negated, clause)``.
    """
    tests = [[(negated, condition(clause, search_fields)) for negated, clause in group] for group in groups]
    if len(tests) == 1 and len(tests[0]) == 1 and not tests[0][0][0] and tests[0][0][1] is not None:
        return records.filter(tests[0][0][1]).select("rec_id").distinct()
    flags = {f"_{g}_{i}": test for g, group in enumerate(tests) for i, (_, test) in enumerate(group) if test is not None}
    # a record without the fields of a negated clause still counts, so rows are left out only where all groups ask for some
    asks = all(any(test is not None and not negated for negated, test in group) for group in tests)
    rows = records.filter(reduce(or_, flags.values())) if asks and flags else records
    met = rows.groupBy("rec_id").agg(*(F.bool_or(test).alias(name) for name, test in flags.items())) if flags else rows

    def holds(g: int, i: int, negated: bool) -> Column:
        flag = F.col(f"_{g}_{i}") if f"_{g}_{i}" in flags else F.lit(True)
        return ~flag if negated else flag

    any_group = (reduce(and_, (holds(g, i, n) for i, (n, _) in enumerate(group))) for g, group in enumerate(tests))
    return met.filter(reduce(or_, any_group)).select("rec_id").distinct()


def records_with_prefix(records: DataFrame, field: str, prefix: str) -> DataFrame:
    """``rec_id`` of records with a term of ``field`` that starts with ``prefix``, taken literally."""
    return records.filter(some_term(field, lambda t: F.startswith(t, F.lower(F.lit(prefix))))).select("rec_id").distinct()


def records_like(records: DataFrame, field: str, pattern: str) -> DataFrame:
    """``rec_id`` of records with a term of ``field`` like ``pattern``: ``*`` any characters, ``?`` exactly one."""
    fits = some_term(field, lambda t: F.like(t, like_pattern(F.lit(pattern))))
    return records.filter(fits).select("rec_id").distinct()
