"""A catalogue: the input tables of one deployment and what Spark derives from them.

``Catalog(spark, base_dir)`` reads the tables lazily; ``records``,
``postings`` and ``dictionary`` are DataFrames computed from them on demand.
Nothing is collected; each property is a plan that Catalyst optimises together
with the query that uses it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetspark.operators.postings import build_postings, distinct_terms, term_dictionary
from facetspark.sources.changes import current_ids, current_records
from facetspark.tables import read_table


class Catalog:
    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def changes(self) -> DataFrame:
        return self.table("record_changes")

    @cached_property
    def fields(self) -> DataFrame:
        return self.table("record_fields")

    @cached_property
    def records(self) -> DataFrame:
        """Current records, one id space over all collections."""
        return current_records(self.changes, self.fields)

    @cached_property
    def postings(self) -> DataFrame:
        """Postings of text and keyword fields."""
        return build_postings(self.records)

    @cached_property
    def dictionary(self) -> DataFrame:
        """``collection, field, term, df``."""
        return term_dictionary(distinct_terms(self.records))

    def field_weights(self) -> DataFrame:
        return self.table("field_weights")

    def search_log(self) -> DataFrame:
        return self.table("search_log")

    def request_attrs(self) -> DataFrame:
        return self.table("request_attrs")

    def collections(self) -> DataFrame:
        return self.record_ids().select("collection").distinct()

    def record_ids(self) -> DataFrame:
        """``collection, rec_id`` of every current record, found without its values."""
        return current_ids(self.changes, self.fields)

    def n_records(self) -> DataFrame:
        return self.record_ids().agg(F.count("*").alias("n"))
