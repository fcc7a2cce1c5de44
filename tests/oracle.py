"""Run a DuckDB statement over the Parquet tables of a folder and compare results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb

TABLES = (
    "record_changes",
    "record_fields",
    "xml_uploads",
    "search_log",
    "request_attrs",
    "peer_counts",
    "response_log",
    "schema_rules",
    "field_weights",
)


def duckdb_rows(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW \"{t}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def as_multiset(rows, columns) -> list[tuple]:
    out = []
    for r in rows:
        if hasattr(r, "asDict"):
            r = r.asDict()
        out.append(tuple(norm(r[c]) for c in columns))
    return sorted(out, key=repr)


def compare(spark_df, sql: str, data_dir: str) -> tuple[bool, str]:
    """(equal, message) for a Spark DataFrame against a DuckDB statement, column names from Spark."""
    cols = spark_df.columns
    got = as_multiset(spark_df.collect(), cols)
    want = as_multiset(duckdb_rows(sql, data_dir), cols)
    if got == want:
        return True, f"{len(got)} rows"
    gs, ws = set(got), set(want)
    only_g = [r for r in got if r not in ws][:3]
    only_w = [r for r in want if r not in gs][:3]
    return False, f"spark {len(got)} rows, duckdb {len(want)} rows; only spark {only_g}; only duckdb {only_w}"
