"""Comparing Spark results with reference SQL run by DuckDB over the same extracts."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

from spark_cohorts.schemas import EXTRACTS


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with the five raw extracts as views."""
    con = duckdb.connect()
    for name in EXTRACTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.date() if value.time() == dt.time() else value
    return value


def normalised_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[Counter, Counter]:
    """Rows only in Spark's result and rows only in DuckDB's, as multisets."""
    ours = normalised_rows(tuple(r) for r in spark_df.collect())
    theirs = normalised_rows(con.execute(sql).fetchall())
    return ours - theirs, theirs - ours
