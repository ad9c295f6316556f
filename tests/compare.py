"""Helpers to compare Spark results with DuckDB reference SQL over the same Parquet files."""

from __future__ import annotations

import datetime
import decimal
import os

import duckdb

from carelake.sources.layouts import CORE_TABLES


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral() else value.normalize()
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def duckdb_rows(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    for table in CORE_TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
