"""Test tables, a DuckDB connection over them and comparisons of result sets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["flights", "airlines", "airports", "location_responses", "articles"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(norm(v) for v in value)
    return value


def rows_of(rows) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in rows]


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def same_multiset(got, expected) -> bool:
    return sorted(rows_of(got), key=_key) == sorted(rows_of(expected), key=_key)


def diff(got, expected, n: int = 3) -> str:
    g, e = rows_of(got), rows_of(expected)
    only_g = [r for r in g if r not in e][:n]
    only_e = [r for r in e if r not in g][:n]
    return f"{len(g)} vs {len(e)} rows; only ours {only_g}; only expected {only_e}"
