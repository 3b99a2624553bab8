"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

TABLES = [
    "app_events",
    "event_lines",
    "topic_records",
    "text_lines",
    "traffic_lines",
    "users",
    "user_lines",
    "ip_locations",
    "number_lines",
    "pair_lines",
    "timed_lines",
    "app_launches",
    "lineitem",
    "supplier",
    "nation",
    "region",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return str(Path(data_root()) / name)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    """Make Spark and DuckDB values comparable."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def sorted_rows(rows):
    out = [tuple(norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: repr(r))


def spark_rows(df):
    return sorted_rows(df.collect())


def duck_rows(con, sql: str):
    return sorted_rows(con.execute(sql).fetchall())


def _same(a, b) -> bool:
    """Equal, or numbers that rounding put on two sides of their ninth decimal."""
    return a == b or (isinstance(a, float) and isinstance(b, float) and abs(a - b) < 1.5e-9)


def assert_same(df, con, sql: str):
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert len(a) == len(b) and all(map(_same, a, b)), f"first difference: spark={a} duckdb={b}"
