"""Shared test helpers: DuckDB over the same tables and order-free result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from learnlens.sources.tables import ACTIVITY_TABLES, table_path


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ACTIVITY_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return round(v, digits) + 0.0
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def spark_rows(df, digits: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str, digits: int = 6) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, sorted((tuple(_norm(x, digits) for x in r) for r in rel.fetchall()), key=_key)


def compare(df, con, sql: str, digits: int = 6) -> str | None:
    """None when the Spark result equals the SQL result as a multiset of rows, else a message."""
    cols, want = duck_rows(con, sql, digits)
    if list(df.columns) != cols:
        return f"columns differ: spark {df.columns} sql {cols}"
    got = spark_rows(df, digits)
    if got == want:
        return None
    gs, ws = set(got), set(want)
    extra = [r for r in got if r not in ws][:3]
    missing = [r for r in want if r not in gs][:3]
    return f"{len(got)} rows vs {len(want)}; extra {extra}; missing {missing}"
