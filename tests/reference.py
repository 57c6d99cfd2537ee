"""Running reference SQL in DuckDB over the stored tables, and comparing results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("messages", "responses", "station_hours", "gazetteer", "catalogs")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (1, f"{v:.6e}")
    if isinstance(v, tuple):
        return (2, tuple(_sort_key(x) for x in v))
    return (3, repr(v))


def same_value(a, b, rel: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel) for x, y in zip(a, b))
    return a == b


def mismatches(spark_df, sql: str, data_dir: str, limit: int = 5) -> list[str]:
    """Differences between a Spark result and the DuckDB result of ``sql``; empty when equal."""
    cols, expected = duckdb_rows(sql, data_dir)
    if list(spark_df.columns) != cols:
        return [f"columns {spark_df.columns} != {cols}"]
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()),
                 key=lambda r: tuple(_sort_key(v) for v in r))
    want = sorted((tuple(_norm(v) for v in r) for r in expected),
                  key=lambda r: tuple(_sort_key(v) for v in r))
    if len(got) != len(want):
        return [f"{len(got)} rows != {len(want)} rows"]
    out = []
    for g, w in zip(got, want):
        if not same_value(g, w):
            out.append(f"{g} != {w}")
            if len(out) >= limit:
                break
    return out
