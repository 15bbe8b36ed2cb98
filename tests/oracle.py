"""Compare a Spark result with the same query run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("violation_feed", "detected_log", "frames", "detections", "class_names")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return str(v)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def compare(spark_df, data_dir: str, sql: str) -> tuple[bool, str]:
    """(same, message): same columns in order and the same multiset of rows."""
    s_cols = spark_df.columns
    s_rows = normalized([tuple(r) for r in spark_df.collect()])
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    d_rows = normalized(d_rows)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return False, f"columns differ: {s_cols} vs {d_cols}"
    if s_rows == d_rows:
        return True, f"{len(s_rows)} rows agree"
    s_set, d_set = {}, {}
    for r in s_rows:
        s_set[r] = s_set.get(r, 0) + 1
    for r in d_rows:
        d_set[r] = d_set.get(r, 0) + 1
    only_s = [r for r in s_set if s_set[r] != d_set.get(r, 0)][:3]
    only_d = [r for r in d_set if d_set[r] != s_set.get(r, 0)][:3]
    return False, f"{len(s_rows)} vs {len(d_rows)} rows; spark-only {only_s}; duckdb-only {only_d}"
