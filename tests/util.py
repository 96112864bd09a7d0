"""Helpers to compare Spark results with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

LOGS = ["readings", "factor_changes", "signal_frames", "factor_frames", "writer_schemas", "device_frames", "device_factors", "device_schemas",
        "output_frames", "documents", "embeddings", "benchmark", "labels"]


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in LOGS:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df, columns=None):
    columns = columns or df.columns
    return sorted((tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect()), key=repr)


def assert_same(df, tables_dir: str, sql: str):
    cols, expected = duck(tables_dir, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = rows_of(df)
    exp = sorted((tuple(norm(v) for v in r) for r in expected), key=repr)
    assert len(got) == len(exp), (len(got), len(exp))
    assert got == exp
