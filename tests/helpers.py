"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = ["threads", "captures", "collected_replies", "raw_comments", "scored_comments", "scored_archive"]


def norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, Counter(tuple(norm(x) for x in r) for r in res.fetchall())


def assert_same(df, base: str, sql: str):
    cols, expected = duck_rows(base, sql)
    assert df.columns == cols
    got = rows_of(df)
    assert got == expected, (list((got - expected).items())[:3], list((expected - got).items())[:3])
