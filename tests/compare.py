"""Compare Spark results with reference SQL run by DuckDB, as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from postpulse.plans.sql import reference_sql

TABLES = ["pin_posts", "geo_points", "user_records", "stream_messages", "stream_deliveries"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def reference_rows(source_dir: str, name: str):
    con = duck(source_dir)
    return con.execute(reference_sql(name)).fetchall()


def assert_same_bag(actual_rows, expected_rows, limit: int = 10):
    a, e = bag(actual_rows), bag(expected_rows)
    if a != e:
        only_a = list((a - e).items())[:limit]
        only_e = list((e - a).items())[:limit]
        raise AssertionError(
            f"rows differ: {sum(a.values())} actual vs {sum(e.values())} expected\n"
            f"only in actual: {only_a}\nonly in expected: {only_e}")


def assert_matches_reference(df, source_dir: str, name: str):
    assert_same_bag(df.collect(), reference_rows(source_dir, name))
