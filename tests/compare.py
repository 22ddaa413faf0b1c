"""Compare a Spark result with rows from reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("profiles", "archive_games", "archive_index", "archive_documents")


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 9)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df, source_dir: str, sql: str, ordered: bool = False) -> int:
    """Assert the DataFrame's rows equal the SQL's rows (as a multiset, or in order)."""
    cols, expected = duck_rows(source_dir, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
    else:
        g, e = normalise(got), normalise(expected)
        if g != e:
            missing = list((e - g).elements())[:5]
            extra = list((g - e).elements())[:5]
            raise AssertionError(f"{len(got)} vs {len(expected)} rows; missing {missing}; extra {extra}")
    return len(got)
