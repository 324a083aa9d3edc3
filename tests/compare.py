"""Compare a Spark result with DuckDB's answer to the same question."""

from __future__ import annotations

import collections
import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df, tables_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(tables_dir, sql)
    got = [tuple(r[c] for c in cols) for r in df.select(*[f"`{c}`" for c in cols]).collect()]
    assert sorted(df.columns) == sorted(cols), (df.columns, cols)
    a, b = multiset(got), multiset(expected)
    if a != b:
        missing = list((b - a).items())[:5]
        extra = list((a - b).items())[:5]
        raise AssertionError(f"rows differ: {sum((b - a).values())} missing e.g. {missing}; "
                             f"{sum((a - b).values())} extra e.g. {extra}")
