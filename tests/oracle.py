"""Compare a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import Row


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}") if v != 0 else 0.0
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else repr(x)) for x in row)


def rows_of_spark(df):
    return [_norm(r) for r in df.collect()]


def rows_of_sql(tables_dir: str, sql: str):
    con = duck(tables_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [_norm(r) for r in cur.fetchall()]


def assert_same(df, tables_dir: str, sql: str, check_names: bool = True):
    names, expected = rows_of_sql(tables_dir, sql)
    if check_names:
        assert df.columns == names, (df.columns, names)
    got = rows_of_spark(df.select(*names)) if check_names else rows_of_spark(df)
    assert len(got) == len(expected), (len(got), len(expected))
    got_s = sorted(got, key=_key)
    exp_s = sorted(expected, key=_key)
    for a, b in zip(got_s, exp_s):
        assert _close(a, b), (a, b)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=1e-7, abs_tol=1e-9)
    return a == b
