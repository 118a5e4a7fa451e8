"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, round(v, 6))
    if isinstance(v, decimal.Decimal):
        return (1, round(float(v), 6))
    if isinstance(v, bool):
        return (2, v)
    if isinstance(v, int):
        return (1, float(v))
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return (4, tuple(sorted((str(k), _norm(x)) for k, x in v.items())))
    return (5, str(v))


def rows_of_spark(df):
    return [tuple(r) for r in df.collect()]


def rows_of_sql(con, sql: str):
    return [tuple(r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_rows, sql_rows, ordered: bool = False):
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in sql_rows]
    if not ordered:
        a, b = sorted(a), sorted(b)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert x == y, f"row {i} differs:\n spark {x}\n   sql {y}"
