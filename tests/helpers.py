"""Comparison helpers: run reference SQL in DuckDB and compare row multisets with Spark results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("user_log", "user_info", "train_pairs", "log_lines", "info_lines")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_tables(spark_tables: dict) -> duckdb.DuckDBPyConnection:
    """DuckDB views over small Spark DataFrames (via Arrow), under the given names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, df in spark_tables.items():
        con.register(f"{name}_arrow", df.toArrow())
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM {name}_arrow")
    return con


def _value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(float(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0.0, ""))
        elif isinstance(v, (bool, int, float)):
            out.append((1, round(float(v), 9), ""))
        else:
            out.append((2, 0.0, str(v)))
    return tuple(out)


def normalize(values) -> list[tuple]:
    return sorted((tuple(_value(v) for v in r) for r in values), key=_sort_key)


def assert_same_rows(got, want) -> None:
    got, want = normalize(got), normalize(want)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)}"
    for a, b in zip(got, want):
        assert len(a) == len(b), (a, b)
        for x, y in zip(a, b):
            if x is None or y is None:
                assert x is None and y is None, (a, b)
            elif isinstance(x, tuple) or isinstance(y, tuple):
                assert len(x) == len(y) and all(math.isclose(p, q, rel_tol=1e-9) for p, q in zip(x, y)), (a, b)
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-12), (a, b)
            else:
                assert x == y, (a, b)


def assert_matches_sql(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    want = result.fetchall()
    assert spark_df.columns == names, (spark_df.columns, names)
    assert_same_rows([tuple(r) for r in spark_df.collect()], want)
