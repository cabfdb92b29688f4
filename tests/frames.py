"""Helpers for comparing Spark results with DuckDB results of the reference SQL."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("accounts", "zipcodes", "subscriptions", "tickets", "concerts", "upcoming_concerts",
          "train_accounts", "test_accounts")


def duck_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, bool):
        return int(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, 0, ""))
        elif isinstance(v, (int, float)):
            key.append((1, round(float(v), 6), ""))
        else:
            key.append((2, 0, str(v)))
    return key


def assert_same_rows(spark_df, sql_cols: list[str], sql_rows: list[tuple], rel: float = 1e-9,
                     abs_tol: float = 1e-9) -> None:
    """The Spark DataFrame holds the same multiset of rows as the SQL result (columns by name,
    doubles within tolerance, nulls equal)."""
    assert sorted(spark_df.columns) == sorted(sql_cols), (spark_df.columns, sql_cols)
    cols = list(sql_cols)
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    want = [tuple(_norm(v) for v in r) for r in sql_rows]
    assert len(got) == len(want), f"row counts differ: spark {len(got)} sql {len(want)}"
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            if a is None or b is None:
                assert a is None and b is None, (c, g, w)
            elif isinstance(a, (int, float)) and isinstance(b, (int, float)):
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), (c, g, w)
            else:
                assert a == b, (c, g, w)
