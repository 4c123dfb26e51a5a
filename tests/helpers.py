"""Comparison helpers: Spark results against DuckDB SQL over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import re

import duckdb
import pandas as pd

WAREHOUSE_TABLES = ("staging_transactions", "fact_sales", "dim_customer", "dim_product",
                    "dim_store", "dim_date")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in WAREHOUSE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple], ordered: bool = False,
                     rel: float = 1e-9, abs_: float = 1e-6) -> None:
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"row {i}: width {len(g)} != {len(w)}"
        assert _close(g, w, rel, abs_), f"row {i}: {g} != {w}"


def assert_matches_sql(df, folder: str, sql: str, ordered: bool = False, **tol) -> None:
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck(folder), sql), ordered, **tol)


def aggregates_from_scan(df) -> list[str]:
    """Kinds of the aggregations in a plan, the one nearest to the tables first."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"(\w*Aggregate)\(", plan)[::-1]
