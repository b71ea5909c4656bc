"""Comparison of Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb
import pytest

TABLES = ("pos_export_rows", "pos_uploads", "pos_payment_amounts", "product_catalog", "branch_targets")


def data_root(scale: str = "sf0.01") -> str:
    """The folder of one scale of the test tables, under TEST_DATA_DIR."""
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(base, scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if v != v else round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and not isinstance(v, tuple):
            return tuple(sorted((k, _norm(x)) for k, x in v))
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:19]
    return v


def normalized_rows(rows, cols):
    out = [tuple(_norm(r[c]) for c in cols) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df):
    cols = df.columns
    rows = [r.asDict(recursive=True) for r in df.collect()]
    return cols, normalized_rows(rows, cols)


def duck_rows(root, sql, cols):
    con = duck(root)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    rows = [dict(zip(names, r)) for r in res.fetchall()]
    return normalized_rows(rows, cols)


def assert_same(df, root, sql):
    cols, got = spark_rows(df)
    want = duck_rows(root, sql, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\nspark {g}\nduck  {w}"
