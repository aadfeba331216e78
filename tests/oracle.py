"""Comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = [c for c in rel.columns]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if hasattr(v, "as_tuple"):  # Decimal
        return round(float(v), 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", _sortable(x)) for x in row)


def _sortable(x):
    if x is None:
        return ""
    if isinstance(x, tuple):
        return repr(x)
    return repr(x) if not isinstance(x, (int, float, str)) else (str(x) if not isinstance(x, str) else x)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return abs(fa - fb) <= tol * max(1.0, abs(fa), abs(fb))
    if hasattr(a, "as_tuple") or hasattr(b, "as_tuple"):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, tables_dir: str, sql: str, tol: float = 1e-9, ordered: bool = False):
    """Same column names, row count and rows (as multisets, or in order)."""
    cols, expected = duckdb_rows(tables_dir, sql)
    got_rows = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(got_rows) == len(expected), (len(got_rows), len(expected))
    exp = [tuple(r) for r in expected]
    if not ordered:
        got_rows = sorted(got_rows, key=lambda r: _key(tuple(_norm(x) for x in r)))
        exp = sorted(exp, key=lambda r: _key(tuple(_norm(x) for x in r)))
    bad = [(g, e) for g, e in zip(got_rows, exp) if not all(_close(a, b, tol) for a, b in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
