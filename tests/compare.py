"""Comparison of a Spark result with the rows of a DuckDB statement over the same
Parquet tables: same columns, same multiset of rows, floats within a relative
tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "hotels", "hotel_reviews", "match_players", "book_reviews", "invoices", "invoice_lines", "stock_items",
    "movies", "crowd_votes", "bill_lines", "post_lines", "ngram_lines", "customer", "supplier", "part",
    "nation", "events", "pages",
]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def _key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if isinstance(a, tuple) or isinstance(b, tuple):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-9, ordered: bool = False) -> int:
    """Assert the Spark DataFrame and the SQL result hold the same rows; returns the
    row count."""
    expected_rel = con.execute(sql)
    exp_cols = [d[0] for d in expected_rel.description]
    expected = [tuple(_norm(v) for v in r) for r in expected_rel.fetchall()]
    got_cols = spark_df.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in exp_cols], (got_cols, exp_cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    for i, (g, e) in enumerate(zip(got, expected)):
        assert _close(g, e, rel), f"row {i}: {g} != {e}"
    return len(got)
