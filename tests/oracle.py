"""Comparison of a Spark result with the reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "article_views",
    "articles",
    "ratings",
    "titles",
    "readings",
    "people",
    "purchases",
    "graph_lines",
    "node_names",
    "book_lines",
)


def duckdb_frame(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{base}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if isinstance(v, np.generic):
        v = v.item()
    if v is None or v is pd.NA or v is pd.NaT:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("0null",)
        return ("1num", v, None)
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return ("2list", tuple(_norm(x) for x in seq))
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return ("3ts", v.value)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ("3ts", ts.value)
    if isinstance(v, bool):
        return ("4bool", v)
    if isinstance(v, (int, decimal.Decimal)):
        return ("1num", float(v), v)
    return ("5str", str(v))


def _rows(df: pd.DataFrame, columns):
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=repr)


def _close(a, b, rel: float) -> bool:
    if a == b:
        return True
    if a[0] != b[0]:
        return False
    if a[0] == "1num":
        (_, x, exact_x), (_, y, exact_y) = a, b
        if exact_x is not None and exact_y is not None:
            return exact_x == exact_y
        if exact_x is not None or exact_y is not None:
            rel = 1e-15  # pandas shows whole numbers with nulls, and decimals, as floats
        return abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    if a[0] == "2list":
        return len(a[1]) == len(b[1]) and all(_close(p, q, rel) for p, q in zip(a[1], b[1]))
    return False


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, ordered_by=None) -> None:
    """Spark result and expected frame hold the same multiset of rows (numbers within ``rel``)."""
    got = spark_df.toPandas()
    columns = list(got.columns)
    assert sorted(columns) == sorted(expected.columns), (columns, list(expected.columns))
    g, e = _rows(got, columns), _rows(expected, columns)
    assert len(g) == len(e), (len(g), len(e))
    bad = [(x, y) for x, y in zip(g, e) if not all(_close(p, q, rel) for p, q in zip(x, y))]
    assert not bad, bad[:5]
