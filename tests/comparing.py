"""Comparing Spark results with DuckDB SQL over the same tables."""

from __future__ import annotations

import math
import os
import re
from datetime import datetime
from decimal import Decimal

import duckdb
import pandas as pd


def duck_views(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for file in os.listdir(root):
        path = os.path.join(root, file)
        target = f"{path}/*.parquet" if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {file.removesuffix('.parquet')} AS SELECT * FROM read_parquet('{target}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime):
        v = pd.Timestamp(v)
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _rows(rows: list[tuple]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (Decimal, int)) and isinstance(b, (Decimal, int)):
        return a == b
    if isinstance(a, (int, float, Decimal)) and isinstance(b, (int, float, Decimal)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(spark_df, duck_sql: str, root: str, columns: list[str] | None = None) -> int:
    """Compare a Spark result with DuckDB SQL over the same tables, as multisets."""
    got = spark_df.toPandas()
    want = duck_views(root).execute(duck_sql)
    cols = columns or list(got.columns)
    assert [c[0] for c in want.description] == cols, (want.description, cols)
    g, w = _rows(list(got[cols].itertuples(index=False, name=None))), _rows(want.fetchall())
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for i, (a, b) in enumerate(zip(g, w)):
        for c, x, y in zip(cols, a, b):
            assert _close(x, y), f"row {i} column {c}: {x!r} != {y!r}\n{a}\n{b}"
    return len(g)


def assert_schema(df, spec: str) -> None:
    """Check column names and types against 'name type, name type, ...'."""
    want = re.findall(r"(\w+) ([a-z]+(?:\(\d+,\d+\))?)", spec)
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    assert got == want, got
