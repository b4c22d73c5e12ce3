"""Comparison helpers: run a job and a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{os.path.join(data_dir, f)}'")
    return con.execute(sql).df()


def _cell(v):
    if v is None:
        return "NULL"
    if isinstance(v, (datetime.date, pd.Timestamp)):
        t = pd.Timestamp(v)
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        return t.isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return "NULL"
        return f"{v:.6g}"
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(_cell(x) for x in v) + "]"
    if isinstance(v, dict):
        return "{" + ",".join(f"{k}:{_cell(x)}" for k, x in sorted(v.items())) + "}"
    try:
        if pd.isna(v):
            return "NULL"
    except (TypeError, ValueError):
        pass
    return str(v)


def canonical(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_cell(v) for v in r) for r in df.itertuples(index=False)]
    return sorted(rows)


def _num(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)) or hasattr(v, "dtype") and getattr(v, "ndim", 1) == 0:
        try:
            f = float(v)
        except (TypeError, ValueError):
            return None
        return None if math.isnan(f) else f
    return None


def _close(a, b) -> bool:
    fa, fb = _num(a), _num(b)
    if fa is not None and fb is not None:
        return math.isclose(fa, fb, rel_tol=1e-6, abs_tol=1e-9)
    return _cell(a) == _cell(b)


def assert_same(job_df, data_dir: str, sql: str):
    """Same columns, same row count, and rows equal after sorting (numbers to a relative 1e-6)."""
    got = job_df.toPandas()
    want = duck(data_dir, sql)
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)

    def part(x):
        f = _num(x)
        if f is None:
            return (1, 0.0, _cell(x))
        return (0, f if f.is_integer() else float(f"{f:.5g}"), "")

    def key(r):
        return tuple(part(x) for x in r)

    rows_g = sorted(got.itertuples(index=False), key=key)
    rows_w = sorted(want.itertuples(index=False), key=key)
    for a, b in zip(rows_g, rows_w):
        assert all(_close(x, y) for x, y in zip(a, b)), (tuple(a), tuple(b))
