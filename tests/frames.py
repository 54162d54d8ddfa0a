"""Helpers to compare a Spark result with a plain-SQL result or a brute-force frame."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process SQL connection with every table of ``folder`` as a view."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_frame(folder: str, sql: str) -> pd.DataFrame:
    return duck(folder).execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if v is pd.NaT:
        return None
    return v


def rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[list(columns)].itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, columns=None,
                key=None, rel: float = 1e-6, abs_: float = 1e-9) -> None:
    """Same multiset of rows; floats compared with tolerance.

    With ``key`` rows are matched by key columns (exact) and the other
    columns compared with tolerance, so rounding cannot reorder rows.
    """
    columns = list(columns or expected.columns)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if key:
        a = {tuple(_norm(x) for x in k): r for k, r in zip(
            actual[list(key)].itertuples(index=False), actual[columns].itertuples(index=False))}
        e = {tuple(_norm(x) for x in k): r for k, r in zip(
            expected[list(key)].itertuples(index=False), expected[columns].itertuples(index=False))}
        assert len(a) == len(actual), "key repeats in the result"
        assert a.keys() == e.keys(), f"keys differ: {list(a.keys() ^ e.keys())[:5]}"
        pairs = [(tuple(_norm(x) for x in a[k]), tuple(_norm(x) for x in e[k])) for k in e]
    else:
        pairs = list(zip(rows(actual, columns), rows(expected, columns)))
    for got, want in pairs:
        assert all(_close(x, y, rel, abs_) for x, y in zip(got, want)), f"{got} != {want}"
