"""Helpers to compare a Spark report with reference SQL run in DuckDB."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v)
    if isinstance(v, (list, tuple)):
        return tuple(v)
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in pdf.astype(object).itertuples(index=False, name=None)]
    return rows


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(got: DataFrame | pd.DataFrame, want: pd.DataFrame, keys: list[str] | None = None,
                     rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Same column names and the same multiset of rows, floats within tolerance."""
    g = got.toPandas() if isinstance(got, DataFrame) else got
    assert list(g.columns) == list(want.columns), (list(g.columns), list(want.columns))
    assert len(g) == len(want), (len(g), len(want))
    cols = list(g.columns)
    order = [cols.index(k) for k in keys] if keys else list(range(len(cols)))

    def keyed(pdf):
        rows = rows_of(pdf)
        return sorted(rows, key=lambda r: _sort_key([r[i] for i in order] + list(r)))

    for a, b in zip(keyed(g), keyed(want)):
        ok = all(_close(x, y, rel, abs_) for x, y in zip(a, b))
        assert ok, f"row differs:\n got  {a}\n want {b}"


def run_all(spark, module, folder):
    import inspect
    import time
    out = {}
    for name, fn in inspect.getmembers(module, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != module.__name__:
            continue
        t = time.time()
        df = fn(spark, folder)
        if not isinstance(df, DataFrame):
            continue
        n = df.count()
        out[name] = (n, round(time.time() - t, 2))
    return out
