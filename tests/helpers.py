"""Comparison helpers shared by the tests."""

from __future__ import annotations

import glob
import os
from datetime import date

import duckdb
import numpy as np
import pandas as pd


def duck(folder: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET timezone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def spark_pdf(df) -> pd.DataFrame:
    return df.toPandas()


def _norm(col: pd.Series) -> pd.Series:
    if col.dtype == object and len(col) and all(isinstance(x, (date, type(None))) for x in col):
        col = pd.to_datetime(col)
    if pd.api.types.is_datetime64_any_dtype(col):
        if getattr(col.dt, "tz", None) is not None:
            col = col.dt.tz_convert("UTC").dt.tz_localize(None)
        return col.astype("datetime64[us]")
    return col


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, key: list[str],
                        tol: dict[str, float] | None = None) -> None:
    """Same rows by ``key``; floats equal within ``tol[column]`` (default 1e-9)."""
    tol = tol or {}
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g = got.sort_values(key).reset_index(drop=True)
    w = want[list(got.columns)].sort_values(key).reset_index(drop=True)
    for c in got.columns:
        a, b = _norm(g[c]), _norm(w[c])
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            a = a.astype(float).to_numpy()
            b = b.astype(float).to_numpy()
            same = (np.isnan(a) & np.isnan(b)) | (a == b)
            diff = np.where(same, 0.0, np.abs(a - b))
            limit = tol.get(c, 1e-9) * 1.000001 + 1e-12
            bad = ~(diff <= limit)
            assert not bad.any(), (c, int(bad.sum()), g[bad].head(), w[bad].head())
        else:
            a = a.astype(object).where(a.notna(), None).tolist()
            b = b.astype(object).where(b.notna(), None).tolist()
            bad = [i for i, (x, y) in enumerate(zip(a, b)) if x != y]
            assert not bad, (c, len(bad), [(a[i], b[i]) for i in bad[:5]])
