"""Compare a Spark result with DuckDB reference SQL over the same raw tables."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def duckdb_views(table_folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(table_folder, "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _missing(v) -> bool:
    return v is None or (np.ndim(v) == 0 and bool(pd.isna(v)))


def _text(v):
    if isinstance(v, np.ma.MaskedArray):
        v = v.astype(float).filled(np.nan)
    if isinstance(v, (list, tuple, np.ndarray)):
        return str([None if _missing(x) else round(float(x), 6) for x in v])
    return None if _missing(v) else str(v)


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=df.index)
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            text = s.astype("datetime64[us]").astype(str)
            out[c] = text.where(s.notna(), None)
        elif pd.api.types.is_bool_dtype(s) or pd.api.types.is_integer_dtype(s):
            out[c] = s.astype("Int64").astype(str)
        elif pd.api.types.is_float_dtype(s):
            out[c] = s.astype(float)
        else:
            out[c] = s.map(_text)
    return out


def _sorted(df: pd.DataFrame, cols: list[str]) -> pd.DataFrame:
    keys = pd.DataFrame({c: (df[c].round(6) if df[c].dtype == float else df[c].fillna("~"))
                         for c in cols})
    order = keys.sort_values(cols, na_position="first", kind="stable").index
    return df.loc[order].reset_index(drop=True)


def assert_same(actual: DataFrame, expected: pd.DataFrame, key: list[str] | None = None,
                rtol: float = 1e-6, atol: float = 1e-6) -> None:
    """Same rows (as a multiset) up to float tolerance; columns compared by name."""
    a = _normal(actual.toPandas())
    e = _normal(expected[list(actual.columns)].copy())
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    sort_cols = key or list(a.columns)
    a = _sorted(a, sort_cols)
    e = _sorted(e, sort_cols)
    for c in a.columns:
        if a[c].dtype == float or e[c].dtype == float:
            av = pd.to_numeric(a[c], errors="coerce").to_numpy(dtype=float)
            ev = pd.to_numeric(e[c], errors="coerce").to_numpy(dtype=float)
            bad = ~np.isclose(av, ev, rtol=rtol, atol=atol, equal_nan=True)
            assert not bad.any(), f"column {c}: {int(bad.sum())} differ, e.g. {av[bad][:3]} vs {ev[bad][:3]}"
        else:
            diff = (a[c].fillna("<null>") != e[c].fillna("<null>"))
            assert not diff.any(), f"column {c}: {int(diff.sum())} differ, e.g. {list(a[c][diff][:3])} vs {list(e[c][diff][:3])}"
