"""Comparison helpers for tests: Spark results against DuckDB SQL or
hand-computed rows, as sorted pandas frames."""

import datetime as dt
import os

import duckdb
import numpy as np
import pandas as pd

PROJECT_TABLES = ("tick_records", "bar_records", "feed_frames", "subscriptions")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _plain(x):
    if isinstance(x, (bytes, bytearray, memoryview)):
        return bytes(x)
    if isinstance(x, dt.date) and not isinstance(x, dt.datetime):
        return pd.Timestamp(x)
    return x


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            out[c] = s.map(_plain)
    return out


def spark_pdf(df, columns=None) -> pd.DataFrame:
    cols = columns or df.columns
    return _norm(df.select(*cols).toPandas())


def assert_frames_equal(got: pd.DataFrame, want: pd.DataFrame, key, ignore=(), rtol=1e-9):
    got, want = _norm(got), _norm(want)
    cols = [c for c in want.columns if c not in ignore]
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g = got[cols].sort_values(list(key), na_position="first").reset_index(drop=True)
    w = want[cols].sort_values(list(key), na_position="first").reset_index(drop=True)
    for c in cols:
        a, b = g[c], w[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            a = pd.to_numeric(a, errors="coerce").astype(float).to_numpy()
            b = pd.to_numeric(b, errors="coerce").astype(float).to_numpy()
            both_nan = np.isnan(a) & np.isnan(b)
            close = np.isclose(a, b, rtol=rtol, atol=1e-9)
            bad = ~(both_nan | close)
        else:
            a = a.astype(object).where(a.notna(), None).tolist()
            b = b.astype(object).where(b.notna(), None).tolist()
            bad = np.array([x != y and not (x is None and y is None) for x, y in zip(a, b)])
        if bad.any():
            i = int(np.argmax(bad))
            raise AssertionError(f"column {c} differs at row {i}: {g.iloc[i].to_dict()} vs {w.iloc[i].to_dict()}")
