"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd

TABLES = ["candles", "listings", "coin_supply", "trade_frames", "api_responses", "market_snapshots", "feed_timings"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if isinstance(out[c].dtype, pd.DatetimeTZDtype):
            out[c] = out[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if out[c].dtype == object and out[c].map(lambda v: isinstance(v, dt.date)).any():
            out[c] = pd.to_datetime(out[c])
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
    return out


def assert_frames_match(spark_df, expected: pd.DataFrame, keys, rel=1e-9) -> None:
    got = _normal(spark_df.toPandas())
    exp = _normal(expected)[list(got.columns)]
    assert len(got) == len(exp), (len(got), len(exp))
    got = got.sort_values(list(keys)).reset_index(drop=True)
    exp = exp.sort_values(list(keys)).reset_index(drop=True)
    for c in got.columns:
        a, b = got[c], exp[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            a = a.astype("float64").to_numpy()
            b = b.astype("float64").to_numpy()
            both_nan = np.isnan(a) & np.isnan(b)
            close = np.isclose(a, b, rtol=rel, atol=1e-12) | both_nan
            assert close.all(), (c, a[~close][:5], b[~close][:5])
        else:
            assert (a.astype(object).where(a.notna(), None).tolist()
                    == b.astype(object).where(b.notna(), None).tolist()), c
