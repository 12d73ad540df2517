"""Comparison helpers shared by the tests."""

import datetime
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "level_segments", "acceptances", "bid_offer_pairs", "fuel_mix", "feed_payloads",
    "bm_units", "plant_list", "wind_zones", "dispatch_benchmark", "bid_benchmark",
)


def duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def _norm(v):
    """Engine-neutral form of a value: bytes as hex, dates and times as ISO
    text, numpy scalars as Python numbers."""
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, (datetime.date, datetime.datetime, pd.Timestamp, np.datetime64)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, np.generic):
        return v.item()
    return v


def _blank(v) -> bool:
    return v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v))


def _sort_key(df: pd.DataFrame) -> pd.DataFrame:
    """Rows ordered by every column, floats rounded, nulls as text."""
    keys = pd.DataFrame(index=df.index)
    for c in df.columns:
        col = df[c]
        keys[c] = [
            "" if _blank(v) else (f"{float(v):.6f}" if isinstance(v, float) else str(_norm(v)))
            for v in col
        ]
    order = keys.sort_values(list(keys.columns)).index
    return df.loc[order].reset_index(drop=True)


def assert_same(spark_df: pd.DataFrame, ref: pd.DataFrame, key=None, tol: float = 1e-6) -> None:
    """Equal row sets, with floats compared to a relative tolerance.  Rows
    are paired by ``key`` columns, or by all columns when none is given."""
    assert len(spark_df) == len(ref), (len(spark_df), len(ref))
    cols = list(spark_df.columns)
    assert sorted(cols) == sorted(ref.columns), (cols, list(ref.columns))
    if key:
        a = spark_df.sort_values(list(key)).reset_index(drop=True)
        b = ref[cols].sort_values(list(key)).reset_index(drop=True)
    else:
        a = _sort_key(spark_df.astype(object))
        b = _sort_key(ref[cols].astype(object))
    bad = []
    for c in cols:
        for i, (x, y) in enumerate(zip(a[c], b[c])):
            x, y = _norm(x), _norm(y)
            if _blank(x) and _blank(y):
                continue
            if _blank(x) != _blank(y):
                bad.append((c, i, x, y))
            elif isinstance(x, float) or isinstance(y, float):
                if abs(float(x) - float(y)) > tol * max(1.0, abs(float(y))):
                    bad.append((c, i, x, y))
            elif str(x) != str(y):
                bad.append((c, i, x, y))
    assert not bad, bad[:10]
