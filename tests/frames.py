"""Comparing Spark results with DuckDB reference results."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "locations",
    "point_responses",
    "station_responses",
    "observation_responses",
    "weather_data",
    "alert_messages",
    "alert_responses",
    "alert_snapshots",
]


def run_duckdb(sql: str, tables_dir: str, extra: dict[str, pd.DataFrame] | None = None) -> pd.DataFrame:
    con = duckdb.connect()
    for name, frame in (extra or {}).items():
        con.register(name, frame)
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    out = con.execute(sql).df()
    con.close()
    return out


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, np.generic):
        return _norm_value(v.item())
    if isinstance(v, np.ndarray):
        return tuple(_norm_value(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) if not (isinstance(v, float) and math.isnan(v)) else None for v in rec))
    return out


def _sort_key(row):
    """Sort on the exact columns first, then on floats rounded coarsely, so near-equal rows line up."""
    exact = tuple((v is None, "" if v is None else str(v)) for v in row if not isinstance(v, float))
    approx = tuple((v is None, 0.0 if v is None else round(v, 3)) for v in row if isinstance(v, float) or v is None)
    return exact + approx


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, columns: list[str] | None = None, tol: float = 1e-9) -> None:
    """Order-insensitive comparison with a relative tolerance on floating-point values."""
    actual = spark_df.toPandas()
    cols = columns or list(actual.columns)
    got = sorted(rows_of(actual, cols), key=_sort_key)
    want = sorted(rows_of(expected, cols), key=_sort_key)
    assert len(got) == len(want), f"row count {len(got)} != expected {len(want)}"
    unmatched = [(g, w) for g, w in zip(got, want) if not all(_close(x, y, tol) for x, y in zip(g, w))]
    assert not unmatched, f"{len(unmatched)} rows differ, first: {unmatched[0]}"
