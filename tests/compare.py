"""Compare a Spark DataFrame with a DuckDB query result, ignoring row order."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("meter_readings", "coldstart_readings", "series_meta", "forecast_requests", "horizon_readings")


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.value
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            df[c] = df[c].astype("datetime64[us]")
    rows = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]

    def key(r):
        return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in r)

    return sorted(rows, key=key)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = _rows(got), _rows(expected)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for i, (rg, re_) in enumerate(zip(g, e)):
        for c, a, b in zip(got.columns, rg, re_):
            assert _close(a, b, rel), f"row {i} column {c}: {a!r} != {b!r}\n spark {rg}\n duck  {re_}"
