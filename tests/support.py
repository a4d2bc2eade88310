"""Helpers shared by the tests: data folders, DuckDB reference runs, frame comparison."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["action_log", "change_log", "fpl_history", "student_roster", "student_msgs",
          "metric_msgs", "device_readings", "hash_snapshots", "text_lines", "counter_ticks",
          "api_calls", "api_replies", "poll_urls", "poll_replies"]


def data_dir(scale: str) -> str:
    """Folder of one scale ('sf0.001', 'sf0.01', 'odd', ...) under TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime.combine(v, datetime.time()).isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm_value(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def normalized_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf) -> pd.DataFrame:
    return pd.DataFrame([r.asDict(recursive=True) for r in sdf.collect()],
                        columns=sdf.columns)


def assert_same_rows(spark_df, sql: str, folder: str) -> None:
    expected = duckdb_frame(sql, folder)
    actual = spark_rows(spark_df)
    assert list(actual.columns) == list(expected.columns), (actual.columns, expected.columns)
    a = normalized_rows(actual, list(actual.columns))
    e = normalized_rows(expected, list(expected.columns))
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    diff = [(x, y) for x, y in zip(a, e) if x != y]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
