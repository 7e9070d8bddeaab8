"""Helpers that compare a Spark result with the same query on DuckDB."""

from __future__ import annotations

import math
from collections import Counter
import os

import duckdb
import pandas as pd

LANDED = ["ridership_raw", "arrival_snapshots", "user_requests", "line_colors", "line_sizes"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if value.is_integer() and abs(value) < 2**53:
            return int(value)
        return round(value, 6)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            return _norm(value.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if value is pd.NaT:
        return None
    return value


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a = sorted(rows_of(got), key=_key)
    b = sorted(rows_of(expected), key=_key)
    if a != b:
        ca, cb = Counter(a), Counter(b)
        extra = list((ca - cb).elements())[:5]
        missing = list((cb - ca).elements())[:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; unexpected {extra}; missing {missing}")
