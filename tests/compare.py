"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["weather_messages", "feed_lines", "reading_log", "monthly_summary"]


class Result:
    """Column names and rows of a DuckDB statement, nulls kept as None."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows

    def __len__(self):
        return len(self.rows)


def duckdb_result(base_dir: str, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Result(columns, cur.fetchall())


def _norm(value):
    """One comparable Python value: numpy scalars unwrapped, NaN and null
    made comparable, timestamps naive UTC, arrays as tuples."""
    if isinstance(value, np.generic):
        value = value.item()
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value
    if isinstance(value, (np.ndarray, list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def _rows(columns_in: list[str], rows: list, columns: list[str]) -> list[tuple]:
    idx = [columns_in.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in idx) for row in rows]


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, expected: Result, key: list[str],
                     columns: list[str] | None = None, rel: float = 1e-9) -> None:
    """Rows match as multisets, matched on ``key``; doubles within ``rel``."""
    got_columns = spark_df.columns
    got_rows = [tuple(r) for r in spark_df.collect()]
    columns = columns or list(got_columns)
    missing = [c for c in columns if c not in expected.columns]
    assert not missing, f"expected result lacks {missing}"
    key_idx = [columns.index(k) for k in key]
    left = sorted(_rows(got_columns, got_rows, columns),
                  key=lambda r: _key([r[i] for i in key_idx] + list(r)))
    right = sorted(_rows(expected.columns, expected.rows, columns),
                   key=lambda r: _key([r[i] for i in key_idx] + list(r)))
    assert len(left) == len(right), f"row count {len(left)} != expected {len(right)}"
    for lrow, rrow in zip(left, right):
        for name, a, b in zip(columns, lrow, rrow):
            assert _close(a, b, rel, rel), f"{name}: {a!r} != {b!r} in {lrow} vs {rrow}"
