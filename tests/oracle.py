"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _normalise(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (np.ndarray, list, tuple)):
        return [_normalise(v) for v in value]
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime.combine(value, dt.time())
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return value.item()
    return value


def _close(a, b, rel, abs_tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return a == b
    return a == b


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_normalise(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None, rel=1e-9, abs_tol=1e-9):
    columns = list(expected.columns)
    assert list(actual.columns) == columns, f"columns differ: {list(actual.columns)} vs {columns}"
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    sort_cols = key or columns

    def sort_key(row):
        return tuple((v is None, str(v)) for v in (row[columns.index(c)] for c in sort_cols))

    a_rows = sorted(rows_of(actual, columns), key=sort_key)
    e_rows = sorted(rows_of(expected, columns), key=sort_key)
    for a, e in zip(a_rows, e_rows):
        for name, x, y in zip(columns, a, e):
            assert _close(x, y, rel, abs_tol), f"column {name}: {x!r} != {y!r}\nactual row {a}\nexpected row {e}"


def check_against_sql(result, root: str, sql: str, key: list[str] | None, rel=1e-9, abs_tol=1e-9):
    actual = result.toPandas()
    expected = duckdb_frame(root, sql)
    assert_same(actual, expected, key, rel=rel, abs_tol=abs_tol)
