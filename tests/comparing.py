"""DuckDB over the test tables, and comparison of its results with Spark's."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["train_listens", "test_listens", "user_factors", "track_factors", "track_dictionary", "trial_results"]


def duck(tables_dir: str, sql: str, extra: dict[str, str] | None = None) -> pd.DataFrame:
    """Run ``sql`` in DuckDB over the tables of ``tables_dir`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    for name, path in (extra or {}).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/**/*.parquet')")
    return con.execute(sql).df()


def _cell(v):
    if isinstance(v, str) or v is None:
        return v
    if hasattr(v, "tolist") and not isinstance(v, (int, float)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if v is pd.NaT:
        return None
    if isinstance(v, dt.datetime):
        v = pd.Timestamp(v)
        return v.tz_localize("UTC") if v.tzinfo is None else v.tz_convert("UTC")
    if isinstance(v, dt.date):
        return pd.Timestamp(v).tz_localize("UTC")
    if isinstance(v, float) and math.isnan(v):
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def normalized(df: pd.DataFrame) -> list[tuple]:
    """Rows as tuples of plain values, sorted, so two engines' results compare."""
    rows = [tuple(_cell(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple(_sort_key(x) for x in r))


def _sort_key(x):
    if isinstance(x, float):
        return (x is None, f"{x:.6e}")
    if isinstance(x, tuple):
        return (False, str(tuple(_sort_key(y) for y in x)))
    return (x is None, str(x))


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_frames_agree(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = normalized(got), normalized(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert _same(x, y), f"{x} != {y}"
