"""Shared fixtures: one local Spark session, data folders, DuckDB runner."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections.abc import Iterable

import duckdb
import pandas as pd
import pytest

from gridweek.session import build_session

TABLES = (
    "geo_regions",
    "delivery_zones",
    "weekly_consumption",
    "regional_consumption",
    "weather_stations",
    "weather_obs",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="gridweek-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "4"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gridweek-tests-"))
    yield session
    session.stop()


def duck_query(folder: str, sql: str) -> pd.DataFrame:
    """Run DuckDB SQL with every table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if value.hour == value.minute == value.second == value.microsecond == 0:
            return ("t", value.isoformat())
        return ("t", value.isoformat())
    if isinstance(value, dt.date):
        return ("t", dt.datetime(value.year, value.month, value.day).isoformat())
    if hasattr(value, "item"):
        value = value.item()
    return value


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row: tuple) -> tuple:
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            key.append((1, f"{float(v):.10g}"))
        else:
            key.append((2, str(v)))
    return tuple(key)


def _same(a, b, rel: float) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-7) -> None:
    """Order-insensitive multiset comparison of two tables with float tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    a = sorted(_rows(actual, cols), key=_sort_key)
    e = sorted(_rows(expected, cols), key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if not all(_same(p, q, rel) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict(recursive=True) for r in df.collect()], columns=df.columns)


def multiset(rows: Iterable[tuple]) -> dict:
    counts: dict = {}
    for r in rows:
        counts[r] = counts.get(r, 0) + 1
    return counts
