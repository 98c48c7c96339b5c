"""Shared fixtures: one local Spark session and DuckDB views over the stored tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd
import pytest

from voltcast.session import build_session
from voltcast.sources.tables import TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("voltcast-tests", master="local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def duck():
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir(), f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime() if (v.hour or v.minute or v.second or v.microsecond) else v.date()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v if (v.hour or v.minute or v.second or v.microsecond) else v.date()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in sorted(v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if hasattr(v, "__float__") and not isinstance(v, int):
        return float(v)
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def rows_of(records, columns) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def assert_same(spark_df, expected: pd.DataFrame, keys: list[str] | None = None,
                rel: float = 1e-9, abs_: float = 1e-9):
    """The Spark result equals the expected rows (any order, floats within tolerance)."""
    got_cols = spark_df.columns
    assert sorted(got_cols) == sorted(expected.columns), (got_cols, list(expected.columns))
    got = rows_of([r.asDict(recursive=False) for r in spark_df.collect()], got_cols)
    exp = rows_of(expected.to_dict("records"), got_cols)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    idx = [got_cols.index(k) for k in keys] if keys else list(range(len(got_cols)))

    def sort_key(row):
        return tuple((x is None, str(x)) for x in (row[i] for i in idx))

    got.sort(key=sort_key)
    exp.sort(key=sort_key)
    for g, e in zip(got, exp):
        assert _close(g, e, rel, abs_), f"\n got {g}\n exp {e}"
