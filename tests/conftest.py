"""Shared fixtures: one local Spark session, the test-data folders, and result comparison helpers."""

from __future__ import annotations

import math
import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    from stratus.session import local_session

    session = local_session(cores="*", shuffle_partitions=8, app="stratus-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stratus-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="stratus-test-")


def _norm_value(v):
    import datetime as dt
    import decimal

    import numpy as np
    import pandas as pd

    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (np.floating, float, decimal.Decimal)):
        return round(float(v), 6) + 0.0
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    return v


def normalize_rows(rows) -> list[tuple]:
    return [tuple(_norm_value(v) for v in r) for r in rows]


def sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, normalize_rows(rel.fetchall())


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, normalize_rows([tuple(r) for r in df.collect()])


def assert_same_rows(actual, expected, ordered: bool = False, float_tol: float = 1e-6):
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    assert a_cols == e_cols, f"columns differ: {a_cols} vs {e_cols}"
    assert len(a_rows) == len(e_rows), f"row counts differ: {len(a_rows)} vs {len(e_rows)}"
    if not ordered:
        a_rows = sorted(a_rows, key=sort_key)
        e_rows = sorted(e_rows, key=sort_key)
    for i, (ra, re_) in enumerate(zip(a_rows, e_rows)):
        for j, (x, y) in enumerate(zip(ra, re_)):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=float_tol, abs_tol=float_tol), (i, a_cols[j], ra, re_)
            else:
                assert x == y, f"row {i} column {a_cols[j]}: {x!r} != {y!r}\n{ra}\n{re_}"
