"""Shared fixtures: one local Spark session, the data folders and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

TABLES = [
    "login_attempts", "login_users", "attack_plans", "raw_log_lines",
    "detector_verdicts", "detector_settings",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from authwatch.session import LAUNCH_CONF, configure

    ckpt = tempfile.mkdtemp(prefix="authwatch-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("authwatch-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", ckpt)
        .config("spark.driver.memory", "8g")
        .config(map=LAUNCH_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    import datetime

    import numpy as np
    import pandas as pd

    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating, float)):
        return round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().isoformat(sep=" ")
    if isinstance(v, datetime.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day).isoformat(sep=" ")
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def assert_same_as_sql(df, sql: str, folder: str):
    """The Spark result equals the DuckDB result of ``sql`` as a bag of rows."""
    got_rows = [r.asDict(recursive=True) for r in df.collect()]
    columns = df.columns
    con = duck(folder)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want_rows = [dict(zip(names, r)) for r in res.fetchall()]
    assert names == columns, f"columns differ: {names} vs {columns}"
    got = rows_of(got_rows, columns)
    want = rows_of(want_rows, columns)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: spark {g} vs sql {w}"
