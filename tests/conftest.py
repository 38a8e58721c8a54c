"""Shared fixtures: one Spark session per test run and the stored test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders
comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import pytest

from pagemill.session import build_session, ship_package


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[*]", 8, app="pagemill-tests")
    s.sparkContext.setLogLevel("ERROR")
    ship_package(s)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_large() -> str:
    return os.path.join(data_root(), "sf0.1")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(folder: str):
    """A DuckDB connection with one view per Parquet table in ``folder``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)) and getattr(v, "shape", None) == ():
        return _norm(v.item())
    if hasattr(v, "to_pydatetime"):
        try:
            v = v.to_pydatetime()
        except ValueError:
            return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], (list, tuple)):
            return tuple(sorted((_norm(k), _norm(x)) for k, x in zip(v["key"], v["value"])))
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        items = v.tolist() if hasattr(v, "tolist") else v
        if items and all(isinstance(x, tuple) and len(x) == 2 for x in items):
            return tuple(sorted((_norm(a), _norm(b)) for a, b in items))
        return tuple(_norm(x) for x in items)
    try:
        import pandas as pd

        if v is pd.NaT or (not isinstance(v, (str, bytes, bool, int)) and pd.isna(v)):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf):
    return Counter(tuple(_norm(x) for x in r) for r in pdf.itertuples(index=False, name=None))


def assert_same(spark_df, duck_pdf, label=""):
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_pdf.columns), (label, list(got.columns), list(duck_pdf.columns))
    a, b = rows_of(got), rows_of(duck_pdf)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(f"{label}: {sum((a - b).values())} rows only in Spark, e.g. {only_a}; "
                             f"{sum((b - a).values())} only in SQL, e.g. {only_b}")
