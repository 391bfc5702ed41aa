"""Shared fixtures: one local Spark session, the table folders, and a
DuckDB connection with every table of a folder registered as a view."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from ratewise.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[8]", shuffle_partitions=8,
                            checkpoint_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{name}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def canon(rows, digits=3):
    """Rows as tuples, sorted on their values with floats coarsely rounded."""
    return sorted((tuple(r) for r in rows), key=lambda r: repr(tuple(_norm(x, digits) for x in r)))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if hasattr(a, "asDict") and hasattr(b, "__len__"):
        return _close(tuple(a), tuple(b))
    return a == b


def assert_same_rows(spark_rows, duck_rows):
    """Same multiset of rows; floats equal to a relative 1e-9."""
    a, b = canon(spark_rows), canon(duck_rows)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from SQL"
    diffs = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
