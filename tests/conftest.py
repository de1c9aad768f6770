"""Shared fixtures: one local Spark session and the folder of test tables.

The folder that holds ``sf0.001``, ``sf0.01``, ``sf0.1`` (and ``odd``) is
taken from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from joblake.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores="4", shuffle_partitions=8, app="joblake-tests")
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        d = tempfile.mkdtemp(prefix="joblake-tests-")
        s.conf.set("spark.checkpoint.dir", d)
        s.sparkContext.setCheckpointDir(d)
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(root: str, name: str) -> str:
    return os.path.join(root, name)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_multiset(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duckdb_rows(data_dir: str, sql: str, tables: list[str]):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).fetchall()
