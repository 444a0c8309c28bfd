"""Shared fixtures: one local session, the test table folders and fresh copies of them."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from ecoscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session(
        "ecoscope-tests",
        master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"},
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return os.path.join(data_dir, "sf0.001")


def fresh_copy(src: str) -> str:
    """A new folder holding a copy of the tables, so written outputs start empty."""
    dst = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(src, name), dst)
    return dst


@pytest.fixture()
def fresh_sf0001(sf0001):
    return fresh_copy(sf0001)


def rows(df, cols=None):
    """Sorted plain tuples of a DataFrame, for order-free comparison."""
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)
