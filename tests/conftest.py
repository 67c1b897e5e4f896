from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from netlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="netlens-test-")
    session = build_session("netlens-tests", master="local[4]", shuffle_partitions=4, checkpoint_dir=folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """Small copy of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


def read_lines(folder: str, table: str):
    """All (file_name, line_no, line) rows of a landed table, repeats included."""
    return duckdb.connect().execute(
        f"select file_name, line_no, line from '{folder}/{table}.parquet'").fetchall()


def lines_frame(spark, lines):
    """A DataFrame of landed lines built from Python tuples (file_name, line_no, line)."""
    return spark.createDataFrame(list(lines), "file_name string, line_no bigint, line string")
