"""Shared fixtures: one local Spark session and the test data folders.

The folder that holds sf0.001, sf0.01, sf0.1 and odd is taken from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from remitledger import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="remitledger-test-ckpt-")
    session = build_session(
        master="local[*]", shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": ckpt, "spark.ui.showConsoleProgress": "false",
                    "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="session")
def small_dir(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


def rows_of(df):
    return [r.asDict(recursive=True) for r in df.collect()]
