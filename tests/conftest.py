"""Shared fixtures: one local Spark session and the dataset folders named by TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest

from plover.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="plover-tests-")
    session = build_session(
        "local[*]",
        "plover-tests",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.plover.output.dir": f"{scratch}/tables",
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return f"{data_root}/sf0.001"
