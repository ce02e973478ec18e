"""Shared fixtures: one local Spark session per test run and the folder of input tables."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from relata.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="relata-test-checkpoint-")
    session = build_session(
        "local[4]",
        app_name="relata-tests",
        conf={
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": checkpoint,
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and odd), from TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture()
def out_dir() -> str:
    return tempfile.mkdtemp(prefix="relata-test-out-")
