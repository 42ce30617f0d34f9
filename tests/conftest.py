"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("encore-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="encore-tests-"))
    yield session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="encore-test-")
