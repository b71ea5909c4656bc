"""Shared fixtures: a local Spark session and the folders of the test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from oracle import data_root

@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tillroll-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tillroll-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root() -> str:
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def small_root() -> str:
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def odd_root() -> str:
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(base, "odd")


