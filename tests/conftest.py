"""Shared fixtures: a local Spark session, the test-data folders and a DuckDB comparison helper."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession



@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerflow-tests-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("ledgerflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf_small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_folder(data_root):
    return f"{data_root}/odd"


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="ledgerflow-run-", dir="/tmp")
