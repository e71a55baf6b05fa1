"""Shared fixtures: one local Spark session for the whole run and the test tables folder.

The tables folder comes from TEST_DATA_DIR, which holds sf0.001, sf0.01, sf0.1
and odd.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="rigflow-test-checkpoints-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("rigflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(checkpoints)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
