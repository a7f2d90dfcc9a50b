"""Shared Spark session and input tables for the tests.

The folder holding the sf0.001, sf0.01 and sf0.1 input tables comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="topicflow-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("topicflow-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", work)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(work)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def categories(spark, small_dir):
    return spark.read.parquet(os.path.join(small_dir, "categories.parquet"))


@pytest.fixture(scope="session")
def stop_words(spark, small_dir):
    return spark.read.parquet(os.path.join(small_dir, "stop_words.parquet"))
