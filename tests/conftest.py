"""Shared fixtures for the Spark session and the test data directories."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables

# The tests run thousands of tiny jobs, so task startup and code compilation dominate the runtime.
_FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
_FAST_STARTUP_CONFIG = {
    "spark.default.parallelism": "2",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session in a daylight-saving time zone, which must not affect any result."""
    os.environ.setdefault("SPARK_SUBMIT_OPTS", _FAST_STARTUP_JVM_OPTIONS)
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config(map=_FAST_STARTUP_CONFIG)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def lab_tables() -> str:
    """Return the path to a laboratory dataset large enough for training."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def busy_lab_tables() -> str:
    """Return the path to a 10x dataset whose monthly false negatives can fail a quality gate."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_rows(tmp_path_factory) -> str:
    """Write small tables of mostly edge-case rows and return their directory."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def no_rows(tmp_path_factory) -> str:
    """Write a model registry alongside empty tables and return their directory."""
    return odd_tables.write(tmp_path_factory.mktemp("empty"), rows=0)


@pytest.fixture(params=["lab_tables", "odd_rows", "no_rows"])
def any_tables(request) -> str:
    """Parametrize a test over the laboratory, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
