from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from plantfeed.session import build_session
from tests.support.awkward import make_edge_case_tables
from tests.support.tables import write_tables

# Test tables are too small to benefit from the JVM's optimising compiler or large memory pages.
_TEST_SPARK_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC -Xms2g "
        "-Djdk.lang.Process.launchMechanism=VFORK"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session whose time zone has a DST gap within the edge-case tables' date range."""
    time_zone_conf = {"spark.sql.session.timeZone": "America/New_York"}
    session = build_session("local[4]", _TEST_SPARK_SETTINGS | time_zone_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the realistic datasets at several scale factors."""
    return os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")


@pytest.fixture(scope="session")
def fleet_dir(data_root: str) -> str:
    """Return the directory of the smallest realistic dataset."""
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables of mostly edge-case rows and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )
