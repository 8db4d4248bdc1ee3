"""Shared fixtures: a local Spark session, test data and low limits that force skew handling."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from basketloom.plans import limits

_TINY_LIMITS = {
    limits.BASKET_ROWS.setting: 7,
    limits.KEY_ROWS.setting: 10,
    limits.TILE_SIDE.setting: 3,
    limits.TASK_CELLS.setting: 120,
    limits.BROADCAST_ROWS.setting: 2,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a large UTC offset with DST to verify that results are time zone independent.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def tiny_limits(spark: SparkSession) -> Iterator[None]:
    """Lower the limits so small inputs exercise the hot-key and oversized-basket code paths."""
    for setting, value in _TINY_LIMITS.items():
        spark.conf.set(setting, value)
    yield
    for setting in _TINY_LIMITS:
        spark.conf.unset(setting)


@pytest.fixture(params=["usual limits", "tiny limits"])
def any_limits(request: pytest.FixtureRequest) -> None:
    """Run a test with default and tiny limits to cover both query plans."""
    if request.param == "tiny limits":
        request.getfixturevalue("tiny_limits")
