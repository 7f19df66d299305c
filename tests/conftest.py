"""Shared fixtures for the Spark session and sample data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hitloom.plans.groups import MAX_GROUP_ROWS
from hitloom.session import configure

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a non-UTC time zone to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "4g")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .getOrCreate()
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    return configure(session)


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory of sample tables with about 10,000 events."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def tiny() -> str:
    """Return the directory of sample tables with about 1,000 events."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(params=["light groups", "heavy groups"])
def any_group_size(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[None]:
    """Run a test with the default skew threshold, then with groups over 3 rows split across tasks."""
    if request.param == "heavy groups":
        spark.conf.set(MAX_GROUP_ROWS, "3")
    yield
    spark.conf.unset(MAX_GROUP_ROWS)
