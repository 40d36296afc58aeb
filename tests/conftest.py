"""Shared fixtures: a single Spark session for all tests, plus snapshots and warehouses."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from tidebook.session import build_session
from tidebook.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny plans, so the optimizing JIT compiler is not worth its overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
            "-XX:+UseParallelGC",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def snapshots() -> str:
    """The folder that holds the snapshots sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward(snapshots: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a copy of the smallest snapshot with edge-case rows added to every table."""
    return made_up.write_edge_case_snapshot(
        f"{snapshots}/sf0.001", tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty sandbox warehouse."""
    return Warehouse.sandbox(spark)
