"""Shared fixtures for the local SparkSession and the test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support.compare import ExpectedResults
from tests.support.sessions import session_settings
from tickerloom.operators.ranking import ROWS_PER_TASK_SETTING
from tickerloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        # Use a zone with a large UTC offset and DST to expose any time zone dependence.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of the supplied sample tables, whose returns contain a weak, learnable signal."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sample(sample_dir: str) -> ExpectedResults:
    return ExpectedResults(sample_dir)


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[None]:
    """Lower the rows-per-task limit so that even small groups exceed it."""
    with session_settings(spark, {ROWS_PER_TASK_SETTING: 8}):
        yield
