"""Fixtures that all tests share. TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from roadlake.session import build_session
from roadlake.sources.lake import Lake
from tests.builders import TopicLog

# Thousands of tiny jobs run faster without the optimising JIT compiler.
_SHORT_JOB_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms3g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a small session with a non-UTC time zone and tiny Arrow batches, to expose assumptions about either."""
    spark_conf = {
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": _SHORT_JOB_JVM_OPTIONS,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory that contains the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    """Create an empty lake."""
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def log(tmp_path: Path) -> TopicLog:
    """Create an empty file-backed topic log."""
    return TopicLog(tmp_path / "topics")
