"""Spark session and data directory fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sparkroster.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Local session set to UTC+05:45 to catch results that depend on the session time zone."""
    session = build_session(
        "sparkroster-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.shuffle.partitions": "8",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark) -> SparkSession:
    """Session with auto-broadcast and partition coalescing disabled to mimic large tables."""
    return _session_with_shuffle_partitions(spark, tasks=3)


@pytest.fixture(scope="session")
def wide_spark(spark) -> SparkSession:
    """Like `shuffling_spark`, with enough partitions to expose skew from a key on 1/3 of rows."""
    return _session_with_shuffle_partitions(spark, tasks=16)


def _session_with_shuffle_partitions(spark: SparkSession, tasks: int) -> SparkSession:
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", tasks)
    return session


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of the smallest sample tables."""
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Directory of sample tables large enough for testing models and estimates."""
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of multi-file tables with nulls, ties, duplicates, skew and malformed values."""
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), files=3, **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory in which every table is empty."""
    return write_data_folder(tmp_path_factory.mktemp("empty"))
