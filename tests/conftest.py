"""Shared fixtures for Spark sessions and marketplace datasets."""

import os
from pathlib import Path

import pytest

from delaylens.operators.sizing import ROWS_PER_TASK_SETTING
from delaylens.session import build_session
from tests.marketplace import (
    make_dirty_marketplace,
    make_sparse_marketplace,
    write_marketplace,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving time, which must not affect any result."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """Create a session with tiny tasks, so a few hundred rows exercise the code paths for large, skewed tables."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "20")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def sample_folder():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample_folder():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_marketplace(tmp_path_factory.mktemp("odd"), **make_dirty_marketplace())


@pytest.fixture(scope="session")
def sparse_folder(tmp_path_factory):
    return write_marketplace(
        tmp_path_factory.mktemp("sparse"), **make_sparse_marketplace()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_marketplace(tmp_path_factory.mktemp("empty"))
