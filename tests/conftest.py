"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from cohortkit.runtime import build_session
from tests.odd_delivery import generate_edge_case_tables
from tests.support import write_delivery


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.ui.explainMode": "simple",
        "spark.buffer.pageSize": "1m",
        # Far from UTC and observes DST, so every test also checks time zone independence.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("cohortkit-tests", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark SQL options for the duration of one test."""
    original_conf = {}

    def set_options(options: dict[str, str]) -> None:
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def spread_out(configure):
    """Disable partition coalescing and auto-broadcast joins to plan tiny inputs like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def sample_delivery() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def larger_delivery() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_delivery(tmp_path_factory) -> str:
    return write_delivery(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_delivery(tmp_path_factory) -> str:
    return write_delivery(tmp_path_factory.mktemp("empty"))
