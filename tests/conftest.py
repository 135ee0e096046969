"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from rostrum.operators.lookup import BROADCAST_BUDGET_KEY
from rostrum.session import build_session
from tests.support.tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Retry failed tasks once to mimic a cluster.
    session = build_session("rostrum-tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    """Path to a dataset of 200 speeches."""
    return _get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium():
    """Path to a dataset of 2,000 speeches."""
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large():
    """Path to a dataset of 20,000 speeches, enough to evaluate model quality."""
    return _get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Path to a few hundred synthetic edge-case rows with nulls, ties, duplicates and unusual characters."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Path to a dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark config values for the duration of the test."""
    changed_keys = set()

    def set_conf(settings: dict[str, str]) -> None:
        changed_keys.update(settings)
        for key, value in settings.items():
            spark.conf.set(key, value)

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def tight_budget(configure):
    """Limit the broadcast budget to a few rows per lookup to simulate a large corpus."""
    configure(
        {BROADCAST_BUDGET_KEY: "2000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )


def _get_test_data_path(scale_factor: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)
