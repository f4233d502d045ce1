"""Shared Spark session and test data directory fixtures."""

import os
from pathlib import Path

import pytest

from buycast.operators.joins import BROADCAST_BYTES_CONF, TASK_ROWS_CONF
from buycast.session import build_session
from tests import shops
from tests.support import session_conf


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # A large UTC offset and daylight saving time expose any time zone dependence.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("buycast tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return shops.write_shop(
        tmp_path_factory.mktemp("odd"), **shops.make_edge_case_shop()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return shops.write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory):
    return shops.write_shop(
        tmp_path_factory.mktemp("planted"), **shops.make_planted_signal_shop()
    )


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def without_coalescing(spark):
    """Disable AQE partition coalescing so that small inputs keep multiple partitions."""
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def as_if_huge(spark, without_coalescing):
    """Lower the size thresholds so that small inputs exercise the large-input code paths."""
    thresholds = {
        BROADCAST_BYTES_CONF: "0",
        TASK_ROWS_CONF: "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_conf(spark, thresholds):
        yield
