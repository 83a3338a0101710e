"""Shared fixtures for the Spark session, data directories and predefined query results."""

import inspect
import os

import pytest

from tests import shops
from tillmark.session import get_session


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.001", help="the folder under TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with daylight saving time; results must not depend on it.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable automatic broadcast joins and partition coalescing so Spark does not simplify plans for small data."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def data_dir(request):
    """Return the path to the sample retail dataset."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--scale")
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write a small retail dataset of edge cases and return its path."""
    return shops.write_dataset(tmp_path_factory.mktemp("odd"), shops.EDGE_CASE_DATASET)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write a retail dataset with empty tables and return its path."""
    return shops.write_dataset(tmp_path_factory.mktemp("empty"), {})


def _get_query_and_folder(item) -> tuple[str, str]:
    marker = item.get_closest_marker("query")
    return marker.args[0], marker.kwargs.get("folder", "data_dir")
