"""Shared fixtures: a local Spark session and the input datasets for query tests."""

import os
from pathlib import Path

import pytest

from feedfold import build_session
from feedfold.session import using_settings
from tests.support.awkward_tables import write_edge_case_tables
from tests.support.recording import recorded

# Simulate large inputs by keeping many partitions and disabling automatic broadcast joins.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01,awkward",
        help="folders under TEST_DATA_DIR to run the queries on; 'awkward' stands for tables that the tests invent",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir", metafunc.config.getoption("--tables").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.ui.showConsoleProgress": "false",
        # A fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    with using_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def test_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder with the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def data_dir(request, spark):
    """Yield a folder of input tables. For the edge-case tables, also assert that every executed plan is scalable."""
    if request.param != "awkward":
        yield str(request.getfixturevalue("test_data") / request.param)
        return
    request.getfixturevalue("as_if_large")
    with recorded(spark) as recording:
        yield request.getfixturevalue("awkward_dir")
    recording.assert_sound(python_allowed=True)
