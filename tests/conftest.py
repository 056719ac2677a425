"""Fixtures. TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os

import pytest

from millrace.session import build_session
from millrace.sources.warehouse import Warehouse
from millrace.storage import SHARED_DIR_CONFIG_KEY
from tests.support import odd_tables

DIRTY_DATASET = "roughened"


def get_dataset_dir(name):
    """Return the test dataset directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=f"sf0.01,{DIRTY_DATASET}",
        help=f"folders under TEST_DATA_DIR to run the jobs on; '{DIRTY_DATASET}' is built by the tests",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("tables").split(",")
        metafunc.parametrize("data_dir", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_DIR_CONFIG_KEY, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return get_dataset_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_dataset_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_dataset_dir("sf0.1")


@pytest.fixture(scope="session")
def roughened_dir(small_dir, tmp_path_factory):
    return odd_tables.write_dirty_tables(
        small_dir, tmp_path_factory.mktemp(DIRTY_DATASET)
    )


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory):
    return odd_tables.write_empty_tables(small_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def data_dir(request):
    if request.param == DIRTY_DATASET:
        return request.getfixturevalue("roughened_dir")
    return get_dataset_dir(request.param)


@pytest.fixture
def warehouse(spark):
    return Warehouse.trial(spark)
