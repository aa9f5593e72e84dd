"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from loantide.runtime import build_session
from loantide.sources.tables import SCHEMAS, build_state_dimension
from tests.support import write_tables


def get_test_data_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Return a data directory with thousands of test loans, enough for stable holdout scores."""
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Return a data directory whose tables are empty except for one `study_states` row."""
    tables = dict.fromkeys(SCHEMAS, []) | {"study_states": [{"state_code": "NY"}]}
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="session")
def states(spark):
    return build_state_dimension(spark, ["CA", "NY", "WY"])


@pytest.fixture
def folder(request):
    """Resolve the data directory fixture named by an indirect parameter."""
    return request.getfixturevalue(request.param)
