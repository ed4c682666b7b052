"""Shared fixtures: one Spark session and the data folders."""

import pytest
from table_checks import data_dir

from staylens.session import get_session


@pytest.fixture(scope="session")
def spark():
    session = get_session(master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")
