"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from tests.builders import write_tables
from tests.odd_site import edge_case_tables
from tidelog import build_session


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tidelog-tests",
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            # An unusual UTC offset (+05:45) exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_sample():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_sample():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_site(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd_site"), **edge_case_tables())


@pytest.fixture
def site(spark, tmp_path_factory):
    """Return a factory that writes tables to a new data directory. Omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("site"), **tables)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
