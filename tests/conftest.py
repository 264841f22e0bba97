"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from spendreach.sources import scratch
from tests import datasets
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    with scratch.scope(session):
        yield session
    session.stop()


def _sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {scale}/"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory with about 30,000 realistic actions and their related tables."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("worked"), **datasets.build_example_tables()
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **datasets.generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    empty_tables = {name: [] for name in datasets.generate_edge_case_tables(seed=1)}
    return write_tables(tmp_path_factory.mktemp("empty"), **empty_tables)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
