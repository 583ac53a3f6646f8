"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from functools import partial

import pytest
from pyspark.sql import SparkSession

from billfold.session import build_session
from tests import awkward, builders


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Spark session with a large UTC offset, to expose any dependence on the time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Edge-case dataset with many nulls, duplicates, ties and malformed values."""
    return builders.add_rows(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return builders.add_rows(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium", "awkward", "empty"])
def any_dir(request) -> str:
    """Parametrize a test over the realistic, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["large", "awkward", "empty"])
def sized_dir(request) -> str:
    """Like ``any_dir``, with a realistic dataset large enough to make sketch results approximate."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["medium", "large"])
def realistic_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def given(spark, tmp_path):
    """Return a function that appends rows to a per-test data directory and returns its path."""
    return partial(builders.add_rows, tmp_path / "data")
