"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from featureloom import Location, get_session
from featureloom.session import session_settings
from tests.awkward_data import write_edge_case_data, write_empty_data
from tests.support import LARGE_DATA_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local SparkSession in a time zone with daylight saving, which must not affect results."""
    conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root directory of the sample datasets at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    """Directory with a small edge-case version of every dataset."""
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> Path:
    """Directory with an empty version of every dataset."""
    return write_empty_data(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_data_dir(request, data_root, awkward_dir, empty_dir) -> Path:
    """Data directory, parametrized over the sample, edge-case and empty datasets."""
    data_dirs = {
        "sample": data_root / "sf0.1",
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    return data_dirs[request.param]


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    """An empty output location for a test."""
    return Location(spark, str(tmp_path / "output"))


@pytest.fixture
def as_if_large(spark):
    """Force small inputs through the large-data code paths during a test."""
    with session_settings(spark, LARGE_DATA_CONF):
        yield
