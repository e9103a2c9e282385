"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from leadflow.session import build_session
from leadflow.sources.dataset import Dataset
from tests.awkward import EdgeCaseGenerator, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a large UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[dict]]:
    return EdgeCaseGenerator(1).tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_tables) -> str:
    return write_dataset(tmp_path_factory.mktemp("awkward"), awkward_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def dataset(spark, tmp_path_factory):
    """Return a factory that builds a ``Dataset`` from lists of dicts, keyed by table name."""
    return lambda **tables: Dataset(
        spark, write_dataset(tmp_path_factory.mktemp("dataset"), tables)
    )
