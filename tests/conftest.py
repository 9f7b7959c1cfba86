"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from shelfcast import build_session
from shelfcast.models.families import FAMILIES
from shelfcast.sources.location import Location
from tests.awkward_tables import write_edge_case_tables
from tests.samples import STUB_WEIGHTS, StubLearner


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        # On tables this small, the JVM's optimizing compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to a dataset of about 100 items over three years."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to a dataset of about 1,000 items over three years."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to a dataset of about 10,000 items over three years."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small dataset of edge cases and dirty data, and return its path."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session", params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the medium and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def location(spark, tmp_path) -> Location:
    """Return an empty storage location."""
    return Location(spark, str(tmp_path / "store"))


@pytest.fixture
def fits(monkeypatch) -> list:
    """Patch the tree families with ``StubLearner`` and return a list recording their fit calls."""
    fit_calls = []
    for family, weight in STUB_WEIGHTS.items():
        monkeypatch.setitem(FAMILIES, family, StubLearner(weight, fit_calls))
    return fit_calls
