"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import odd_rows
from tests.support import EventSourceFolder, write_tables
from tillstream.operators import overlap, skew
from tillstream.session import build_session
from tillstream.storage.scratch import CHECKPOINT_DIR


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # DST starts in this time zone during the test data's week. Results must not depend on it.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get(CHECKPOINT_DIR, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows.tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def home(tmp_path) -> str:
    return str(tmp_path / "home")


@pytest.fixture
def inbox(spark, tmp_path) -> EventSourceFolder:
    return EventSourceFolder(spark, tmp_path / "inbox")


@pytest.fixture
def everything_is_hot(monkeypatch) -> None:
    """Lower the skew thresholds so small tables exercise the hot-key code paths."""
    monkeypatch.setattr(skew, "HOT_ROWS", 3)
    monkeypatch.setattr(skew, "_STORED_BYTES_PER_ROW", 0)
    monkeypatch.setattr(overlap, "TILE", 4)
