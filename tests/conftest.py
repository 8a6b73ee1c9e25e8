"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from postweir.session import build_session, temporary_settings
from tests.support.odd_tables import make_edge_case_tables
from tests.support.records import write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # A zone with DST and a half-hour offset exposes any dependence on the session time zone.
    settings = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            temporary_settings(spark, {name: str(value)})
        )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample data")
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=7))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")
