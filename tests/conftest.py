"""Shared fixtures for the Spark session and source tables."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from payops.operators.skew import SLICE_ROWS_CONFIG_KEY
from payops.session import build_session
from tests.awkward import generate_edge_case_rows
from tests.compare import values
from tests.tables import SMALL_SLICE_ROWS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "payops tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
            # Results must not depend on the time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    return session


def _sample_data_path(name: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample() -> Path:
    """Sample tables with realistic data distributions."""
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> Path:
    """The sample tables with ten times as many rows."""
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Edge-case tables with many nulls, ties, duplicates and hot keys."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Tables with no orders, tickets, appeals, changes or requests."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path: Path) -> Callable[..., Path]:
    """Return a function that writes test-specific source tables."""
    return lambda **rows: write_tables(tmp_path / "source", **rows)


@pytest.fixture
def report(spark: SparkSession, tables: Callable[..., Path]) -> Callable[..., list]:
    """Return a function that runs a job on given rows and collects the space-separated columns."""
    return lambda job, columns, **rows: values(
        job(spark, tables(**rows)), *columns.split()
    )


@pytest.fixture
def output(tmp_path: Path) -> str:
    """A folder for a job's output tables."""
    return str(tmp_path / "output")


@pytest.fixture
def small_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold so that keys with a few dozen rows are sliced and salted."""
    spark.conf.set(SLICE_ROWS_CONFIG_KEY, SMALL_SLICE_ROWS)
    yield
    spark.conf.unset(SLICE_ROWS_CONFIG_KEY)
