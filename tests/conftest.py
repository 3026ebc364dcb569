"""Shared fixtures for the Spark session, sample tables and generated library datasets."""

import os
from itertools import count
from pathlib import Path

import pytest

from carrel import Library, build_session
from carrel.operators.core.ordered import MIN_SLICE_ROWS
from carrel.plans import discover_jobs
from carrel.sources.tables import PARTITION_ROWS
from tests.awkward import make_edge_case_tables, make_minimal_tables
from tests.support import configured, write_library


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "carrel tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Directory containing the sample library datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def medium(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Library dataset with nulls, ties, collisions, hot keys and extreme values."""
    return write_library(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def hollow(tmp_path_factory) -> str:
    """Library dataset in which every nullable column is null."""
    return write_library(tmp_path_factory.mktemp("hollow"), **make_minimal_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Library dataset in which every table is empty."""
    return write_library(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def library_of(tmp_path_factory):
    """Factory that writes the given tables to a new directory, with all other tables empty."""
    return lambda **tables: write_library(tmp_path_factory.mktemp("library"), **tables)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def chain(spark, tmp_path):
    """Helper that runs each job on the previous job's output and returns the final state."""
    state_counter = count()

    def run_jobs(state_dir: str, *job_names: str) -> Library:
        for job_name in job_names:
            input_dir = state_dir
            state_dir = str(tmp_path / f"state{next(state_counter)}")
            discover_jobs()[job_name](spark, input_dir, state_dir)
        return Library.open(spark, state_dir)

    return run_jobs


@pytest.fixture
def thin_slices(spark):
    """Lower the minimum slice size so that even small groups are split."""
    with configured(spark, {MIN_SLICE_ROWS: "2"}):
        yield


@pytest.fixture
def thin_partitions(spark):
    """Lower the partition size so that even small tables have multiple partitions."""
    with configured(spark, {PARTITION_ROWS: "30"}):
        yield
