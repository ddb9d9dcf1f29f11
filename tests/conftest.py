"""Shared pytest fixtures for the Spark session and data snapshots."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.building import JobHarness
from tests.support.snapshots import generate_edge_case_tables, write_snapshot

DEFAULT_SNAPSHOTS = ("sf0.01", "awkward")


def pytest_addoption(parser):
    parser.addoption(
        "--snapshot",
        action="append",
        help="check the plans on this snapshot: a folder in TEST_DATA_DIR, awkward[-SEED] or empty",
    )


def pytest_generate_tests(metafunc):
    if "snapshot" in metafunc.fixturenames:
        snapshot_names = metafunc.config.getoption("snapshot") or DEFAULT_SNAPSHOTS
        metafunc.parametrize("snapshot", snapshot_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving to expose results that depend on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def snapshot(request, tmp_path_factory) -> str:
    kind, _, seed = request.param.partition("-")
    if kind == "awkward":
        return write_snapshot(
            tmp_path_factory.mktemp(kind), generate_edge_case_tables(int(seed or 0))
        )
    if kind == "empty":
        return write_snapshot(tmp_path_factory.mktemp(kind), {})
    return str(request.getfixturevalue("sample_data") / request.param)


@pytest.fixture
def site(spark, tmp_path) -> JobHarness:
    return JobHarness(spark, tmp_path)
