"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from examloom import Settings, build_session
from tests.support.datasets import VARIANTS, Dataset

# Test jobs are too short to benefit from the JVM's optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward",
        help=f"comma list of data sets: folders of TEST_DATA_DIR, or variants of its sf0.001 ({', '.join(VARIANTS)})",
    )
    parser.addoption(
        "--larger-tables",
        default="sf0.01",
        help="the folder of TEST_DATA_DIR that models are tested on",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        metafunc.parametrize(
            "data",
            metafunc.config.getoption("--tables").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session with ANSI mode and a UTC+05:30 time zone. Neither setting should affect any result."""
    os.environ.setdefault("JAVA_TOOL_OPTIONS", FAST_STARTUP_JVM_OPTIONS)
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data(request, tmp_path_factory):
    """Return a dataset containing all source tables."""
    root = Path(os.environ["TEST_DATA_DIR"])
    if request.param not in VARIANTS:
        return Dataset(root / request.param)
    rows_by_table = VARIANTS[request.param](Dataset(root / "sf0.001").copy())
    return Dataset.write(tmp_path_factory.mktemp(request.param), rows_by_table)


@pytest.fixture(scope="session")
def larger(request):
    """Return a dataset with enough users to measure model accuracy."""
    return Dataset(
        Path(os.environ["TEST_DATA_DIR"], request.config.getoption("--larger-tables"))
    )


@pytest.fixture
def build(tmp_path_factory):
    """Return a factory for small datasets, e.g. `build(profiles=[...])`. Omitted tables are empty."""
    return lambda **rows_by_table: Dataset.write(
        tmp_path_factory.mktemp("built"), rows_by_table
    )


@pytest.fixture
def settings(tmp_path):
    """Return default settings with a state directory, so that state persists between jobs."""
    return Settings(state_dir=str(tmp_path / "state"))
