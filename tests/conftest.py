"""Shared fixtures: a Spark session, the sample data directories and a run with an empty warehouse."""

import os

import pytest

from footfall.plans.run import Run
from footfall.session import build_session


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny plans, which don't benefit from the JVM's optimizing JIT.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.ui.showConsoleProgress": "false",
        # Neither UTC nor the shop's time zone, to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _test_data_path("sf0.1")


@pytest.fixture
def run(tmp_path):
    """Return a run on the default date with an empty warehouse."""
    return Run(warehouse=str(tmp_path / "warehouse"))
