"""Shared fixtures for the Spark session and sample datasets."""

import os

import pytest

from lintel.session import build_session


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    log_dir = tmp_path_factory.mktemp("logs")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # Tests sum metrics over past stages, and Spark retains only 1,000 stages by default.
            "spark.ui.retainedStages": "100000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={log_dir}/derby.log",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    """Return the path to a sample large enough to measure the accuracy of models and sketches."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
