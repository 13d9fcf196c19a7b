"""Shared Spark session and test data fixtures."""

import os

import pytest

from flowlytics.session import build_session
from tests.awkward_tables import EdgeCaseTableGenerator
from tests.support import write_landing_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session configured to expose bugs that small inputs would hide.

    The session time zone is far from UTC and observes daylight saving time. AQE partition
    coalescing is disabled so that groups are split across tasks even for small shuffles.
    """
    settings = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic sample tables with a few thousand rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of tables with nulls, ties, duplicates and boundary values."""
    return write_landing_tables(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseTableGenerator(seed=1).all()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory of empty tables, as on the programme's first day."""
    return write_landing_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out(tmp_path):
    """Return a temporary output path for a job."""
    return tmp_path / "out"
