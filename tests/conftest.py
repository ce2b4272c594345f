"""Shared fixtures for the Spark session and the input table directories."""

import os
from contextlib import chdir
from pathlib import Path

import pytest

from feedgauge.session import start_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import CLUSTER_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    configuration = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        # One test deletes shuffle files more often than the default stage retry limit allows.
        "spark.stage.maxConsecutiveAttempts": "12",
        # A time zone with daylight saving time exposes unintended time zone conversions.
        "spark.sql.session.timeZone": "Europe/Paris",
    }
    # Start outside the repository so that, as on a cluster, Python workers cannot import the package.
    with chdir(tmp_path_factory.mktemp("home")):
        session = start_session("local[*]", configuration)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_sample_dir(name):
    """Return the path of a sample dataset under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of the sample tables", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir():
    """Sample tables with a few thousand posts."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    """Sample tables with a few hundred posts."""
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Edge-case tables with nulls, ties, duplicates, unusual strings and skewed keys."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def as_on_a_cluster(spark):
    """Force large-data code paths: no broadcast joins, and many partitions for few rows."""
    with settings(spark, CLUSTER_SETTINGS):
        yield
