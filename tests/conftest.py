"""Shared fixtures for the Spark session and test data folders."""

import os

import pytest

from rostrum.session import BROADCAST_BYTES, TILE_ROWS, build_session, changed_settings
from rostrum.sources.tables import read_table
from tests import parliament


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "rostrum-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            # Fail the tests of any job whose plan needs an implicit Cartesian product.
            "spark.sql.crossJoin.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the smallest shared dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write a small parliament dataset with nulls, duplicates and edge-case values, and return its path."""
    return parliament.write_tables(
        tmp_path_factory.mktemp("awkward"), **parliament.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def awkward_speeches(spark, awkward_dir):
    return read_table(spark, awkward_dir, "speeches")


@pytest.fixture
def as_if_large(spark):
    """Force small inputs through the large-scale code paths: hot-key splitting, many tiles and many partitions."""
    overrides = {
        BROADCAST_BYTES: 2048,
        TILE_ROWS: 7,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with changed_settings(spark, overrides):
        yield
