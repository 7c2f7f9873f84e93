"""Shared fixtures: the Spark session, sample data and a factory for small test tables."""

import os
from itertools import count
from pathlib import Path

import pytest

from reviewdesk.session import build_session
from tests.awkward_data import generate_edge_case_tables
from tests.support import FORCE_SPLIT_CONF, session_settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # A DST transition within the data's range exposes any reliance on the session zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return a directory of small synthetic tables with many nulls, ties and duplicates."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session", params=["sample", "awkward"])
def either_data(request, samples, awkward):
    """Run the test once on sample data and once on the edge-case tables."""
    return str(samples / "sf0.01") if request.param == "sample" else awkward


@pytest.fixture
def make_tables(tmp_path):
    """Return a factory that writes the given rows to a new directory, with other tables empty."""
    counter = count()
    return lambda **rows: write_tables(tmp_path / f"tables{next(counter)}", **rows)


@pytest.fixture(params=["whole", "split"])
def either_strategy(request, spark):
    """Run the test once with default settings and once with every group treated as oversized."""
    with session_settings(spark, FORCE_SPLIT_CONF if request.param == "split" else {}):
        yield
