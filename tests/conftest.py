"""Shared fixtures for the Spark session, sample data and forcing large-data query plans on small tables."""

import os
from pathlib import Path

import pytest

from reelrank.runtime import build_session
from tests.support import TINY_LIMITS, override_limits


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with daylight saving time to expose expressions that depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/London",
    }
    session = build_session("reelrank-tests", "local[*]", **conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample datasets ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def large_data_plans(spark):
    with override_limits(spark, **TINY_LIMITS):
        yield
