from __future__ import annotations

import os

import pytest

from tests.odd_tables import make_edge_case_tables, make_clustered_ratings
from tests.support import settings, write_tables
from waypost.operators import components
from waypost.schemas import INPUT_TABLES
from waypost.session import get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "waypost-tests",
        local_cores=4,
        settings={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            # Retry failed tasks, as on a cluster.
            "spark.master": "local[4, 2]",
            # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            # A time zone with daylight saving exposes wall-clock times that are treated as instants.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("planted"), ratings=make_clustered_ratings()
    )


@pytest.fixture(params=["small_dir", "planted_dir"])
def learnable_dir(request) -> str:
    """Return each data directory whose ratings contain a pattern that a model should learn."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_TABLES, [])
    )
