import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from mansard.session import build_session
from tests.awkward import make_edge_case_tables
from tests.builders import (
    NON_DEFAULT_SETTINGS,
    LOW_THRESHOLD_SETTINGS,
    settings,
    write_tables,
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Local Spark session with four cores and one retry per failed task to mimic a cluster."""
    session = build_session(
        "local[4,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Generated tables with realistic data quality issues, large enough to train and test models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Small edge-case tables, with every key skewed towards a single value."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """All input tables, without any rows."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["relaxed", "strained"])
def either_route(request, spark) -> Iterator[None]:
    """Run a test on both the small-data and large-data code paths."""
    with settings(spark, LOW_THRESHOLD_SETTINGS if request.param == "strained" else {}):
        yield


@pytest.fixture
def hostile_session(spark) -> Iterator[None]:
    """Force the large-data code paths, with non-default settings that must not affect results."""
    with settings(spark, LOW_THRESHOLD_SETTINGS | NON_DEFAULT_SETTINGS):
        yield
