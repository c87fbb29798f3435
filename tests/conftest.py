import os
from pathlib import Path

import pytest

from pairomics.operators.skew import TASK_ROWS_SETTING
from pairomics.session import get_spark
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = get_spark(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # The suite runs thousands of queries too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to sample tables small enough to verify with DuckDB and plain Python."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tables(spark, tmp_path_factory):
    """Write the edge-case tables to a temporary directory and return its path."""
    data_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["in_one_task", "across_tasks"])
def either_route(request, configure):
    """Run a test twice: with the defaults, and with groups over 20 rows treated as oversized."""
    if request.param == "across_tasks":
        configure({TASK_ROWS_SETTING: 20})
