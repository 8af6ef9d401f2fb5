"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables
from tradestrata.operators.skew import BROADCAST_BYTES, ROWS_PER_TASK
from tradestrata.plans.layers import Lakehouse
from tradestrata.session import build_session

# Tests run many small queries, for which the optimizing JIT compiler costs more than it saves.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local SparkSession in a non-UTC time zone to expose time zone dependencies."""
    session = build_session(
        "tradestrata tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> Callable[[str], str]:
    """Map a scale factor to its sample data directory; skip if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return lambda scale_factor: os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a directory of small tables with ties, duplicates, nulls and edge-case values."""
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(data_dir)
    return data_dir


@pytest.fixture
def lakehouse(spark: SparkSession) -> Lakehouse:
    """Create an empty lakehouse."""
    return Lakehouse.in_scratch(spark)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark config values until the test ends."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["roomy", "cramped"])
def any_limits(
    request: pytest.FixtureRequest, configure: Callable[[dict], None]
) -> None:
    """Run a test with default thresholds, then with low ones that force large-data code paths."""
    if request.param == "cramped":
        configure(
            {
                ROWS_PER_TASK: 9,
                BROADCAST_BYTES: 0,
                "spark.sql.autoBroadcastJoinThreshold": -1,
            }
        )
