import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import tables

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        # The tests run many tiny jobs, which finish before full JIT optimisation would pay off.
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.checkpoint.dir", str(tmp_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # AQE would coalesce small shuffles into one partition, hiding cross-partition bugs.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
        # Results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def telecom_dir() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return tables.write_tables(
        tmp_path_factory.mktemp("awkward"), tables.make_edge_case_tables(), parts=3
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return tables.write_tables(tmp_path_factory.mktemp("empty"), {})
