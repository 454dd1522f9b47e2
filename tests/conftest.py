import os
from pathlib import Path

import pytest

from tests.made_up import write_edge_case_dataset, write_tables
from tripcast.session import get_spark_session
from tripcast.sources.storage import Location

FAST_STARTUP_JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-XX:ParallelGCThreads=2",
    "-XX:MetaspaceSize=512m",
    "-Xms2g",
]


@pytest.fixture(scope="session")
def shared_dir(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("shared")


@pytest.fixture(scope="session")
def spark(shared_dir):
    session = get_spark_session(
        "tripcast-tests",
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(shared_dir),
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny jobs, so startup time matters more than throughput.
            "spark.driver.extraJavaOptions": " ".join(FAST_STARTUP_JVM_OPTIONS),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            # Small inputs must still span multiple partitions, as large ones do.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            # Results must not depend on the time zone; this one has a DST change in the test data.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample of a few thousand trips, enough to train the models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path / "work"))
