import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ledgertide.session import build_session
from ledgertide.sources.folders import Location
from tests.support.awkward import generate_edge_case_tables, write_tables
from tests.support.runs import FORCE_PARTITIONING_SETTINGS, create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a SparkSession in a time zone with daylight saving time, to expose time zone dependencies."""
    session = build_session(
        "ledgertide tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Tests are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(params=["whole", "split"])
def either_spark(request: pytest.FixtureRequest, spark: SparkSession) -> SparkSession:
    """Run a test twice: with default settings, and with settings that force the code paths for very large data."""
    return (
        spark
        if request.param == "whole"
        else create_session(spark, FORCE_PARTITIONING_SETTINGS)
    )


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
