"""Shared pytest fixtures for the Spark session and input tables."""

import os

import pytest
from pyspark.sql import SparkSession

from tripmill import Warehouse
from tripmill.dataset import Dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:ReservedCodeCacheSize=512m")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # Use a time zone with daylight saving time to catch code that treats wall-clock times as instants.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables() -> str:
    """Return the input table directory. Set `TEST_TABLES` to use another scale factor or a dirtier dataset."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_TABLES", "sf0.01")
    )


@pytest.fixture(scope="session")
def data(spark, tables) -> Dataset:
    return Dataset(spark, tables)


@pytest.fixture(scope="session")
def staged_trips(data):
    """Return the staged trips as a pandas DataFrame, for computing expected results by brute force."""
    return data.staged().toArrow().to_pandas()


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)
