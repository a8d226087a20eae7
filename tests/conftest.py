from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from dockmart import get_session
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import TablesFactory, sample_folder, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Use a time zone with DST to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Europe/Rome",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Keep parallelism low, since Python worker startup dominates on small test data.
            "spark.default.parallelism": "3",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to the sample tables, at a scale factor that provides rows for every job."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small edge-case tables with nulls, duplicates, ties and invalid values, and return their path."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **EdgeCaseTableGenerator(seed=1).build()
    )


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write all source tables with no rows and return their path."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> TablesFactory:
    """Return a factory that writes the given rows for each table to a new source directory."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("source"), **rows_by_table
    )
