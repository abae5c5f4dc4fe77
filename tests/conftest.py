"""Shared Spark session and test data fixtures."""

import pytest

from tabrisk.operators.frames import create_small_dataframe
from tabrisk.queries.common import prepare_workspace
from tabrisk.session import build_session
from tests.odd_tables import write_odd_tables
from tests.support import data_dir

# Tests run thousands of tiny jobs, so runtime is dominated by planning and compilation rather than data processing.
SMALL_JOB_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.leafNodeDefaultParallelism": "2",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        **SMALL_JOB_SPARK_CONF,
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a schema and records."""
    return lambda schema, records: create_small_dataframe(spark, records, schema)


@pytest.fixture(scope="session")
def numbered(table):
    """Return a factory that builds a DataFrame with a sequential ``id`` and a column ``x`` from a type and values."""
    return lambda value_type, values: table(
        f"id long, x {value_type}", enumerate(values)
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return the path to a copy of the smallest dataset with extra nulls, NaNs, duplicates and key skew.

    A single applicant accounts for a third of each history table.
    """
    output_dir = tmp_path_factory.mktemp("odd")
    write_odd_tables(data_dir("sf0.001"), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def training_table(spark):
    """Return the enriched applicants with split assignments at scale factor 0.01."""
    return prepare_workspace(spark, data_dir("sf0.01"), None).load_training_table()
