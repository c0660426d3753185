"""Shared Spark session and data directory fixtures."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from boomerang.session import build_session
from boomerang.sources.schemas import TABLES
from tests.rough_data import make_edge_case_tables
from tests.support import LARGE_DATA_CONF, configured, get_sample_data_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Order timestamps are timezone-naive, so a session time zone with DST must not affect results.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force small tables to use the salted joins and fine-grained partitioning of large tables."""
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> str:
    """Provide the smallest sample dataset, extended with hot keys, many nulls and boundary values."""
    return write_tables(tmp_path_factory.mktemp("rough"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Provide a dataset in which every table is empty except the deployed model."""
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **{name: [] for name in TABLES if name != "model_terms"}
    )
