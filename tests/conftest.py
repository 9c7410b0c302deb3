"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.samples import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Use a fractional UTC offset to catch jobs that confuse local hours or days with UTC.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


class _DataSets(dict):
    def __missing__(self, name: str) -> str:
        pytest.skip(
            f"set TEST_DATA_DIR to the folder of the generated tables to test on {name}"
        )


@pytest.fixture(scope="session")
def data(tmp_path_factory) -> dict[str, str]:
    """Map dataset names to folders. Requesting an unavailable dataset skips the test."""
    folders = _DataSets(
        awkward=write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        empty=write_tables(tmp_path_factory.mktemp("empty")),
    )
    if test_data_dir := os.environ.get("TEST_DATA_DIR"):
        scale_factors = {"tiny": "sf0.001", "small": "sf0.01", "medium": "sf0.1"}
        folders.update(
            {
                name: str(Path(test_data_dir, scale))
                for name, scale in scale_factors.items()
            }
        )
    return folders


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings):
    """Force large-data code paths: no broadcast joins, no partition coalescing, salted keys."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.colophon.skew.rowsPerKey": "10",
        }
    )
