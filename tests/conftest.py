"""Shared fixtures, including the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from starcast.cluster import session_builder
from starcast.operators import lookup
from tests.odd_data import write_edge_case_tables
from tests.support import get_physical_plan


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("starcast-tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "OFF")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return a directory of tables large enough to train meaningful models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a directory of small edge-case tables with nulls, duplicates and unusual text."""
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def spark_conf(spark):
    """Yield a function that overrides Spark config values for the duration of a test."""
    original_values = {}

    def set_conf(key, value):
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def everything_is_large(monkeypatch, spark_conf):
    """Force the large-data code paths: no broadcast joins and a hot key threshold of 20 rows."""
    spark_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(lookup, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(lookup, "HOT_KEY_ROWS", 20)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write in a test, including scratch tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
