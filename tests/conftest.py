"""Shared pytest fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from tests.awkward import generate_edge_case_tables
from tests.rows import LARGE_DATA_CONF, session_settings, values, write_snapshot


@pytest.fixture(scope="session")
def spark():
    """Provide a local session whose time zone observes daylight saving and is neither UTC nor the guide's."""
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        # The remaining settings only reduce the overhead of running many tiny jobs.
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = (
        SparkSession.builder.master("local[*]")
        .appName("airgrid-tests")
        .config(map=conf)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample snapshots."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_snapshot(spark, tmp_path_factory) -> str:
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def ask(spark, tmp_path):
    """Run a query on rows keyed by table name and return the selected columns (all by default) as sorted tuples."""

    def run_query(query, *columns: str, **tables: list[dict]) -> list[tuple]:
        result_df = query(spark, write_snapshot(tmp_path, tables))
        return values(result_df, *columns or result_df.columns)

    return run_query


@pytest.fixture
def large_data_plans(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield
