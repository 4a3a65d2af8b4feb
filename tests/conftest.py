"""Shared fixtures: one local Spark session and the test data folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1``.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import SparkSession

from logscope.schema import LOG_SCHEMA, RAW_SCHEMA

# Collected Spark timestamps come back in the process's local time zone; pin it
# so comparisons with DuckDB's UTC values do not depend on the machine.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("logscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="logscope-test-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture()
def tmp_dir(tmp_path) -> str:
    return str(tmp_path)


def raw_df(spark, lines):
    """A raw-line DataFrame from Python strings."""
    return spark.createDataFrame([(v,) for v in lines], RAW_SCHEMA)


def log_df(spark, rows):
    """A log-table DataFrame from dicts; missing fields are NULL, label defaults to '-'."""
    full = []
    for r in rows:
        r = {"label": "-", **r}
        full.append(tuple(r.get(f.name) for f in LOG_SCHEMA.fields))
    return spark.createDataFrame(full, LOG_SCHEMA)
