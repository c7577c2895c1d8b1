"""Shared test setup: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))

from visitflow.schema import ACTIONS_SCHEMA, LOG_LINES_SCHEMA
from visitflow.session import configure


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (SparkSession.builder.master("local[4]").appName("visitflow-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not \
            session.sparkContext.getConf().get("spark.checkpoint.dir"):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="visitflow-ckpt-"))
    configure(session)
    return session


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="visitflow-test-")


def action_rows(spark: SparkSession, rows: list[tuple]):
    """A typed action DataFrame from tuples in visit_actions column order."""
    return spark.createDataFrame(rows, ACTIONS_SCHEMA)


def line_rows(spark: SparkSession, values: list[str], source_file: str = "f.log"):
    """Raw log lines, numbered from 1, as one landed file."""
    return spark.createDataFrame([(source_file, i + 1, v) for i, v in enumerate(values)],
                                 LOG_LINES_SCHEMA)
