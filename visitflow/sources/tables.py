"""Readers for the Parquet tables of a visit-action log store.

A store is a folder holding one Parquet table per name:
``visit_actions``, ``visit_log_lines``, ``clean_log_lines``, ``log_files`` and
``page_paths``.
Reads declare their schema, so a type drift in the data fails loudly
instead of being silently re-inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from visitflow.schema import ACTIONS_SCHEMA, LOG_LINES_SCHEMA

LOG_FILES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType(), True),
    T.StructField("collector", T.StringType(), True),
    T.StructField("opened_at", T.TimestampType(), True),
    T.StructField("landed_at", T.TimestampType(), True),
])

PAGE_PATHS_SCHEMA = T.StructType([
    T.StructField("path_id", T.LongType(), True),
    T.StructField("path_name", T.StringType(), True),
    T.StructField("path", T.StringType(), True),
    T.StructField("created_at", T.TimestampType(), True),
])


def table_path(store: str, name: str) -> str:
    return f"{store.rstrip('/')}/{name}.parquet"


def read_visit_actions(spark: SparkSession, store: str) -> DataFrame:
    """The typed action log, one row per delivered action (copies included)."""
    return spark.read.schema(ACTIONS_SCHEMA).parquet(table_path(store, "visit_actions"))


def read_log_lines(spark: SparkSession, store: str) -> DataFrame:
    """Raw log lines as landed: source_file, line_no, value."""
    return spark.read.schema(LOG_LINES_SCHEMA).parquet(table_path(store, "visit_log_lines"))


def read_clean_lines(spark: SparkSession, store: str) -> DataFrame:
    """Raw log lines of a checked export, every one valid; columns as for landed lines."""
    return spark.read.schema(LOG_LINES_SCHEMA).parquet(table_path(store, "clean_log_lines"))


def read_log_files(spark: SparkSession, store: str) -> DataFrame:
    """The landing manifest: one row per announcement of a log file."""
    return spark.read.schema(LOG_FILES_SCHEMA).parquet(table_path(store, "log_files"))


def read_page_paths(spark: SparkSession, store: str) -> DataFrame:
    """Defined page paths: path_id, path_name, path text, created_at."""
    return spark.read.schema(PAGE_PATHS_SCHEMA).parquet(table_path(store, "page_paths"))
