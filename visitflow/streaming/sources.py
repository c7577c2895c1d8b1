"""Streaming sources: actions and log lines landing as Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from visitflow.schema import ACTIONS_SCHEMA, LOG_LINES_SCHEMA
from visitflow.sources.tables import LOG_FILES_SCHEMA


def _files(spark: SparkSession, schema: StructType, landing_dir: str,
           files_per_batch: int | None) -> DataFrame:
    """Without files_per_batch a micro-batch takes all files that are new."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def action_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Actions from Parquet files landing in a folder, oldest files first."""
    return _files(spark, ACTIONS_SCHEMA, landing_dir, files_per_batch)


def log_line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Raw log lines (source_file, line_no, value) from Parquet files landing in a folder."""
    return _files(spark, LOG_LINES_SCHEMA, landing_dir, files_per_batch)


def manifest_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Entries of the landing manifest (one per announced log file) as they are added."""
    return _files(spark, LOG_FILES_SCHEMA, landing_dir, files_per_batch)
