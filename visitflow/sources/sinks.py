"""Writing results and the action log as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitflow.schema import ACTION_COLUMNS, ACTIONS_SCHEMA
from visitflow.session import new_work_dir


def publish(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> str:
    """Write df at ``path`` once all of it has been computed; returns the path.

    An overwrite removes the earlier table before the new rows are computed.
    So the rows are first written to a fresh folder: if that fails, for
    instance on an invalid line, the earlier table is as it was.
    """
    spark = df.sparkSession
    staged = new_work_dir(spark, "staged")
    df.write.parquet(staged)
    spark.read.schema(df.schema).parquet(staged).write.format(fmt).mode(mode).save(path)
    return path


def write_report(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> str:
    """Write a result as a table at ``path``; returns the path.

    A run that fails leaves an earlier report as it was. Small results come
    out as one file, as adaptive execution joins small partitions; large ones
    are written by as many tasks as computed them.
    """
    return publish(df, path, fmt, mode)


def store_actions_by_date(actions: DataFrame, path: str) -> str:
    """Write the typed action log partitioned by its filed ``date``.

    A rerun replaces the whole table (static overwrite), never appends.
    No shuffle is added: rows arrive roughly in time order, so each task holds
    few dates and writes few files; the writer sorts rows by date locally.
    """
    (actions.select(*ACTION_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "static")
     .partitionBy("date").parquet(path))
    return path


def read_actions_by_date(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``store_actions_by_date``; date stays text.

    Filters on ``date`` prune whole partitions.
    """
    return spark.read.schema(ACTIONS_SCHEMA).parquet(path).select(*ACTION_COLUMNS)

