"""Batch-keyed sinks that make micro-batch output idempotent.

* snapshot tables: each batch writes the full current result under
  ``batch_id=N``; readers take the newest batch.
* delta tables: each batch writes its own contribution under ``batch_id=N``;
  readers combine all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as the partition of one micro-batch, replacing any earlier attempt.

    An attempt without rows replaces an earlier one too.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .parquet(f"{path}/batch_id={batch_id}"))


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """Every batch written by ``write_batch`` with its batch_id column."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(path)


def latest_batch_id(spark: SparkSession, path: str) -> int | None:
    """The largest batch_id folder under ``path``, from a directory listing."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            ids.append(int(name.split("=", 1)[1]))
    return max(ids) if ids else None


def read_snapshot_before(spark: SparkSession, path: str, schema, batch_id: int) -> DataFrame:
    """The newest snapshot written by a batch before ``batch_id`` (empty if none).

    A replayed batch therefore always starts from the same earlier snapshot.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    if fs.exists(root):
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("batch_id="):
                n = int(name.split("=", 1)[1])
                if n < batch_id:
                    ids.append(n)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/batch_id={max(ids)}")


def read_latest_snapshot(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows of the newest batch of a snapshot table.

    Only the newest batch folder is read; older snapshots are never scanned.
    """
    latest = latest_batch_id(spark, path)
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/batch_id={latest}")


def start_foreach_batch(df: DataFrame, mode: str, sink, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Start ``df`` with a foreachBatch sink and a checkpoint location."""
    writer = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
