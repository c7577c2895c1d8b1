"""Spark session settings and the shared work folder.

Jobs that write tables, keep commit logs or run streams need a folder that
every executor can reach. It is taken from the session's
``spark.checkpoint.dir`` (the shared checkpoint folder a cluster names); the
library never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Session settings the jobs are written for: adaptive execution re-plans
# joins and shuffle partition counts at run time and splits skewed join
# partitions; timestamps are read and written in UTC; streaming state lives
# in RocksDB, so large keyed state stays on local disk instead of the heap.
RECOMMENDED_CONF = {
    STATE_STORE_KEY: ROCKSDB_PROVIDER,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session settings."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not value:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        value = jdir.get() if jdir.isDefined() else None
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    return value.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder.

    The folder is not created here; writers create it on first write.
    """
    return f"{checkpoint_dir(spark)}/visitflow/{name}/{uuid.uuid4().hex}"
