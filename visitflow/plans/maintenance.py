"""Running tables kept current by merging daily batches.

Each table stores per-batch partial results partitioned by the batch's date
value. Merging a batch overwrites exactly the partitions of the dates it
contains (dynamic partition overwrite), so rerunning a day replaces its
earlier contribution instead of adding to it, days may arrive in any order,
and the table stays readable between merges. Reading a running table sums the
partials, which are mergeable aggregates (counts, minima, maxima and per-page
rows for distinct pages).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.functions.markers import id_present
from visitflow.operators.categories import category_metrics

DAILY_METRICS_SCHEMA = T.StructType([
    T.StructField("category_id", T.StringType()),
    T.StructField("click_count", T.LongType()),
    T.StructField("order_count", T.LongType()),
    T.StructField("pay_count", T.LongType()),
    T.StructField("date", T.StringType()),
])

SESSION_PARTIALS_SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("first_time", T.StringType()),
    T.StructField("last_time", T.StringType()),
    T.StructField("action_count", T.LongType()),
    T.StructField("click_count", T.LongType()),
    T.StructField("date", T.StringType()),
])


def _overwrite_days(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(path))


def merge_daily_category_metrics(batch: DataFrame, path: str) -> str:
    """Merge the category metrics of the dates in ``batch`` into the table at ``path``.

    Each date also gets a row without a category, so that a date whose rerun
    has no category items replaces its earlier counts all the same.
    """
    daily = category_metrics(batch, by=("date",)).select(
        "category_id", "click_count", "order_count", "pay_count", "date")
    _overwrite_days(daily.unionByName(batch.select("date").distinct(), allowMissingColumns=True), path)
    return path


def read_running_category_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Per-category counts summed over every merged day."""
    days = spark.read.schema(DAILY_METRICS_SCHEMA).parquet(path)
    return days.where(F.col("category_id").isNotNull()).groupBy("category_id").agg(
        F.sum("click_count").alias("click_count"),
        F.sum("order_count").alias("order_count"),
        F.sum("pay_count").alias("pay_count"),
    )


def upsert_session_summary(batch: DataFrame, path: str) -> str:
    """Merge a batch of actions (one or more date values) into the session summary.

    Partials are kept per (date, session, page), which makes every summary
    column mergeable across days, including the distinct page count.
    """
    partial = batch.groupBy("date", "session_id", "page_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("action_time").alias("first_time"),
        F.max("action_time").alias("last_time"),
        F.count(F.lit(1)).alias("action_count"),
        F.count_if(id_present("click_category_id")).alias("click_count"),
    ).select(*[f.name for f in SESSION_PARTIALS_SCHEMA.fields])
    _overwrite_days(partial, path)
    return path


def read_session_summary(spark: SparkSession, path: str) -> DataFrame:
    """The current session summary: one row per session over all merged batches."""
    return spark.read.schema(SESSION_PARTIALS_SCHEMA).parquet(path).groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("action_count").alias("action_count"),
        F.countDistinct("page_id").alias("page_count"),
        F.sum("click_count").alias("click_count"),
    )
