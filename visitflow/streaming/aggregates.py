"""Streaming aggregates: category metrics, top categories, page counts,
top sessions of the top categories, and hourly click windows.

The state of the first four is one row per category (or page, or
(category, session) pair); each micro-batch publishes the complete current
result as a snapshot. Hourly windows use an event-time watermark so closed
windows leave the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from visitflow.functions.kinds import CLICK, ORDER, PAY
from visitflow.functions.markers import id_present
from visitflow.functions.numbers import strict_long_or_fail
from visitflow.operators.actions import category_items
from visitflow.operators.categories import METRIC_ORDER, category_metrics, rank_top
from visitflow.operators.paths import page_counts
from visitflow.streaming.sinks import (
    read_batches,
    read_latest_snapshot,
    read_snapshot_before,
    start_foreach_batch,
    write_batch,
)

METRICS_SCHEMA = T.StructType([
    T.StructField("category_id", T.StringType()),
    T.StructField("click_count", T.LongType()),
    T.StructField("order_count", T.LongType()),
    T.StructField("pay_count", T.LongType()),
])

TOP_SCHEMA = T.StructType(METRICS_SCHEMA.fields + [T.StructField("rank", T.LongType())])

PAGE_COUNTS_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("action_count", T.LongType()),
])

TOP_SESSIONS_SCHEMA = T.StructType([
    T.StructField("category_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("click_count", T.LongType()),
    T.StructField("rank", T.LongType()),
])

HOURLY_SCHEMA = T.StructType([
    T.StructField("window", T.StringType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("click_count", T.LongType()),
])


def start_category_metrics(actions: DataFrame, out: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Keep per-category click, order and pay counts current."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/snapshots", batch_id)
    return start_foreach_batch(category_metrics(actions), "complete", sink, checkpoint, trigger)


def read_category_metrics(spark: SparkSession, out: str) -> DataFrame:
    return read_latest_snapshot(spark, f"{out}/snapshots", METRICS_SCHEMA)


def start_top_categories(actions: DataFrame, out: str, checkpoint: str, n: int = 10,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep the top n categories current.

    The state keeps every category's counts, not just the leaders, so a
    category from outside the top n that overtakes one inside enters it.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(rank_top(batch, "category_id", n).select("category_id", *METRIC_ORDER, "rank"),
                    f"{out}/snapshots", batch_id)
    return start_foreach_batch(category_metrics(actions), "complete", sink, checkpoint, trigger)


def read_top_categories(spark: SparkSession, out: str) -> DataFrame:
    return read_latest_snapshot(spark, f"{out}/snapshots", TOP_SCHEMA)


def start_page_counts(actions: DataFrame, out: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep per-page action counts current."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/snapshots", batch_id)
    return start_foreach_batch(page_counts(actions), "complete", sink, checkpoint, trigger)


def read_page_counts(spark: SparkSession, out: str) -> DataFrame:
    return read_latest_snapshot(spark, f"{out}/snapshots", PAGE_COUNTS_SCHEMA)


PAIR_TOP_SCHEMA = T.StructType([
    T.StructField("category_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("click_count", T.LongType()),
])


def start_top_category_sessions(actions: DataFrame, out: str, checkpoint: str, n: int = 10,
                                m: int = 10, trigger: dict | None = None) -> StreamingQuery:
    """Keep the top m sessions of each current top-n category up to date.

    One streaming aggregation counts clicks, orders and pays per (category,
    session) and, in rows with a NULL session, per category. In update mode
    each micro-batch only sees the rows it changed. Two small snapshots are
    carried from batch to batch: the totals of every category, and the top m
    sessions of every category. Counts only grow, so a category's new top m
    always lies within its previous top m plus the sessions changed in this
    batch; a category entering the top n therefore shows its full session
    ranking at once. Work per batch depends on the batch and the number of
    categories, not on the history.
    """
    items = category_items(actions, keep=("session_id",)).select(
        F.col("item").alias("category_id"), "session_id", "action")
    both = items.unionByName(items.select(
        "category_id", F.lit(None).cast("string").alias("session_id"), "action"))
    counts = both.groupBy("category_id", "session_id").agg(
        F.count_if(F.col("action") == CLICK).alias("click_count"),
        F.count_if(F.col("action") == ORDER).alias("order_count"),
        F.count_if(F.col("action") == PAY).alias("pay_count"),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            changed_totals = batch.where(F.col("session_id").isNull()).select(
                "category_id", *METRIC_ORDER)
            before = read_snapshot_before(spark, f"{out}/totals", METRICS_SCHEMA, batch_id)
            totals = before.join(changed_totals, "category_id", "left_anti").unionByName(changed_totals)
            write_batch(totals, f"{out}/totals", batch_id)

            changed_pairs = batch.where(F.col("session_id").isNotNull() & (F.col("click_count") > 0)).select(
                "category_id", "session_id", "click_count")
            kept = read_snapshot_before(spark, f"{out}/pair_top", PAIR_TOP_SCHEMA, batch_id)
            candidates = kept.join(changed_pairs, ["category_id", "session_id"], "left_anti").unionByName(
                changed_pairs)
            w = Window.partitionBy("category_id").orderBy(F.desc("click_count"), F.asc("session_id"))
            pair_top = candidates.withColumn("rank", F.row_number().over(w).cast("bigint")).where(
                F.col("rank") <= m)
            write_batch(pair_top.drop("rank"), f"{out}/pair_top", batch_id)

            totals = read_snapshot_before(spark, f"{out}/totals", METRICS_SCHEMA, batch_id + 1)
            pair_top = read_snapshot_before(spark, f"{out}/pair_top", PAIR_TOP_SCHEMA, batch_id + 1)
            top = rank_top(totals, "category_id", n).select(
                strict_long_or_fail("category_id", "category id").alias("_id")).distinct()
            ranked = pair_top.select(F.col("category_id").cast("bigint").alias("_id"), "session_id",
                                     "click_count").join(F.broadcast(top), "_id", "left_semi")
            w = Window.partitionBy("_id").orderBy(F.desc("click_count"), F.asc("session_id"))
            result = ranked.withColumn("rank", F.row_number().over(w).cast("bigint")).where(
                F.col("rank") <= m).select(F.col("_id").alias("category_id"), "session_id",
                                           "click_count", "rank")
            write_batch(result, f"{out}/snapshots", batch_id)
        finally:
            batch.unpersist()
    return start_foreach_batch(counts, "update", sink, checkpoint, trigger)


def read_top_category_sessions(spark: SparkSession, out: str) -> DataFrame:
    return read_latest_snapshot(spark, f"{out}/snapshots", TOP_SESSIONS_SCHEMA)


# How long a window stays open after the newest action time seen.
LATENESS = "2 hours"


def start_hourly_category_clicks(actions: DataFrame, out: str, checkpoint: str,
                                 lateness: str = LATENESS,
                                 trigger: dict | None = None) -> StreamingQuery:
    """Clicks per category in hourly windows of action time.

    A window closes once the watermark (newest action time seen minus the
    lateness allowance) passes its end; later clicks for it are dropped and
    its state is released. Each batch emits the current count of every
    window it changed; the newest emission of a window is its count.
    The window is named by the first 13 characters of action_time.
    """
    t = F.col("action_time")

    def field(start: int, length: int):
        return F.substring(t, start, length).try_cast("int")

    # The text 'yyyy-MM-dd HH:mm:ss' read as a UTC instant, whatever the
    # session time zone, so hour windows line up with the text's hours.
    ts = F.try_make_timestamp(field(1, 4), field(6, 2), field(9, 2), field(12, 2), field(15, 2),
                              field(18, 2), F.lit("UTC"))
    clicks = actions.where(id_present("click_category_id")).select(
        ts.alias("_ts"), F.substring(t, 1, 13).alias("_hour"),
        F.col("click_category_id").alias("category_id")).where(F.col("_ts").isNotNull())
    counts = (clicks.withWatermark("_ts", lateness)
              .groupBy(F.window("_ts", "1 hour").alias("_w"), "_hour", "category_id")
              .agg(F.count(F.lit(1)).alias("click_count"))
              .select(F.col("_hour").alias("window"), "category_id", "click_count"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/updates", batch_id)
    return start_foreach_batch(counts, "update", sink, checkpoint, trigger)


def read_hourly_category_clicks(spark: SparkSession, out: str) -> DataFrame:
    updates = read_batches(spark, f"{out}/updates", HOURLY_SCHEMA)
    return updates.groupBy("window", "category_id").agg(
        F.max_by("click_count", "batch_id").alias("click_count"))
