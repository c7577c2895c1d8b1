"""Streaming session state: session summaries, de-duplication and page
conversion with late actions placed where they belong.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from visitflow.functions.formats import flow_label, rate_pct
from visitflow.operators.paths import CONVERSION_COLUMNS, DEFAULT_PATH, path_edges
from visitflow.operators.sequence import successor_pairs
from visitflow.plans.maintenance import SESSION_PARTIALS_SCHEMA
from visitflow.functions.markers import id_present
from visitflow.schema import ACTION_COLUMNS, ACTIONS_SCHEMA
from visitflow.streaming.sinks import read_batches, start_foreach_batch, write_batch


# --- session summary ------------------------------------------------------------

_PARTIALS = T.StructType([f for f in SESSION_PARTIALS_SCHEMA.fields if f.name != "date"])


def start_session_summary(actions: DataFrame, out: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep per-session summaries current; late rows still update their session.

    Each micro-batch stores its own mergeable partials per (session, page);
    the summary is their combination, so sessions never need to close.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("session_id", "page_id").agg(
            F.min("user_id").alias("user_id"),
            F.min("action_time").alias("first_time"),
            F.max("action_time").alias("last_time"),
            F.count(F.lit(1)).alias("action_count"),
            F.count_if(id_present("click_category_id")).alias("click_count"),
        )
        write_batch(partial, f"{out}/partials", batch_id)
    return start_foreach_batch(actions, "append", sink, checkpoint, trigger)


def read_session_summary(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/partials", _PARTIALS).groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("action_count").alias("action_count"),
        F.countDistinct("page_id").alias("page_count"),
        F.sum("click_count").alias("click_count"),
    )


# --- de-duplication ---------------------------------------------------------------

def start_dedupe_actions(actions: DataFrame, out: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Pass each action_seq on the first time it is seen, never again.

    The seen keys live in the streaming state store (use the RocksDB
    provider for large key sets); the file sink commits each batch once.
    """
    writer = (actions.dropDuplicates(["action_seq"]).writeStream.outputMode("append")
              .format("parquet").option("path", out).option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_dedupe_actions(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(ACTIONS_SCHEMA).parquet(out).select(*ACTION_COLUMNS)


# --- page conversion with late actions ------------------------------------------------

DELTA_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("from_page", T.LongType()),
    T.StructField("to_page", T.LongType()),
    T.StructField("delta", T.LongType()),
])

#: Actions as they are kept to be paired again; day is the start of action_time.
_KEPT_SCHEMA = "session_id string, action_time string, action_seq bigint, page_id bigint, day string"


def _first_and_last(actions: DataFrame) -> DataFrame:
    """The first and the last action of every session's day, in the columns of actions."""
    order = F.struct("action_time", "action_seq", "page_id")
    ends = actions.groupBy("session_id", "day").agg(F.array(F.min(order), F.max(order)).alias("ends"))
    return ends.select("session_id", "day", F.inline("ends")).select(*actions.columns)


def _changed_transitions(new: DataFrame, kept: DataFrame, ends: DataFrame) -> DataFrame:
    """from_page, to_page, delta: what new actions change in their sessions' transitions.

    The sessions are paired without and with the new actions, and the difference
    is taken. On days without new actions the first and the last one stand for
    all: what lies between them is the same both times.
    """
    days = new.select("session_id", "day").distinct()
    span = new.agg(F.min("day"), F.max("day")).first()
    before = (kept.where(F.col("day").between(*span)).join(days, ["session_id", "day"], "left_semi")
              .unionByName(ends.join(days, "session_id", "left_semi")
                           .join(days, ["session_id", "day"], "left_anti")))
    both = before.withColumn("sign", F.explode(F.array(F.lit(1), F.lit(-1)))).unionByName(
        new.withColumn("sign", F.lit(1)))
    pairs = successor_pairs(both.withColumn("session_id", F.struct("session_id", "sign")),
                            carry=("page_id", "sign"))
    return (pairs.groupBy(F.col("from_page_id").alias("from_page"), F.col("to_page_id").alias("to_page"))
            .agg(F.sum("from_sign").alias("delta")).where("delta != 0"))


def start_page_conversion(actions: DataFrame, out: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep page transition and page counts current, late rows re-paired.

    Each micro-batch keeps its actions, and apart from them the first and last
    ones of each session's day. It pairs the days that its actions fall into
    again and writes only the changed counts. Conversion along any path is read
    from the summed changes (``read_page_conversion``).
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def stored(name: str, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
            """The rows, once written, and those of earlier batches."""
            write_batch(rows, f"{out}/{name}", batch_id)
            every = read_batches(spark, f"{out}/{name}", T.StructType.fromDDL(_KEPT_SCHEMA))
            return (every.where(F.col("batch_id") == batch_id).drop("batch_id"),
                    every.where(F.col("batch_id") < batch_id).drop("batch_id"))

        new, kept = stored("actions", batch.where(
            F.col("session_id").isNotNull() & F.col("action_time").isNotNull()).select(
            "session_id", "action_time", "action_seq", "page_id", F.substring("action_time", 1, 10).alias("day")))
        _, ends = stored("ends", _first_and_last(new))
        pages = new.groupBy(F.col("page_id").alias("from_page")).agg(F.count(F.lit(1)).alias("delta"))
        write_batch(
            _changed_transitions(new, kept, ends).withColumn("kind", F.lit("pair")).unionByName(
                pages.withColumn("kind", F.lit("page")), allowMissingColumns=True),
            f"{out}/deltas", batch_id)
    return start_foreach_batch(actions, "append", sink, checkpoint, trigger)


def read_page_conversion(spark: SparkSession, out: str,
                         path: Sequence[int] = DEFAULT_PATH) -> DataFrame:
    """Page conversion along ``path`` from the changes written so far."""
    totals = read_batches(spark, f"{out}/deltas", DELTA_SCHEMA).groupBy(
        "kind", "from_page", "to_page").agg(F.sum("delta").alias("n"))
    pairs = totals.where((F.col("kind") == "pair") & (F.col("n") > 0)).select(
        "from_page", "to_page", F.col("n").alias("transition_count"))
    pages = totals.where(F.col("kind") == "page").select(
        F.col("from_page"), F.col("n").alias("page_count"))
    found = pairs.join(F.broadcast(path_edges(spark, path)), ["from_page", "to_page"], "left_semi")
    rate = F.col("transition_count") / F.col("page_count")
    return found.join(pages, "from_page").select(
        "from_page", "to_page", flow_label().alias("flow"), "transition_count", "page_count",
        rate.alias("rate"), rate_pct(rate).alias("rate_pct")).select(*CONVERSION_COLUMNS)
