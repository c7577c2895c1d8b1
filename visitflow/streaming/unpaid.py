"""Orders that stay unpaid, reported while the log streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from visitflow.functions.kinds import ORDER, PAY
from visitflow.operators.actions import category_items
from visitflow.streaming.sinks import read_batches, start_foreach_batch, write_batch

#: How much later than newer actions an action may arrive and still count.
LATENESS = "2 hours"

UNPAID_SCHEMA = T.StructType([
    T.StructField("order_seq", T.LongType()),
    T.StructField("category_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("order_time", T.StringType()),
])


def start_unpaid_orders(actions: DataFrame, out: str, checkpoint: str, hours: int = 24,
                        trigger: dict | None = None) -> StreamingQuery:
    """Report each ordered category that the same user does not pay within hours.

    An item is reported as soon as no payment for it can come any more, that
    is once an action is LATENESS and hours newer. Until then it waits in the
    state under its user and category, which spreads the busiest user's items.
    Copies of an action and repeated items of an order are reported once.
    """
    # Copies go first: Spark would else drop all other actions before it reads
    # the time off them, and reports would wait for the next order or payment.
    once = (actions.withColumn("at", F.concat("action_time", F.lit("Z")).cast("timestamp"))
            .withWatermark("at", LATENESS).dropDuplicatesWithinWatermark(["action_seq"]))
    items = category_items(once, keep=("action_seq", "action_time", "user_id", "at"))
    orders = items.where(F.col("action") == ORDER)
    pays = items.where(F.col("action") == PAY).select(
        F.col("user_id").alias("payer"), F.col("item").alias("paid"), F.col("at").alias("paid_at"))
    in_time = F.col("paid_at").between(F.col("at"), F.col("at") + F.expr(f"interval {int(hours)} hours"))
    unpaid = orders.join(
        pays, (F.col("user_id") == F.col("payer")) & (F.col("item") == F.col("paid")) & in_time, "left_outer")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where("paid is null").select(
            F.col("action_seq").alias("order_seq"), F.col("item").alias("category_id"), "user_id",
            F.col("action_time").alias("order_time")).distinct(), out, batch_id)

    return start_foreach_batch(unpaid, "append", sink, checkpoint, trigger)


def read_unpaid_orders(spark: SparkSession, out: str) -> DataFrame:
    """All reports so far: order_seq, category_id, user_id, order_time."""
    return read_batches(spark, out, UNPAID_SCHEMA).drop("batch_id")
