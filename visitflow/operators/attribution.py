"""Which click led to each order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.functions.kinds import CLICK, ORDER
from visitflow.operators.actions import category_items

#: Characters of a time that name its day.
DAY_CHARS = 10


def last_click_attribution(actions: DataFrame, days: int = 7) -> DataFrame:
    """Each ordered category with the user's latest earlier click on it, in any session.

    A row per order and distinct category: order_seq, category_id, user_id,
    click_seq, click_session_id, click_page_id. The last three are null
    without a click in the days before the order. Copies of an action count
    once; action_seq decides between equal times.

    Clicks and orders of a user and category are matched day by day, so that
    the busiest user's are spread over many tasks; a click of an earlier day
    comes from one row for each day.
    """
    key = ["user_id", "item"]
    found = (category_items(actions, keep=("action_seq", "action_time", "user_id", "session_id", "page_id"))
             .where(F.col("action").isin(CLICK, ORDER)).distinct()
             .withColumn("day", F.substring("action_time", 1, DAY_CHARS))
             .withColumn("click", F.when(F.col("action") == CLICK, F.struct(
                 "action_time", "action_seq", "session_id", "page_id"))))
    until_now = Window.partitionBy(*key, "day").orderBy("action_time", "action_seq")
    orders = found.withColumn("same_day", F.last("click", ignorenulls=True).over(until_now)).where(
        F.col("action") == ORDER)
    before = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = found.groupBy(*key, "day").agg(F.max("click").alias("latest")).select(
        *[F.col(c).alias(f"of_{c}") for c in (*key, "day")],
        F.last("latest", ignorenulls=True).over(before).alias("earlier"))
    same = (F.col("user_id").eqNullSafe(F.col("of_user_id")) & (F.col("item") == F.col("of_item"))
            & (F.col("day") == F.col("of_day")))
    click = F.coalesce("same_day", "earlier")
    seconds = lambda time: F.concat(time, F.lit("Z")).cast("timestamp").cast("bigint")
    recent = seconds(F.col("action_time")) - seconds(click["action_time"]) <= days * 86400
    credited = lambda c: F.when(recent, click[c])
    return orders.join(earlier, same, "left").select(
        F.col("action_seq").alias("order_seq"), F.col("item").alias("category_id"), "user_id",
        credited("action_seq").alias("click_seq"), credited("session_id").alias("click_session_id"),
        credited("page_id").alias("click_page_id"))
