"""Category metrics and rankings.

Counting follows one rule everywhere: an action has one kind (click, else
order, else pay); a click adds 1 to its category, an order or pay adds 1 per
item of its category list. Metrics are one ``groupBy`` over the exploded
items, so each map task pre-aggregates before the shuffle and a hot category
costs no more than a cold one. Top-n steps are bounded: a global top-n is a
``TakeOrderedAndProject``; a top-n per group is a ``row_number`` filter that
Spark turns into a partial ``WindowGroupLimit`` ahead of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitflow.functions.kinds import CLICK, ORDER, PAY
from visitflow.operators.actions import category_items

METRIC_ORDER = ["click_count", "order_count", "pay_count"]


def _metric_aggs() -> list[Column]:
    return [
        F.count_if(F.col("action") == CLICK).alias("click_count"),
        F.count_if(F.col("action") == ORDER).alias("order_count"),
        F.count_if(F.col("action") == PAY).alias("pay_count"),
    ]


def _ranking(key: str) -> list[Column]:
    return [F.desc(c) for c in METRIC_ORDER] + [F.asc(key)]


def category_action_counts(actions: DataFrame) -> DataFrame:
    """category_id, action, action_count: the long form of the metrics."""
    return (
        category_items(actions, keep=())
        .groupBy(F.col("item").alias("category_id"), "action")
        .agg(F.count(F.lit(1)).alias("action_count"))
    )


def category_metrics(actions: DataFrame, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per category (per ``by`` group) with click, order and pay counts.

    ``by`` adds grouping columns of the action, e.g. ``("date",)``.
    """
    by = list(by)
    return (
        category_items(actions, keep=by)
        .groupBy(*by, F.col("item").alias("category_id"))
        .agg(*_metric_aggs())
    )


def metrics_cube(actions: DataFrame) -> DataFrame:
    """Category metrics by date, city and category with all their subtotals.

    Columns: date, city_id, category_id, a flag for each that tells whether
    the row totals over it (the column is null then), click_count, order_count
    and pay_count. Actions without a city form a group of their own. The log
    is read once, and only its groups' counts are totalled in all eight ways.
    """
    kept = {"date": "all_dates", "city_id": "all_cities", "category_id": "all_categories"}
    return (category_metrics(actions, by=("date", "city_id")).cube(*kept)
            .agg(*[(F.grouping(c) == 1).alias(flag) for c, flag in kept.items()],
                 *[F.sum(c).alias(c) for c in METRIC_ORDER])
            .where("click_count is not null"))


def rank_top(metrics: DataFrame, key: str, n: int) -> DataFrame:
    """The top n rows of a metrics table by clicks, orders, pays, then key; with rank."""
    ordering = _ranking(key)
    top = metrics.orderBy(*ordering).limit(n)
    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(*ordering)).cast("bigint"))


def rank_top_per_group(metrics: DataFrame, group: list[str], key: str, n: int | None) -> DataFrame:
    """Rank rows within each group by clicks, orders, pays, then key; keep ranks 1..n."""
    w = Window.partitionBy(*group).orderBy(*_ranking(key))
    ranked = metrics.withColumn("rank", F.row_number().over(w).cast("bigint"))
    return ranked if n is None else ranked.where(F.col("rank") <= n)


def top_categories(actions: DataFrame, n: int = 10) -> DataFrame:
    """The n leading categories by clicks, then orders, then pays, then id text."""
    return rank_top(category_metrics(actions), "category_id", n).select(
        "category_id", *METRIC_ORDER, "rank")


def category_metrics_by_day(actions: DataFrame) -> DataFrame:
    """Category metrics per filed date (the date column as given)."""
    return category_metrics(actions, by=("date",)).select(
        "date", "category_id", *METRIC_ORDER)


def top_categories_by_day(actions: DataFrame, n: int = 10) -> DataFrame:
    """The top n categories of each date."""
    return rank_top_per_group(category_metrics_by_day(actions), ["date"], "category_id", n).select(
        "date", "category_id", *METRIC_ORDER, "rank")


def top_categories_by_city(actions: DataFrame, n: int = 10) -> DataFrame:
    """The top n categories of each city; rows without a city are left out."""
    metrics = category_metrics(actions.where(F.col("city_id").isNotNull()), by=("city_id",))
    return rank_top_per_group(metrics, ["city_id"], "category_id", n).select(
        "city_id", "category_id", *METRIC_ORDER, "rank")


def category_rank_changes(actions: DataFrame, n: int = 10) -> DataFrame:
    """Each day's top-n categories with their rank on the previous calendar day.

    Ranks are full per-day rankings (no limit), so a category entering the top
    n still shows where it came from. previous_rank is NULL when the category
    had no count the day before; rank_change = previous_rank - rank. The
    previous day's rank is the category's preceding ranked day, kept only when
    that day is exactly one calendar day earlier.
    """
    ranked = rank_top_per_group(category_metrics_by_day(actions), ["date"], "category_id", None)
    day = F.try_to_date("date", "yyyy-MM-dd")
    by_category = Window.partitionBy("category_id").orderBy(day, "date")
    prior = ranked.select(
        "date", "category_id", "rank",
        F.lag("rank").over(by_category).alias("_prev_rank"),
        F.lag(day).over(by_category).alias("_prev_day"),
        day.alias("_day"),
    )
    previous = F.when(F.col("_prev_day") == F.date_sub(F.col("_day"), 1), F.col("_prev_rank"))
    return prior.where(F.col("rank") <= n).select(
        "date", "category_id", "rank", previous.alias("previous_rank"),
        (previous - F.col("rank")).alias("rank_change"))


def category_conversion_ratios(actions: DataFrame) -> DataFrame:
    """Orders and pays per click, and pays per order, for categories with clicks."""
    m = category_metrics(actions).where(F.col("click_count") > 0)
    return m.select(
        "category_id", *METRIC_ORDER,
        (F.col("order_count") / F.col("click_count")).alias("order_per_click"),
        (F.col("pay_count") / F.col("click_count")).alias("pay_per_click"),
        F.when(F.col("order_count") != 0, F.col("pay_count") / F.col("order_count")).alias("pay_per_order"),
    )


def distinct_sessions_per_category(actions: DataFrame) -> DataFrame:
    """Distinct sessions per category: overall and per action kind.

    Grouping first by (category, session, action) collapses repeats inside
    each map task, so the distinct counts stay cheap for hot categories.
    """
    items = category_items(actions, keep=("session_id",)).select(
        F.col("item").alias("category_id"), "session_id", "action")
    per_session = items.groupBy("category_id", "session_id").agg(
        F.max((F.col("action") == CLICK).cast("int")).alias("_c"),
        F.max((F.col("action") == ORDER).cast("int")).alias("_o"),
        F.max((F.col("action") == PAY).cast("int")).alias("_p"),
    )
    return per_session.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("_c").cast("bigint").alias("click_sessions"),
        F.sum("_o").cast("bigint").alias("order_sessions"),
        F.sum("_p").cast("bigint").alias("pay_sessions"),
    )


_PLAIN_ID = r"^(0|[1-9][0-9]*)\z"


def malformed_category_items(actions: DataFrame) -> DataFrame:
    """Category items that are not plain ids ('0' or 1-9 then digits), with counts."""
    items = category_items(actions, keep=())
    return (
        items.where(~F.col("item").rlike(_PLAIN_ID))
        .groupBy(F.col("item").alias("category_id"), "action")
        .agg(F.count(F.lit(1)).alias("item_count"))
    )


def category_funnel(actions: DataFrame) -> DataFrame:
    """Per category: sessions that clicked it, then ordered it, then paid for it.

    Steps are taken in session order (action_time as text, then action_seq):
    click_sessions clicked the category; order_sessions of those have an
    order item of it after their first click on it; pay_sessions of those
    have a pay item of it after that first later order. One scan: of a
    session's items of a category only the first click, the last pay and the
    orders matter, and the clicks and pays are reduced to these map-side.
    """
    key = F.struct("action_time", "action_seq")
    is_kind = lambda kind: F.col("action") == kind
    items = category_items(actions, keep=("session_id", "action_time", "action_seq")).select(
        "session_id", F.col("item").alias("category_id"), "action", key.alias("_k"))
    pair = ["session_id", "category_id"]
    marks = items.groupBy(*pair, "action", F.when(is_kind(ORDER), F.col("_k")).alias("_order")).agg(
        F.min("_k").alias("_first"), F.max("_k").alias("_last"))
    w = Window.partitionBy(*pair)
    steps = marks.select(
        *pair, "_order",
        F.min(F.when(is_kind(CLICK), F.col("_first"))).over(w).alias("_click"),
        F.max(F.when(is_kind(PAY), F.col("_last"))).over(w).alias("_pay"))
    later_order = F.min(F.when(F.col("_order") > F.col("_click"), F.col("_order")))
    sessions = steps.where(F.col("_click").isNotNull()).groupBy(*pair).agg(
        later_order.alias("_order"), F.first("_pay").alias("_pay"))
    return sessions.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("click_sessions"),
        F.count("_order").alias("order_sessions"),
        F.count_if(F.col("_pay") > F.col("_order")).alias("pay_sessions"))
