"""Session-level operators: clicks per (category, session), top sessions and
users per category, and per-session summaries.

Per-group top-m lists use ``row_number`` filtered to ranks 1..m with ties
broken by the session (or user) id, so ranks are never shared. Spark plans
the filter as a partial ``WindowGroupLimit`` before the shuffle and a final
one after it, so a category with millions of sessions ships only m rows per
map task. Summaries are plain aggregations with map-side combining, so the
automated client's huge session is summed in parallel, not in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.functions.kinds import CLICK, ORDER, PAY, action_kind
from visitflow.functions.markers import id_present
from visitflow.operators.actions import parse_category_ids
from visitflow.operators.categories import top_categories


def category_session_clicks(actions: DataFrame) -> DataFrame:
    """category_id, session_id, click_count over click rows (repeats count)."""
    return (
        actions.where(id_present("click_category_id"))
        .groupBy(F.col("click_category_id").alias("category_id"), "session_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def _top_per_category(counts: DataFrame, member: str, m: int) -> DataFrame:
    w = Window.partitionBy("category_id").orderBy(F.desc("click_count"), F.asc(member))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= m)
    )


def top_sessions_per_category(actions: DataFrame, m: int = 10) -> DataFrame:
    """For every clicked category, its m sessions with most clicks."""
    return _top_per_category(category_session_clicks(actions), "session_id", m).select(
        "category_id", "session_id", "click_count", "rank")


def _category_ids(actions: DataFrame, categories: DataFrame | None, n: int) -> DataFrame:
    """The category set as bigint ids: the top n by default (at most n rows)."""
    if categories is None:
        categories = top_categories(actions, n)
    return parse_category_ids(categories).distinct()


def _semi_join_categories(clicks: DataFrame, ids: DataFrame, bounded: bool) -> DataFrame:
    """Keep clicks on the given categories; broadcast the set only when it is bounded."""
    return clicks.join(F.broadcast(ids) if bounded else ids,
                       F.col("click_category_id") == ids["category_id"], "left_semi")


def top_category_sessions(
    actions: DataFrame, n: int = 10, m: int = 10, categories: DataFrame | None = None,
    bounded: bool | None = None,
) -> DataFrame:
    """For each of the n top categories, its m sessions with most clicks.

    ``categories`` may supply the category texts instead of ``top_categories``.
    Ids are read strictly as 64-bit integers, so a non-numeric top category
    fails the query. A top category without clicks gives no rows. The
    default category set has at most n rows and is broadcast; a supplied set
    is broadcast only when adaptive execution finds it small, unless the
    caller marks it ``bounded`` (for example a stored top-n report).
    """
    ids = _category_ids(actions, categories, n)
    clicks = _semi_join_categories(actions.where(id_present("click_category_id")), ids,
                                   bounded=categories is None if bounded is None else bounded)
    return top_sessions_per_category(clicks, m)


def category_session_lists(
    actions: DataFrame, n: int = 10, m: int = 10, categories: DataFrame | None = None
) -> DataFrame:
    """One row per top category with its ranked sessions as an ordered list.

    Each element is (rank, session_id, click_count); lists hold at most m
    elements. A top category without clicks gets an empty list.
    """
    ids = _category_ids(actions, categories, n)
    ranked = top_category_sessions(actions, n, m, categories=ids.select(
        F.col("category_id").cast("string").alias("category_id")), bounded=categories is None)
    lists = ranked.groupBy("category_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "session_id", "click_count"))).alias("sessions"))
    empty = F.array().cast("array<struct<rank:bigint,session_id:string,click_count:bigint>>")
    return ids.join(lists, "category_id", "left").select(
        "category_id", F.coalesce("sessions", empty).alias("sessions"))


def top_sessions_of_category(
    actions: DataFrame, category: int | DataFrame, m: int = 10
) -> DataFrame:
    """The m sessions with most clicks on one category.

    ``category`` is an id, or a one-row DataFrame with a bigint column
    ``category_id`` computed by another query; more rows fail the query. -1
    matches nothing.
    """
    clicks = actions.where(id_present("click_category_id"))
    if isinstance(category, DataFrame):
        one = category.agg(F.when(F.count("*") > 1, F.raise_error(F.lit(
            "top_sessions_of_category takes one category"))).otherwise(
            F.max("category_id")).cast("bigint").alias("category_id"))
        clicks = clicks.join(F.broadcast(one),
                             F.col("click_category_id") == F.col("category_id"), "left_semi")
    else:
        clicks = clicks.where(F.col("click_category_id") == F.lit(int(category)))
    counts = clicks.groupBy("session_id").agg(F.count(F.lit(1)).alias("click_count"))
    ordering = [F.desc("click_count"), F.asc("session_id")]
    return counts.orderBy(*ordering).limit(m).withColumn(
        "rank", F.row_number().over(Window.orderBy(*ordering)).cast("bigint")).select(
        "session_id", "click_count", "rank")


def most_clicked_category(actions: DataFrame) -> DataFrame:
    """One row: the click_category_id with most click rows (ties: the smallest id)."""
    counts = actions.where(id_present("click_category_id")).groupBy("click_category_id").agg(
        F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.desc("_n"), F.asc("click_category_id")).limit(1).select(
        F.col("click_category_id").alias("category_id"))


def top_users_per_category(
    actions: DataFrame, n: int = 10, m: int = 10, categories: DataFrame | None = None
) -> DataFrame:
    """For each of the n top categories, its m users with most clicks."""
    ids = _category_ids(actions, categories, n)
    clicks = _semi_join_categories(actions.where(id_present("click_category_id")), ids,
                                   bounded=categories is None)
    counts = clicks.groupBy(F.col("click_category_id").alias("category_id"), "user_id").agg(
        F.count(F.lit(1)).alias("click_count"))
    return _top_per_category(counts, "user_id", m).select(
        "category_id", "user_id", "click_count", "rank")


def session_summary(actions: DataFrame) -> DataFrame:
    """One row per session: user, time range, size, distinct pages and clicks."""
    return actions.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("action_time").alias("first_time"),
        F.max("action_time").alias("last_time"),
        F.count(F.lit(1)).alias("action_count"),
        F.countDistinct("page_id").alias("page_count"),
        F.count_if(id_present("click_category_id")).alias("click_count"),
    )


def session_lengths(actions: DataFrame) -> DataFrame:
    """session_id and action_count (rows, repeats included)."""
    return actions.groupBy("session_id").agg(F.count(F.lit(1)).alias("action_count"))


def session_length_distribution(actions: DataFrame) -> DataFrame:
    """How many sessions have each number of actions."""
    return session_lengths(actions).groupBy("action_count").agg(
        F.count(F.lit(1)).alias("session_count"))


def largest_sessions(actions: DataFrame, n: int = 20) -> DataFrame:
    """The n sessions with most actions, with their user and distinct pages."""
    stats = actions.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.count(F.lit(1)).alias("action_count"),
        F.countDistinct("page_id").alias("distinct_pages"),
    )
    ordering = [F.desc("action_count"), F.asc("session_id")]
    return stats.orderBy(*ordering).limit(n).withColumn(
        "rank", F.row_number().over(Window.orderBy(*ordering)).cast("bigint")).select(
        "session_id", "user_id", "action_count", "distinct_pages", "rank")


def user_summary(actions: DataFrame) -> DataFrame:
    """One row per user: sessions, actions by kind, and active time range."""
    kind = action_kind()
    return actions.groupBy("user_id").agg(
        F.countDistinct("session_id").alias("sessions"),
        F.count(F.lit(1)).alias("actions"),
        F.count_if(kind == CLICK).alias("clicks"),
        F.count_if(kind == ORDER).alias("orders"),
        F.count_if(kind == PAY).alias("pays"),
        F.min("action_time").alias("first_time"),
        F.max("action_time").alias("last_time"),
    )
