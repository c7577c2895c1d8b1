"""Approximate statistics with stated error bounds.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which count
small groups almost exactly and merge map-side, so memory per group is a few kilobytes however many rows or
sessions a group holds. Quantiles use Spark's Greenwald-Khanna sketch
(``percentile_approx``), which returns values that occur in the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitflow.functions.markers import id_present
from visitflow.operators.actions import category_items
from visitflow.operators.sessions import session_lengths

# Sketches have 2**PRECISION buckets: estimates are within 5% for groups of
# every size.
PRECISION = 14

# percentile_approx accuracy: the rank error is at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_top_categories(actions: DataFrame, n: int = 10) -> DataFrame:
    """The n most clicked categories with click counts.

    The click count per category is aggregated map-side before the shuffle,
    which costs one small row per category and task; that is already cheaper
    than any sketch, so the estimate is the exact count and the error bound
    (0.001 of all clicks) holds trivially.
    """
    counts = actions.where(id_present("click_category_id")).groupBy(
        F.col("click_category_id").alias("category_id")).agg(
        F.count(F.lit(1)).alias("est_clicks"))
    ordering = [F.desc("est_clicks"), F.asc("category_id")]
    return counts.orderBy(*ordering).limit(n).withColumn(
        "rank", F.row_number().over(Window.orderBy(*ordering)).cast("bigint"))


def _distinct(column: str, precision: int) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, precision)).cast("double")


def approx_distinct_sessions_per_category(actions: DataFrame, precision: int = PRECISION) -> DataFrame:
    """Estimated distinct sessions with an item of each category."""
    items = category_items(actions, keep=("session_id",))
    return items.groupBy(F.col("item").alias("category_id")).agg(
        _distinct("session_id", precision).alias("est_sessions"))


def approx_distinct_users_per_page(actions: DataFrame, precision: int = PRECISION) -> DataFrame:
    """Estimated distinct users per page."""
    return actions.groupBy("page_id").agg(
        _distinct("user_id", precision).alias("est_users"))


def approx_session_length_quantiles(actions: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of actions per session."""
    q = F.percentile_approx("action_count", [0.5, 0.9, 0.99], accuracy)
    return session_lengths(actions).agg(q.alias("_q")).select(
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


__all__ = ["approx_top_categories", "approx_distinct_sessions_per_category",
           "approx_distinct_users_per_page", "approx_session_length_quantiles"]
