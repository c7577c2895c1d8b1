"""Product metrics and rankings, counted by the category metrics' rules.

The kind of an action is decided by its category columns (click, else order,
else pay). A click counts its click_product_id unless that is absent; an
order or pay counts each item of its product list, as untrimmed text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.functions.markers import id_present
from visitflow.operators.actions import category_items
from visitflow.operators.categories import METRIC_ORDER, _metric_aggs, rank_top


def product_metrics(actions: DataFrame) -> DataFrame:
    """product_id (text), click_count, order_count, pay_count."""
    items = category_items(actions, keep=(), click_col="click_product_id",
                           order_col="order_product_ids", pay_col="pay_product_ids")
    return items.groupBy(F.col("item").alias("product_id")).agg(*_metric_aggs())


def top_products(actions: DataFrame, n: int = 10) -> DataFrame:
    """The n leading products by clicks, orders, pays, then product id text."""
    return rank_top(product_metrics(actions), "product_id", n).select(
        "product_id", *METRIC_ORDER, "rank")


def top_clicked_products_per_category(actions: DataFrame, m: int = 5) -> DataFrame:
    """For every clicked category, the m products clicked most within it."""
    clicks = actions.where(id_present("click_category_id") & id_present("click_product_id"))
    counts = clicks.groupBy(F.col("click_category_id").alias("category_id"),
                            F.col("click_product_id").alias("product_id")).agg(
        F.count(F.lit(1)).alias("click_count"))
    w = Window.partitionBy("category_id").orderBy(F.desc("click_count"), F.asc("product_id"))
    return counts.withColumn("rank", F.row_number().over(w).cast("bigint")).where(
        F.col("rank") <= m)
