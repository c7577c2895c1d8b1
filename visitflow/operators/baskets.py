"""Categories that are ordered together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.functions.kinds import ORDER, action_kind
from visitflow.functions.lists import list_items


def category_association_rules(actions: DataFrame, orders_per_set: int = 1000) -> DataFrame:
    """Rules "who orders these categories also orders that one".

    A set of categories counts if at least one in ``orders_per_set`` orders
    holds all of it; it gives a rule for each member. Copies of an order count
    once, and orders with an empty list count as orders. Frequent sets are
    found by FP-growth, which shares the orders out by item.

    Columns: antecedent (items joined by ','), consequent, order_count,
    support, confidence, lift.
    """
    orders = (
        actions.where(action_kind() == ORDER).select("action_seq", "order_category_ids").distinct()
        .select(F.array_distinct(list_items("order_category_ids")).alias("items")).cache())
    total = orders.count()
    least = max(1, -(-total // orders_per_set))
    # Half an order below the bound, so that rounding cannot move it.
    share = (least - 0.5) / max(total, 1)
    model = FPGrowth(itemsCol="items", minSupport=min(share, 1.0), minConfidence=0.0).fit(orders)
    return model.associationRules.select(
        F.array_join(F.array_sort("antecedent"), ",").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * total).cast("bigint").alias("order_count"),
        "support", "confidence", "lift")
