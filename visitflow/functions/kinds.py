"""The kind of one action: click, order, pay or other.

An action has exactly one kind, decided by the first present field in the
order click category, order category list, pay category list. A click that
also carries an order list is a click; a row with both an order and a pay
list is an order; searches and plain page views are 'other'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitflow.functions.markers import id_present, text_present

CLICK = "click"
ORDER = "order"
PAY = "pay"
OTHER = "other"


def action_kind(
    click_category: str = "click_category_id",
    order_categories: str = "order_category_ids",
    pay_categories: str = "pay_category_ids",
) -> Column:
    return (
        F.when(id_present(click_category), F.lit(CLICK))
        .when(text_present(order_categories), F.lit(ORDER))
        .when(text_present(pay_categories), F.lit(PAY))
        .otherwise(F.lit(OTHER))
    )
