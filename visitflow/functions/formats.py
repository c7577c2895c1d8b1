"""Labels and rendered numbers of conversion reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flow_label(from_page: str | Column = "from_page", to_page: str | Column = "to_page") -> Column:
    """'from->to', e.g. '1->2'."""
    return F.concat_ws("->", F.col(from_page) if isinstance(from_page, str) else from_page,
                       F.col(to_page) if isinstance(to_page, str) else to_page)


def rate_pct(rate: str | Column = "rate") -> Column:
    """A rate as a percentage with two decimals, rounded half-even, no leading zero.

    0.005 -> '.50%', 1/32 -> '3.12%', 3/32 -> '9.38%', 1.0 -> '100.00%'.
    Rendered with the pattern '.00%' in a fixed US locale, so the decimal
    separator is always '.'.
    """
    rate = F.col(rate) if isinstance(rate, str) else rate
    return F.call_function("format_number", rate, F.lit(".00%"))
