"""Column expressions shared by the operators.

Each helper returns a ``pyspark.sql.Column`` built only from Spark SQL
functions, so it stays inside whole-stage code generation.
"""

from visitflow.functions.kinds import CLICK, ORDER, OTHER, PAY, action_kind
from visitflow.functions.lists import list_items
from visitflow.functions.markers import (
    decode_id,
    decode_text,
    id_present,
    text_present,
)
from visitflow.functions.numbers import strict_long, strict_long_valid
from visitflow.functions.formats import flow_label, rate_pct
from visitflow.functions.text import normalize_keyword

__all__ = [
    "CLICK", "ORDER", "PAY", "OTHER", "action_kind", "list_items",
    "decode_id", "decode_text", "id_present", "text_present",
    "strict_long", "strict_long_valid", "flow_label", "rate_pct",
    "normalize_keyword",
]
