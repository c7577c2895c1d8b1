"""Column layouts of the action log and its companion tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 positional fields of one log line, in line order, with their types.
LOG_FIELDS: list[tuple[str, T.DataType]] = [
    ("date", T.StringType()),
    ("user_id", T.LongType()),
    ("session_id", T.StringType()),
    ("page_id", T.LongType()),
    ("action_time", T.StringType()),
    ("search_keyword", T.StringType()),
    ("click_category_id", T.LongType()),
    ("click_product_id", T.LongType()),
    ("order_category_ids", T.StringType()),
    ("order_product_ids", T.StringType()),
    ("pay_category_ids", T.StringType()),
    ("pay_product_ids", T.StringType()),
    ("city_id", T.LongType()),
]

LOG_COLUMNS = [name for name, _ in LOG_FIELDS]

# The typed action log: the log fields plus the collector's arrival sequence number.
ACTION_COLUMNS = LOG_COLUMNS + ["action_seq"]

ACTIONS_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in LOG_FIELDS]
    + [T.StructField("action_seq", T.LongType(), True)]
)

# Typed rows parsed from raw lines keep their origin instead of an arrival number.
PARSED_COLUMNS = LOG_COLUMNS + ["source_file", "line_no"]

PARSED_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in LOG_FIELDS]
    + [T.StructField("source_file", T.StringType(), True),
       T.StructField("line_no", T.LongType(), True)]
)

LOG_LINES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("value", T.StringType(), True),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("value", T.StringType(), True),
    T.StructField("reason", T.StringType(), True),
])

# Columns whose value -1 marks "absent".
NUMERIC_MARKER_COLUMNS = ["click_category_id", "click_product_id"]

# Columns whose exact text 'null' marks "absent".
TEXT_MARKER_COLUMNS = [
    "search_keyword",
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
]
