"""A ten-line action log written by hand to exercise the counting rules.

The lines are made up for the tests. Line by line:
1 a search (ignored by category counts, counted by page counts);
3 an off-path page between pages 2 and 3; 4 a repeated id in an order list;
5 a trailing comma in a pay list and a row out of time order;
6, 7 click beats order, order beats pay; 8 a one-row session;
9, 10 a self-loop across midnight.
"""

GOLDEN_LINES = [
    "2024-01-01_1_s1_1_2024-01-01 10:00:00_phone_-1_-1_null_null_null_null_1",
    "2024-01-01_1_s1_2_2024-01-01 10:00:05_null_1_11_null_null_null_null_1",
    "2024-01-01_1_s1_9_2024-01-01 10:00:10_null_1_12_null_null_null_null_1",
    "2024-01-01_1_s1_3_2024-01-01 10:00:15_null_-1_-1_1,2,2_11,21,22_null_null_1",
    "2024-01-01_2_s2_3_2024-01-01 11:00:10_null_-1_-1_null_null_2,3,_21,31_2",
    "2024-01-01_2_s2_1_2024-01-01 11:00:00_null_2_21_3_31_null_null_2",
    "2024-01-01_2_s2_2_2024-01-01 11:00:05_null_-1_-1_3_31_1_11_2",
    "2024-01-01_3_s3_1_2024-01-01 12:00:00_null_1_11_null_null_null_null_3",
    "2024-01-01_4_s4_2_2024-01-01 23:59:59_null_2_21_null_null_null_null_3",
    "2024-01-02_4_s4_2_2024-01-02 00:00:01_null_-1_-1_null_null_null_null_3",
]


def golden_actions(spark):
    """The golden log parsed, with action_seq = line number."""
    from pyspark.sql import functions as F

    from conftest import line_rows
    from visitflow.schema import ACTION_COLUMNS
    from visitflow.sources.logparse import parse_log_lines_strict

    parsed = parse_log_lines_strict(line_rows(spark, GOLDEN_LINES))
    return parsed.withColumn("action_seq", F.col("line_no")).select(*ACTION_COLUMNS)
