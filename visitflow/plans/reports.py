"""Report jobs that start from the raw text log.

Both parse every line strictly first: a single invalid line fails the job
before any report is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from visitflow.operators.categories import top_categories
from visitflow.operators.paths import DEFAULT_PATH, page_conversion
from visitflow.operators.sessions import top_category_sessions
from visitflow.sources.logparse import parse_log_lines_strict
from visitflow.sources.sinks import write_report

# Ties in action_time are broken by the line's position in the landed log.
LOG_ORDER = ("source_file", "line_no")


def conversion_report(lines: DataFrame, path: Sequence[int] | str = DEFAULT_PATH) -> DataFrame:
    """Page conversion along ``path`` over strictly parsed lines."""
    return page_conversion(parse_log_lines_strict(lines), path, tiebreak=LOG_ORDER)


def conversion_report_from_log(lines: DataFrame, out_path: str,
                               path: Sequence[int] | str = DEFAULT_PATH) -> str:
    """Parse the raw log strictly, compute page conversion and write the report."""
    return write_report(conversion_report(lines, path), out_path)


def category_report_from_log(spark: SparkSession, lines: DataFrame, categories_path: str,
                             sessions_path: str, n: int = 10, m: int = 10) -> tuple[str, str]:
    """Write the top-n category report and the top-m sessions of each top category.

    The category report is written first (its job validates every line);
    the sessions job then reads the n written categories back, so the top
    list is computed once and both tables agree.
    """
    actions = parse_log_lines_strict(lines)
    write_report(top_categories(actions, n), categories_path)
    top = spark.read.parquet(categories_path)
    write_report(top_category_sessions(actions, n, m, categories=top, bounded=True), sessions_path)
    return categories_path, sessions_path
