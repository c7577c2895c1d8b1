"""Data-quality and monitoring views of the action log and its landing manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.functions.kinds import action_kind
from visitflow.functions.markers import ID_MARKER, TEXT_MARKER, id_present, text_present
from visitflow.functions.text import normalize_keyword
from visitflow.operators.sequence import successor_pairs
from visitflow.schema import ACTION_COLUMNS, NUMERIC_MARKER_COLUMNS, TEXT_MARKER_COLUMNS


def action_log_profile(actions: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: rows, true nulls, absence markers and present values.

    One scan and one global aggregate: each task emits a single row of
    counters, which are summed and then unpivoted to one row per column.
    """
    columns = list(columns or ACTION_COLUMNS)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        if c in NUMERIC_MARKER_COLUMNS:
            marker = F.count_if(F.col(c) == F.lit(ID_MARKER))
        elif c in TEXT_MARKER_COLUMNS:
            marker = F.count_if(F.col(c) == F.lit(TEXT_MARKER))
        else:
            marker = F.lit(0).cast("bigint")
        aggs.append(marker.alias(f"_m{i}"))
    totals = actions.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"),
                 F.col(f"_n{i}").alias("nulls"), F.col(f"_m{i}").alias("markers"))
        for i, c in enumerate(columns)
    ])
    return totals.select(F.inline(rows)).select(
        "column_name", "rows", "nulls", "markers",
        (F.col("rows") - F.col("nulls") - F.col("markers")).alias("present"))


def hourly_action_counts(actions: DataFrame) -> DataFrame:
    """Actions per hour ('yyyy-MM-dd HH' prefix of action_time) and kind."""
    return actions.groupBy(
        F.substring("action_time", 1, 13).alias("hour"), action_kind().alias("kind")
    ).agg(F.count(F.lit(1)).alias("action_count"))


def top_search_keywords(actions: DataFrame, n: int = 20) -> DataFrame:
    """The n most frequent normalised search terms, ties by keyword."""
    terms = actions.where(text_present("search_keyword")).select(
        normalize_keyword("search_keyword").alias("keyword")).where(F.col("keyword") != "")
    counts = terms.groupBy("keyword").agg(F.count(F.lit(1)).alias("search_count"))
    ordering = [F.desc("search_count"), F.asc("keyword")]
    return counts.orderBy(*ordering).limit(n).withColumn(
        "rank", F.row_number().over(Window.orderBy(*ordering)).cast("bigint"))


# action_seq buckets that split a session for the running maximum hold
# 2**SEQ_BUCKET_BITS consecutive sequence numbers.
SEQ_BUCKET_BITS = 20


def out_of_order_actions(actions: DataFrame, bucket_bits: int = SEQ_BUCKET_BITS) -> DataFrame:
    """Actions that arrived after a later-timed action of their session.

    max_earlier_time is the largest action_time among the session's rows
    with a smaller action_seq. It is a running maximum in arrival order,
    computed in two levels so a huge session is not held by one task: inside
    buckets of 2**bucket_bits consecutive sequence numbers, and across the
    buckets of a session from one maximum per bucket.
    """
    bucket_id = F.shiftright("action_seq", bucket_bits)
    # The same key filters on every branch let Spark reuse one shuffle of the rows.
    keyed = actions.where(F.col("session_id").isNotNull() & bucket_id.isNotNull())
    base = keyed.select("session_id", "action_seq", "action_time", bucket_id.alias("_b"))
    bucket = Window.partitionBy("session_id", "_b")
    inner_w = bucket.orderBy("action_seq").rangeBetween(Window.unboundedPreceding, -1)
    inner = base.select(
        "*",
        F.max("action_time").over(inner_w).alias("_inner"),
        F.max("action_time").over(bucket).alias("_bmax"),
        F.row_number().over(bucket.orderBy("action_seq")).alias("_rn"),
    )
    # One row per bucket, taken from the same shuffle as the rows.
    buckets = inner.where(F.col("_rn") == 1).select("session_id", "_b", "_bmax")
    prior_w = Window.partitionBy("session_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prior = buckets.select("session_id", "_b", F.max("_bmax").over(prior_w).alias("_prior"))
    joined = inner.join(prior, ["session_id", "_b"])
    earlier = F.greatest("_inner", "_prior")
    return joined.where(earlier > F.col("action_time")).select(
        "session_id", "action_seq", "action_time", earlier.alias("max_earlier_time")).distinct()


def late_log_files(log_files: DataFrame) -> DataFrame:
    """Log files that landed after a later-opened file of the same collector.

    A file's landing is its first announcement. It is late when a file of
    the same collector with a later opened_at landed earlier.
    """
    files = log_files.groupBy("source_file").agg(
        F.min("collector").alias("collector"),
        F.min("opened_at").alias("opened_at"),
        F.min("landed_at").alias("first_landed_at"),
        F.count(F.lit(1)).alias("announcements"),
    )
    slots = files.groupBy("collector", "opened_at").agg(F.min("first_landed_at").alias("_slot_first"))
    later_w = Window.partitionBy("collector").orderBy(F.desc("opened_at")).rowsBetween(
        Window.unboundedPreceding, -1)
    later = slots.select("collector", "opened_at",
                         F.min("_slot_first").over(later_w).alias("_later_first"))
    return files.join(later, ["collector", "opened_at"]).where(
        F.col("_later_first") < F.col("first_landed_at")).select(
        "source_file", "collector", "opened_at", "first_landed_at", "announcements")


def search_to_click(actions: DataFrame) -> DataFrame:
    """Per normalised search term: searches, and how many are directly followed by a click.

    A search is a row with a present keyword; its next action is taken in
    session order, so the two-level successor pairing keeps hot sessions
    spread over many tasks. Columns: keyword, searches, followed_by_click,
    click_rate.
    """
    marked = actions.select(
        "session_id", "action_time", "action_seq",
        F.when(text_present("search_keyword"), normalize_keyword("search_keyword")).alias("kw"),
        id_present("click_category_id").alias("is_click"),
    )
    pairs = successor_pairs(marked, carry=["kw", "is_click"], keep_last=True)
    searches = pairs.where(F.col("from_kw").isNotNull() & (F.col("from_kw") != ""))
    counts = searches.groupBy(F.col("from_kw").alias("keyword")).agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_if(F.col("has_next") & F.col("to_is_click")).alias("followed_by_click"),
    )
    return counts.withColumn("click_rate", F.col("followed_by_click") / F.col("searches"))
