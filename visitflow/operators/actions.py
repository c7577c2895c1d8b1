"""Row-level operators: marker decoding, action kinds, category items,
de-duplication and click filtering.

All of these are narrow (no shuffle) except ``dedupe_actions``, which
shuffles once on ``action_seq``, and ``clicks_in_categories``, which
broadcasts a category set whose size is bounded by its argument.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.functions.kinds import CLICK, ORDER, OTHER, PAY, action_kind
from visitflow.functions.lists import list_items
from visitflow.functions.markers import decode_id, decode_text, id_present, text_present
from visitflow.functions.numbers import strict_long_or_fail
from visitflow.schema import ACTION_COLUMNS, NUMERIC_MARKER_COLUMNS, TEXT_MARKER_COLUMNS


def decode_sentinels(actions: DataFrame) -> DataFrame:
    """Replace absence markers by NULL: -1 in the click ids, 'null' in text fields.

    Only the exact markers change; 'NULL', ' null', '', 0 and -2 stay values.
    Applying it twice gives the same rows.
    """
    cols = []
    for name in actions.columns:
        if name in NUMERIC_MARKER_COLUMNS:
            cols.append(decode_id(name).alias(name))
        elif name in TEXT_MARKER_COLUMNS:
            cols.append(decode_text(name).alias(name))
        else:
            cols.append(F.col(name))
    return actions.select(*cols)


def classify_actions(actions: DataFrame) -> DataFrame:
    """action_seq, session_id and kind ('click', 'order', 'pay' or 'other') per row."""
    return actions.select("action_seq", "session_id", action_kind().alias("kind"))


def category_items(
    actions: DataFrame,
    keep: Iterable[str] = ("action_seq",),
    click_col: str = "click_category_id",
    order_col: str = "order_category_ids",
    pay_col: str = "pay_category_ids",
) -> DataFrame:
    """One row per (action, item) an action touches, with the action kind.

    A click gives its click id as decimal text; an order or a pay gives every
    item of its list (see ``list_items``); other actions give nothing. The kind
    is always decided by the category columns. ``click_col``, ``order_col`` and
    ``pay_col`` choose which id is emitted, so product items reuse this rule.
    Columns: ``keep`` columns, item, action.
    """
    kind = action_kind()
    none = F.array().cast("array<string>")
    items = (
        F.when(kind == CLICK,
               F.when(id_present(click_col), F.array(F.col(click_col).cast("string"))).otherwise(none))
        .when(kind == ORDER,
              F.when(text_present(order_col), list_items(order_col)).otherwise(none))
        .when(kind == PAY,
              F.when(text_present(pay_col), list_items(pay_col)).otherwise(none))
    )
    keep = list(keep)
    return (
        actions.select(*keep, kind.alias("action"), items.alias("_items"))
        .where(F.col("action") != OTHER)
        .select(*keep, F.explode("_items").alias("item"), "action")
    )


def explode_category_actions(actions: DataFrame) -> DataFrame:
    """One row per category an action touches: action_seq, category_id, action."""
    return category_items(actions, keep=("action_seq",)).select(
        "action_seq", F.col("item").alias("category_id"), "action")


def dedupe_actions(actions: DataFrame) -> DataFrame:
    """Drop re-delivered copies: one row per action_seq.

    A re-delivered action repeats its action_seq together with all its
    values, so the distinct rows are exactly one row per action_seq; rows
    with different action_seq stay separate even when everything else
    agrees. Grouping on whole rows runs as a hash aggregation with map-side
    combining, whereas keeping "any row per action_seq" would need per-column
    buffers that fall back to a sort-based aggregation.
    """
    return actions.select(*ACTION_COLUMNS).distinct()


def parse_category_ids(categories: DataFrame, column: str = "category_id") -> DataFrame:
    """Category ids given as text, read as 64-bit integers; bad text fails the query."""
    return categories.select(strict_long_or_fail(column, "category id").alias("category_id"))


#: Longest list of category ids that is sent to every task.
BROADCAST_IDS = 10_000


def clicks_in_categories(actions: DataFrame, categories: DataFrame | Iterable[str],
                         bounded: bool = False) -> DataFrame:
    """Click rows whose click_category_id is in a set of category ids.

    ``categories`` is either a DataFrame with a text column ``category_id``
    (for example the result of ``top_categories``) or an iterable of id texts.
    Ids are read strictly as 64-bit integers ('07' is 7; 'abc' fails). The -1
    marker never matches. All columns and repeated rows are kept.

    The set is broadcast when its size is known to be small: a short list,
    or a DataFrame the caller marks ``bounded`` (such as a top-n result).
    Any other DataFrame is joined normally and adaptive execution broadcasts
    it only after measuring it.
    """
    spark = actions.sparkSession
    if not isinstance(categories, DataFrame):
        categories = [str(c) for c in categories]
        rows = spark.createDataFrame([(c,) for c in categories], "category_id string")
        bounded = len(categories) <= BROADCAST_IDS
        categories = rows
    ids = parse_category_ids(categories).distinct()
    return actions.where(id_present("click_category_id")).join(
        F.broadcast(ids) if bounded else ids,
        F.col("click_category_id") == ids["category_id"], "left_semi")
