"""Session order: numbering each session's actions and pairing each action
with the next one.

Session order sorts a session's rows by ``action_time`` as text, ties broken
by a tie-break column list (``action_seq`` for the typed log, the line's
``source_file`` and ``line_no`` for parsed raw lines). Every kind of action
and every delivered copy takes part.

Skew. One automated client can own a large share of all rows in a single
session, so a plain window partitioned by ``session_id`` would sort that
session in one task. Both operators here work in two levels instead:

1. a window partitioned by session and the first characters of ``action_time``,
   by default ten minutes, orders the rows that share them; these groups are
   small and spread over all tasks;
2. a window partitioned by ``session_id`` runs over one row per such group.
   Its size per session is bounded by the ten-minute slots the session spans
   (144 per day), not by its number of rows.

The group rows come out of the first window already hashed on session and
slot, so joining them back needs no new shuffle of
the full rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SESSION = "session_id"
TIME = "action_time"
#: The part of action_time that rows of a group share.
SLOT = "_slot"

#: Its length in characters; "yyyy-MM-dd HH:m" is ten minutes.
SLOT_CHARS = 15

DEFAULT_TIEBREAK = ("action_seq",)


def _unique(names: Sequence[str]) -> list[str]:
    seen: list[str] = []
    for n in names:
        if n not in seen:
            seen.append(n)
    return seen


def _slot_groups(actions: DataFrame, carry: Sequence[str], tiebreak: Sequence[str],
                 slot_chars: int = SLOT_CHARS) -> DataFrame:
    """Rows with their position inside their group of one session and time slot.

    Adds: _pos (1-based position in the group), _last (last row of the group),
    _next_<c> (the next row's carried value inside the group) and
    _first_<c> (the group's first row's carried value).
    """
    cols = _unique([SESSION, TIME, *tiebreak, *carry])
    # Carried columns join the order (they only reorder identical copies) and
    # the key columns are filtered alike in every use, so every branch built
    # on these rows reads the same columns and Spark reuses one shuffle.
    order = _unique([TIME, *tiebreak, *carry])
    w = Window.partitionBy(SESSION, SLOT).orderBy(*order)
    keyed = actions.where(F.col(SESSION).isNotNull() & F.col(TIME).isNotNull())
    slot = F.substring(TIME, 1, slot_chars).alias(SLOT)
    return keyed.select(*cols, slot).select(
        *cols, SLOT,
        F.row_number().over(w).alias("_pos"),
        F.lead(F.lit(1)).over(w).isNull().alias("_last"),
        *[F.lead(c).over(w).alias(f"_next_{c}") for c in carry],
        *[F.first(c).over(w).alias(f"_first_{c}") for c in carry],
    )


def successor_pairs(
    actions: DataFrame,
    carry: Sequence[str] = ("page_id",),
    tiebreak: Sequence[str] = DEFAULT_TIEBREAK,
    keep_last: bool = False,
) -> DataFrame:
    """Each action paired with the next action of its session.

    Columns: session_id, from_<c> and to_<c> for each carried column c, and
    has_next. A session of n rows gives n-1 pairs; with ``keep_last`` its
    final row is returned too, with has_next false and to_<c> NULL, which
    lets callers count all rows of a page from the same scan.
    """
    carry = list(carry)
    ranked = _slot_groups(actions, carry, tiebreak)

    inside = ranked.where(~F.col("_last")).select(
        SESSION,
        *[F.col(c).alias(f"from_{c}") for c in carry],
        *[F.col(f"_next_{c}").alias(f"to_{c}") for c in carry],
        F.lit(True).alias("has_next"),
    )

    w = Window.partitionBy(SESSION).orderBy(SLOT)
    groups = ranked.where(F.col("_last")).select(
        SESSION, SLOT, *carry, *[f"_first_{c}" for c in carry])
    across = groups.select(
        SESSION,
        *[F.col(c).alias(f"from_{c}") for c in carry],
        *[F.lead(f"_first_{c}").over(w).alias(f"to_{c}") for c in carry],
        F.lead(F.lit(1)).over(w).isNotNull().alias("has_next"),
    )
    if not keep_last:
        across = across.where(F.col("has_next"))
    return inside.unionByName(across)


def session_entries(
    actions: DataFrame,
    carry: Sequence[str] = ("page_id",),
    tiebreak: Sequence[str] = DEFAULT_TIEBREAK,
) -> DataFrame:
    """The first action of every session: session_id and its carried columns.

    The first action is the first row of the session's earliest slot,
    found over one row per slot.
    """
    carry = list(carry)
    ranked = _slot_groups(actions, carry, tiebreak)
    w = Window.partitionBy(SESSION).orderBy(SLOT)
    firsts = ranked.where(F.col("_last")).select(
        SESSION, *[F.col(f"_first_{c}").alias(c) for c in carry],
        F.lag(F.lit(1)).over(w).isNull().alias("_entry"))
    return firsts.where(F.col("_entry")).drop("_entry")


def session_steps(
    actions: DataFrame,
    carry: Sequence[str] = ("action_seq", "page_id"),
    tiebreak: Sequence[str] = DEFAULT_TIEBREAK,
    keep: Column | None = None,
) -> DataFrame:
    """Every row with ``step``, its 1-based position in its session's order.

    Steps run 1..n without gaps; the copies of a repeated row hold
    consecutive steps. Columns: session_id, action_time, the carried
    columns and step. ``keep``, a condition on the carried columns, returns
    only the rows that satisfy it; steps still count every row.
    """
    carry = list(carry)
    ranked = _slot_groups(actions, carry, tiebreak)
    w = Window.partitionBy(SESSION).orderBy(SLOT).rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranked.where(F.col("_last")).select(
        SESSION, SLOT,
        F.coalesce(F.sum("_pos").over(w), F.lit(0)).alias("_offset"),
    )
    cols = _unique([SESSION, TIME, *carry])
    if keep is not None:
        ranked = ranked.where(keep)
    return ranked.join(offsets, [SESSION, SLOT]).select(
        *cols, (F.col("_offset") + F.col("_pos")).cast("bigint").alias("step"))


def session_sequence(actions: DataFrame) -> DataFrame:
    """session_id, step, action_seq, page_id, action_time for every row."""
    return session_steps(actions, carry=("action_seq", "page_id")).select(
        SESSION, "step", "action_seq", "page_id", TIME)


def page_transitions(actions: DataFrame) -> DataFrame:
    """session_id, from_seq, from_page, to_seq, to_page for every action with a successor."""
    pairs = successor_pairs(actions, carry=("action_seq", "page_id"))
    return pairs.select(
        SESSION,
        F.col("from_action_seq").alias("from_seq"),
        F.col("from_page_id").alias("from_page"),
        F.col("to_action_seq").alias("to_seq"),
        F.col("to_page_id").alias("to_page"),
    )


def session_page_sequences(actions: DataFrame, chunk_steps: int = 1000) -> DataFrame:
    """Each session's pages in session order as one list, with its length.

    The list of a session is one value, so it holds every row of the
    session. It is assembled from the bounded chunks of
    ``session_page_sequence_chunks``: rows are gathered into sorted lists of
    at most ``chunk_steps`` pages in parallel, and only one entry per chunk
    reaches the final gather of a session.
    """
    chunks = session_page_sequence_chunks(actions, chunk_steps)
    gathered = chunks.groupBy(SESSION).agg(
        F.sort_array(F.collect_list(F.struct("first_step", "pages"))).alias("_c"))
    pages = F.flatten(F.transform("_c", lambda c: c["pages"]))
    return gathered.select(SESSION, pages.alias("pages"), F.size(pages).cast("bigint").alias("action_count"))


def session_page_sequence_chunks(actions: DataFrame, chunk_steps: int = 1000) -> DataFrame:
    """Each session's pages in session order, cut into lists of at most ``chunk_steps``.

    One row per (session_id, first_step): pages holds the page_id of steps
    first_step .. first_step + len(pages) - 1. Very long sessions stay whole
    across their rows while every row stays bounded.
    """
    steps = session_steps(actions, carry=("page_id",))
    chunk = F.floor((F.col("step") - 1) / F.lit(chunk_steps)).cast("bigint")
    return steps.groupBy(SESSION, chunk.alias("_chunk")).agg(
        F.sort_array(F.collect_list(F.struct("step", "page_id"))).alias("_s")
    ).select(
        SESSION,
        (F.col("_chunk") * F.lit(chunk_steps) + 1).alias("first_step"),
        F.transform("_s", lambda e: e["page_id"]).alias("pages"),
    )
