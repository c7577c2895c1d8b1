"""Page counts, page transitions and conversion along page paths.

Conversion of a step a->b is the number of transitions a->b divided by all
actions on page a, session-final ones included; each step stands alone (no
cumulative funnel). Transitions are formed over whole sessions before any
page filter, so an off-path page between two path pages breaks the step.

Everything is computed from one scan: ``successor_pairs(keep_last=True)``
returns every row with its successor (or none for a session's last row), so
the per-page denominator is the sum of a page's pair counts. The pair counts
are aggregated map-side to at most (pages x pages) rows before any shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.functions.formats import flow_label, rate_pct
from visitflow.operators.sequence import session_entries, session_steps, successor_pairs

DEFAULT_PATH = (1, 2, 3, 4, 5, 6, 7)


def page_counts(actions: DataFrame) -> DataFrame:
    """page_id, action_count: all rows per page, every kind and copy."""
    return actions.groupBy("page_id").agg(F.count(F.lit(1)).alias("action_count"))


def _pair_stats(actions: DataFrame, by: Sequence[str] = (), tiebreak: Sequence[str] = ("action_seq",),
                from_pages: DataFrame | None = None) -> DataFrame:
    """Transition counts per (by, from_page, to_page) with the from page's row count.

    ``by`` are columns of the source action (e.g. date). ``from_pages``, a
    one-column (page_id) DataFrame of bounded size, limits the source pages.
    """
    by = list(by)
    pairs = successor_pairs(actions, carry=["page_id", *by], tiebreak=tiebreak, keep_last=True)
    if from_pages is not None:
        pairs = pairs.join(F.broadcast(from_pages), F.col("from_page_id") == from_pages["page_id"],
                           "left_semi")
    keys = [F.col(f"from_{c}").alias(c) for c in by]
    counts = pairs.groupBy(
        *keys, F.col("from_page_id").alias("from_page"), F.col("to_page_id").alias("to_page"),
        "has_next",
    ).agg(F.count(F.lit(1)).alias("transition_count"))
    w = Window.partitionBy(*by, "from_page")
    return counts.withColumn("page_count", F.sum("transition_count").over(w)).where(
        F.col("has_next")).drop("has_next")


def transition_counts(actions: DataFrame) -> DataFrame:
    """from_page, to_page, transition_count over consecutive actions of sessions."""
    pairs = successor_pairs(actions, carry=["page_id"])
    return pairs.groupBy(F.col("from_page_id").alias("from_page"),
                         F.col("to_page_id").alias("to_page")).agg(
        F.count(F.lit(1)).alias("transition_count"))


def transition_rates(actions: DataFrame) -> DataFrame:
    """The whole transition matrix with each pair's share of its source page's rows."""
    stats = _pair_stats(actions)
    return stats.select("from_page", "to_page", "transition_count", "page_count",
                        (F.col("transition_count") / F.col("page_count")).alias("rate"))


def top_transitions(actions: DataFrame, n: int = 20) -> DataFrame:
    """The n most frequent transitions, ties by from_page then to_page."""
    ordering = [F.desc("transition_count"), F.asc("from_page"), F.asc("to_page")]
    return transition_counts(actions).orderBy(*ordering).limit(n).withColumn(
        "rank", F.row_number().over(Window.orderBy(*ordering)).cast("bigint"))


_PLAIN_PAGE = re.compile(r"-?[0-9]+")


def path_pages(path: Sequence[int] | str) -> list[int | None]:
    """The pages of a path given as integers or as comma-separated text.

    Text is split on ',' with empty tokens at the end dropped; tokens are not
    trimmed and name a page only when they are its id in plain decimal, so
    ' 2', '01' and '' name no page (None) and break the steps around them.
    """
    if not isinstance(path, str):
        return [int(p) for p in path]
    tokens = path.split(",")
    while tokens and tokens[-1] == "":
        tokens.pop()
    return [int(t) if _PLAIN_PAGE.fullmatch(t) and str(int(t)) == t else None for t in tokens]


def _steps(path: Sequence[int] | str) -> list[tuple[int, int]]:
    pages = path_pages(path)
    return sorted({(a, b) for a, b in zip(pages[:-1], pages[1:]) if a is not None and b is not None})


def path_edges(spark, path: Sequence[int] | str) -> DataFrame:
    """Distinct consecutive pairs of a path as (from_page, to_page) rows."""
    return spark.createDataFrame(_steps(path), "from_page bigint, to_page bigint")


def _path_sources(spark, path: Sequence[int] | str) -> DataFrame:
    """The distinct source pages of a path's steps, as page_id rows."""
    return spark.createDataFrame([(a,) for a in sorted({a for a, _ in _steps(path)})], "page_id bigint")


def _with_rates(df: DataFrame) -> DataFrame:
    rate = F.col("transition_count") / F.col("page_count")
    return df.withColumn("rate", rate).withColumn("rate_pct", rate_pct("rate")).withColumn(
        "flow", flow_label())


CONVERSION_COLUMNS = ["from_page", "to_page", "flow", "transition_count", "page_count", "rate", "rate_pct"]


def filter_path_pages(actions: DataFrame, path: Sequence[int] | str = DEFAULT_PATH) -> DataFrame:
    """Actions on the pages a path's steps start from (every page but its last position).

    These are the rows the step denominators count. Use it after pairing,
    never before: filtering first would join pages that were not adjacent.
    """
    pages = path_pages(path)
    sources = sorted({p for p in pages[:-1] if p is not None})
    return actions.where(F.col("page_id").isin(sources))


def path_transitions(transitions: DataFrame, path: Sequence[int] | str = DEFAULT_PATH) -> DataFrame:
    """Transitions (rows with from_page and to_page) that are steps of the path."""
    spark = transitions.sparkSession
    return transitions.join(F.broadcast(path_edges(spark, path)), ["from_page", "to_page"],
                            "left_semi").select(*transitions.columns)


def transitions_with_page_counts(actions: DataFrame) -> DataFrame:
    """Each transition's count next to its source page's row count."""
    return _pair_stats(actions).select("from_page", "to_page", "transition_count", "page_count")


def flow_labels(transitions: DataFrame) -> DataFrame:
    """Adds flow, the 'from->to' label of each transition row."""
    return transitions.withColumn("flow", flow_label())


def conversion_rates(counts: DataFrame) -> DataFrame:
    """Adds rate = transition_count / page_count and its percentage text rate_pct."""
    rate = F.col("transition_count") / F.col("page_count")
    return counts.withColumn("rate", rate).withColumn("rate_pct", rate_pct("rate"))


def page_conversion(actions: DataFrame, path: Sequence[int] | str = DEFAULT_PATH,
                    tiebreak: Sequence[str] = ("action_seq",)) -> DataFrame:
    """Conversion rate of each distinct step of a page path.

    ``path`` is a list of page ids or comma-separated text such as
    '1,2,3,4,5,6,7' (see ``path_pages``). One row per step seen at least
    once; unseen steps and one-page paths give no rows. The path's edge set is broadcast: its size is bounded by the
    path's length.
    """
    spark = actions.sparkSession
    edges = path_edges(spark, path)
    stats = _pair_stats(actions, tiebreak=tiebreak, from_pages=_path_sources(spark, path))
    found = stats.join(F.broadcast(edges), ["from_page", "to_page"], "left_semi")
    return _with_rates(found).select(*CONVERSION_COLUMNS)


def page_conversion_by_day(actions: DataFrame, path: Sequence[int] | str = DEFAULT_PATH) -> DataFrame:
    """Page conversion per date of the source action.

    Transitions are formed over whole sessions (across midnight) and filed
    under the date value of their source action; the denominator counts the
    from page's rows of that date.
    """
    spark = actions.sparkSession
    edges = path_edges(spark, path)
    stats = _pair_stats(actions, by=["date"], from_pages=_path_sources(spark, path))
    found = stats.join(F.broadcast(edges), ["from_page", "to_page"], "left_semi")
    return _with_rates(found).select("date", *CONVERSION_COLUMNS)


def page_conversion_by_city(actions: DataFrame, path: Sequence[int] | str = DEFAULT_PATH) -> DataFrame:
    """Page conversion per city of the source action, to compare markets.

    Transitions are formed over whole sessions and filed under the city of
    their source action; the denominator counts the from page's rows of that
    city. Rows without a city are left out of both.
    """
    spark = actions.sparkSession
    edges = path_edges(spark, path)
    stats = _pair_stats(actions, by=["city_id"], from_pages=_path_sources(spark, path))
    found = stats.where(F.col("city_id").isNotNull()).join(
        F.broadcast(edges), ["from_page", "to_page"], "left_semi")
    return _with_rates(found).select("city_id", *CONVERSION_COLUMNS)


def parse_path_edges(paths: DataFrame, path_col: str = "path", id_col: str = "path_id") -> DataFrame:
    """Distinct consecutive edges of each path text: id, from_page, to_page.

    The text is split on ',' with empty tokens at the end dropped; tokens are
    not trimmed and match a page only when they are its id in plain decimal,
    so ' 2', '01' and '' match nothing. Null and one-token paths give no edges.
    """
    tokens = F.split(F.regexp_replace(F.col(path_col), r",+\z", ""), ",")
    n = F.size(tokens)
    pairs = F.arrays_zip(F.slice(tokens, 1, n - 1).alias("a"), F.slice(tokens, 2, n - 1).alias("b"))

    def page(tok):
        num = tok.try_cast("bigint")
        return F.when(num.cast("string") == tok, num)

    edges = paths.where(F.col(path_col).isNotNull() & (n >= 2)).select(
        id_col, F.explode(pairs).alias("_e"))
    return edges.select(
        id_col,
        page(F.col("_e")["a"]).alias("from_page"),
        page(F.col("_e")["b"]).alias("to_page"),
    ).where(F.col("from_page").isNotNull() & F.col("to_page").isNotNull()).distinct()


def page_conversion_all_paths(actions: DataFrame, paths: DataFrame) -> DataFrame:
    """Page conversion of every defined path in one run.

    Transition statistics are computed once for all pages and then joined to
    the edges of all paths; the edge table is a dimension whose size is
    checked at run time by adaptive execution before it is broadcast.
    """
    edges = parse_path_edges(paths)
    stats = _pair_stats(actions)
    found = edges.join(stats, ["from_page", "to_page"])
    return _with_rates(found).select("path_id", *CONVERSION_COLUMNS)


def sessions_completing_path(actions: DataFrame, path: Sequence[int] = DEFAULT_PATH) -> DataFrame:
    """Sessions that walk the whole path as consecutive actions.

    A completion starts at step s when steps s..s+k-1 are on the path's k
    pages in order. Every row on a path page proposes the start positions it
    would fit (step minus its index in the path); a start is complete when
    all k indexes propose it. Overlapping completions count.
    Columns: session_id, completions, first_time (time of the earliest
    completion's first action).
    """
    spark = actions.sparkSession
    pages = [int(p) for p in path]
    k = len(pages)
    # one candidate per (row, index) whose page matches; a row sits at one
    # step, so each (start, index) is proposed at most once
    index = spark.createDataFrame(list(enumerate(pages)), "_j int, _page bigint")
    steps = session_steps(actions, carry=("page_id",), keep=F.col("page_id").isin(sorted(set(pages))))
    candidates = steps.join(F.broadcast(index), F.col("page_id") == F.col("_page")).select(
        "session_id", (F.col("step") - F.col("_j")).alias("_start"), "_j", "action_time")
    starts = candidates.groupBy("session_id", "_start").agg(
        F.count(F.lit(1)).alias("_matched"),
        F.min(F.when(F.col("_j") == 0, F.col("action_time"))).alias("_t0"),
    ).where(F.col("_matched") == F.lit(k))
    return starts.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("completions"),
        F.min_by("_t0", "_start").alias("first_time"),
    )


def entry_exit_pages(actions: DataFrame) -> DataFrame:
    """Per page: action_count, sessions entering and leaving on it, exit_rate.

    Exits are the rows without a successor and page counts all rows, both
    from the successor pairs; entries are the first rows of the sessions'
    earliest seconds. Both come from the same shuffle of the rows.
    """
    pairs = successor_pairs(actions, carry=["page_id"], keep_last=True)
    per_page = pairs.groupBy(F.col("from_page_id").alias("page_id")).agg(
        F.count(F.lit(1)).alias("action_count"),
        F.count_if(~F.col("has_next")).alias("exits"),
    )
    entries = session_entries(actions, carry=["page_id"]).groupBy("page_id").agg(
        F.count(F.lit(1)).alias("entries"))
    return per_page.join(entries, "page_id", "left").select(
        "page_id", "action_count",
        F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
        F.col("exits").cast("bigint").alias("exits"),
        (F.col("exits") / F.col("action_count")).alias("exit_rate"),
    )
