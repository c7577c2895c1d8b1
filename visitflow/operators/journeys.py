"""What happens along a session: time spent on pages and paths to an order."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitflow.functions.kinds import ORDER, action_kind
from visitflow.operators.sequence import SESSION, session_entries, session_steps, successor_pairs

#: Steps of a session that are looked at together.
RUN_STEPS = 1000

#: Pages that a site may have for their contributions to be worked out.
MOST_PAGES = 3000


def _seconds(time: str) -> Column:
    """A time of the log, which is UTC, as seconds since 1970."""
    return F.concat(time, F.lit("Z")).cast("timestamp").cast("bigint")


def time_on_page(actions: DataFrame) -> DataFrame:
    """Per page, the seconds until the next action of the session: mean and exact median.

    Copies of an action count once; a session's last action has no time. Equal
    times on a page are counted before anything is gathered per page.
    """
    once = actions.select(SESSION, "action_time", "action_seq", "page_id").distinct()
    pairs = successor_pairs(once, carry=("page_id", "action_time"))
    times = pairs.select(
        F.col("from_page_id").alias("page_id"),
        (_seconds("to_action_time") - _seconds("from_action_time")).alias("seconds"))
    counts = times.groupBy("page_id", "seconds").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("page_id").agg(
        F.sum("n").alias("timed_actions"),
        (F.sum(F.col("seconds") * F.col("n")) / F.sum("n")).alias("mean_seconds"),
        F.percentile("seconds", F.lit(0.5), F.col("n")).alias("median_seconds"))


def session_walks(actions: DataFrame, length: int) -> DataFrame:
    """Every run of ``length`` consecutive rows of a session: path and ordered.

    path joins the pages by '->'; ordered tells whether the last row is an
    order. A long session is cut into runs of steps that overlap by what a
    walk needs, so its rows are spread over many tasks.
    """
    ordered = (action_kind() == ORDER).alias("ordered")
    marked = actions.select(SESSION, "action_time", "action_seq", "page_id", ordered)
    steps = session_steps(marked, carry=("action_seq", "page_id", "ordered"))
    run = F.floor((F.col("step") - 1) / F.lit(RUN_STEPS))
    begins = (F.col("step") - 1) % RUN_STEPS < length - 1
    runs = F.when(begins & (run > 0), F.array(run, run - 1)).otherwise(F.array(run))
    placed = steps.select(SESSION, "step", "page_id", "ordered", run.alias("own"),
                          F.explode(runs).alias("run"))
    w = Window.partitionBy(SESSION, "run").orderBy("step")
    ahead = lambda c, n: F.lead(c, n).over(w) if n else F.col(c)
    walks = placed.select(
        F.concat_ws("->", *[ahead("page_id", n) for n in range(length)]).alias("path"),
        ahead("ordered", length - 1).alias("ordered"), "own", "run")
    return walks.where((F.col("own") == F.col("run")) & F.col("ordered").isNotNull()).select(
        "path", "ordered")


def session_conversion_paths(actions: DataFrame, length: int = 3, n: int = 20) -> DataFrame:
    """The n page paths that most often end in an order, and how often each does."""
    counts = session_walks(actions, length).groupBy("path").agg(
        F.count_if("ordered").alias("order_count"), F.count(F.lit(1)).alias("path_count"))
    best = [F.desc("order_count"), F.asc("path")]
    return counts.where(F.col("order_count") > 0).orderBy(*best).limit(n).select(
        "path", "order_count", "path_count",
        (F.col("order_count") / F.col("path_count")).alias("order_rate"),
        F.row_number().over(Window.orderBy(*best)).cast("bigint").alias("rank"))


def visit_moves(actions: DataFrame) -> DataFrame:
    """from_page, to_page, end, n: the moves of all visits, counted.

    A visit is a session up to its first order. from_page is null for a
    visit's start; end is 'order' or 'exit' for its last page, else null.
    Copies of an action count once.
    """
    once = actions.select(SESSION, "action_time", "action_seq", "page_id",
                          (action_kind() == ORDER).alias("ordered")).distinct()
    first = once.where("ordered").groupBy(F.col(SESSION).alias("of_session")).agg(
        F.min(F.struct("action_time", "action_seq")).alias("first_order"))
    pairs = successor_pairs(once, carry=("page_id", "ordered", "action_time", "action_seq"), keep_last=True)
    at = F.struct(F.col("from_action_time").alias("action_time"), F.col("from_action_seq").alias("action_seq"))
    steps = pairs.join(first, F.col(SESSION) == F.col("of_session"), "left").where(
        F.col("first_order").isNull() | (at <= F.col("first_order")))
    end = F.when(F.col("from_ordered"), "order").when(~F.col("has_next"), "exit")
    moves = steps.select(F.col("from_page_id").alias("from_page"),
                         F.when(end.isNull(), F.col("to_page_id")).alias("to_page"), end.alias("end"))
    starts = session_entries(once).select(
        F.lit(None).cast("bigint").alias("from_page"), F.col("page_id").alias("to_page"),
        F.lit(None).cast("string").alias("end"))
    return moves.union(starts).groupBy("from_page", "to_page", "end").agg(F.count(F.lit(1)).alias("n"))


def page_order_contribution(actions: DataFrame) -> DataFrame:
    """How likely an order is from each page, and what share of orders the page brings.

    Columns: page_id, order_chance, contribution (the share of orders that
    would be lost if every move to the page ended the visit; null if nobody
    orders). Visits are taken as a chain in which only the present page tells
    what comes next. The moves are counted over the whole log; what is solved
    for is a matrix of the site's pages, MOST_PAGES at most.
    """
    moves = visit_moves(actions).limit(MOST_PAGES ** 2 + 1).toArrow().to_pylist()
    pages = sorted({m["from_page"] for m in moves} - {None})
    if len(pages) > MOST_PAGES or len(moves) > MOST_PAGES ** 2:
        raise ValueError(f"more than {MOST_PAGES} pages")
    place = {page: i for i, page in enumerate([*pages, None])}  # the start comes last
    steps, order = np.zeros((len(place), len(place))), np.zeros(len(place))
    total = np.zeros(len(place))
    for move in moves:
        total[place[move["from_page"]]] += move["n"]
        if move["end"] is None:
            steps[place[move["from_page"]], place[move["to_page"]]] += move["n"]
        elif move["end"] == "order":
            order[place[move["from_page"]]] += move["n"]
    total = np.maximum(total, 1)
    visits = np.linalg.inv(np.eye(len(place)) - steps / total[:, None])  # expected, from each page to each
    chance = visits @ (order / total)
    reached = visits[-1] / np.diag(visits)  # whether a visit ever comes to the page
    brought = reached * chance / chance[-1] if chance[-1] else [None] * len(place)
    rows = [(page, float(chance[i]), None if brought[i] is None else float(brought[i]))
            for i, page in enumerate(pages)]
    return actions.sparkSession.createDataFrame(
        rows, "page_id bigint, order_chance double, contribution double")
