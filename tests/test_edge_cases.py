"""Counting and ordering rules on small hand-built action rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from conftest import action_rows
from visitflow.operators.actions import clicks_in_categories, decode_sentinels, explode_category_actions
from visitflow.operators.categories import category_metrics, top_categories
from visitflow.operators.paths import page_conversion, parse_path_edges
from visitflow.operators.sequence import page_transitions, session_sequence
from visitflow.operators.sessions import top_category_sessions, top_sessions_per_category


def act(seq, session="s", page=1, time="2024-01-01 00:00:00", click=-1, orders="null", pays="null",
        keyword="null", city=1, date="2024-01-01", user=1):
    """One action row; values are made up for the tests."""
    return (date, user, session, page, time, keyword, click, click * 10 if click != -1 else -1,
            orders, "null", pays, "null", city, seq)


def test_click_zero_and_minus_two_are_categories(spark):
    df = action_rows(spark, [act(1, click=0), act(2, click=-2), act(3, click=-1)])
    got = {r["category_id"]: r["click_count"] for r in category_metrics(df).collect()}
    assert got == {"0": 1, "-2": 1}


def test_list_items_and_repeats(spark):
    df = action_rows(spark, [act(1, orders="1,,2"), act(2, orders=",1"), act(3, orders=","),
                             act(4, orders=""), act(5, pays="01,1"), act(6, orders="7,7")])
    got = sorted((r["action_seq"], r["category_id"], r["action"]) for r in explode_category_actions(df).collect())
    assert got == [(1, "", "order"), (1, "1", "order"), (1, "2", "order"),
                   (2, "", "order"), (2, "1", "order"), (4, "", "order"),
                   (5, "01", "pay"), (5, "1", "pay"), (6, "7", "order"), (6, "7", "order")]


def test_tie_order_is_by_category_text(spark):
    df = action_rows(spark, [act(i, click=c) for i, c in enumerate(range(1, 12))])
    assert [r["category_id"] for r in top_categories(df).collect()] == \
        ["1", "10", "11", "2", "3", "4", "5", "6", "7", "8"]


def test_non_numeric_top_category_fails_session_query(spark):
    df = action_rows(spark, [act(1, orders="abc"), act(2, orders="abc")])
    with pytest.raises((PySparkException, CapturedException)):
        top_category_sessions(df).collect()


def test_leading_zero_category_reads_as_number(spark):
    df = action_rows(spark, [act(1, orders="07"), act(2, orders="07"), act(3, click=7, session="a")])
    rows = [tuple(r) for r in top_category_sessions(df).collect()]
    assert (7, "a", 1, 1) in rows


def test_minus_one_in_category_set_matches_nothing(spark):
    df = action_rows(spark, [act(1, click=-1), act(2, click=3)])
    got = clicks_in_categories(df, ["-1", "3"]).collect()
    assert [r["action_seq"] for r in got] == [2]


def test_twelve_tied_sessions_keep_first_ten_by_id(spark):
    df = action_rows(spark, [act(i, session=f"s{i:02d}", click=5) for i in range(12)])
    got = [r["session_id"] for r in top_sessions_per_category(df).orderBy("rank").collect()]
    assert got == [f"s{i:02d}" for i in range(10)]


def test_same_second_ordered_by_seq(spark):
    df = action_rows(spark, [act(9, page=2), act(3, page=1), act(5, page=3, time="2023-12-31 23:59:59")])
    steps = [(r["step"], r["action_seq"]) for r in session_sequence(df).orderBy("step").collect()]
    assert steps == [(1, 5), (2, 3), (3, 9)]


def test_repeated_rows_take_part_and_self_loops_count(spark):
    row = act(1, page=4)
    df = action_rows(spark, [row, row, act(2, page=4, time="2024-01-01 00:00:01")])
    pairs = sorted((r["from_page"], r["to_page"]) for r in page_transitions(df).collect())
    assert pairs == [(4, 4), (4, 4)]


def test_path_edges_single_page_and_repeats(spark):
    rows = [act(i, page=p, time=f"2024-01-01 00:00:{i:02d}") for i, p in enumerate([1, 2, 1, 2])]
    df = action_rows(spark, rows)
    assert page_conversion(df, [1]).count() == 0
    got = sorted(tuple(r)[:5] for r in page_conversion(df, [1, 2, 1, 2]).collect())
    assert got == [(1, 2, "1->2", 2, 2), (2, 1, "2->1", 1, 2)]


def test_path_text_tokens(spark):
    paths = spark.createDataFrame(
        [(1, "1, 2,3"), (2, "01,02"), (3, "4,,5,6"), (4, "2,3,4,"), (5, None), (6, "6"), (7, ""),
         (8, "5,5,6"), (9, "1,2,1,2")], "path_id bigint, path string")
    got = sorted(tuple(r) for r in parse_path_edges(paths).collect())
    # ' 2' matches no page, so path 1 keeps no edge; '' breaks path 3 before 5->6
    assert got == [(3, 5, 6), (4, 2, 3), (4, 3, 4), (8, 5, 5), (8, 5, 6), (9, 1, 2), (9, 2, 1)]


def test_decode_sentinels_is_idempotent(spark):
    df = action_rows(spark, [act(1, keyword="NULL"), act(2, keyword="null", click=0), act(3, keyword=" null")])
    once = decode_sentinels(df)
    assert Counter(once.collect()) == Counter(decode_sentinels(once).collect())
    got = {r["action_seq"]: (r["search_keyword"], r["click_category_id"]) for r in once.collect()}
    assert got == {1: ("NULL", None), 2: (None, 0), 3: (" null", None)}


def test_empty_input_keeps_schema(spark):
    df = action_rows(spark, [])
    assert top_categories(df).count() == 0
    assert page_conversion(df).columns == ["from_page", "to_page", "flow", "transition_count",
                                          "page_count", "rate", "rate_pct"]
    assert page_conversion(df).count() == 0


def test_path_text_matches_path_list(spark):
    rows = [act(i, page=p, time=f"2024-01-01 00:00:{i:02d}") for i, p in enumerate([1, 2, 3, 4, 2, 3])]
    df = action_rows(spark, rows)
    assert sorted(page_conversion(df, "1,2,3,4,").collect()) == sorted(page_conversion(df, [1, 2, 3, 4]).collect())
    # ' 2' names no page, so only the step 3->4 is left
    assert [r["flow"] for r in page_conversion(df, "1, 2,3,4").collect()] == ["3->4"]


def test_late_log_files(spark):
    from pyspark.sql import functions as F

    from visitflow.operators.quality import late_log_files

    # Made-up landing manifest of one collector plus another collector.
    rows = [
        ("f1", "c1", "2024-01-01 00:00:00", "2024-01-01 09:00:00"),   # late: f2 opened later, landed earlier
        ("f1", "c1", "2024-01-01 00:00:00", "2024-01-02 09:00:00"),   # second announcement
        ("f2", "c1", "2024-01-01 06:00:00", "2024-01-01 08:00:00"),
        ("f3", "c1", "2024-01-01 06:00:00", "2024-01-01 07:00:00"),   # same opening as f2: not later
        ("f4", "c2", "2024-01-01 12:00:00", "2024-01-01 01:00:00"),   # other collector
    ]
    manifest = spark.createDataFrame(rows, "source_file string, collector string, o string, l string").select(
        "source_file", "collector", F.to_timestamp("o").alias("opened_at"), F.to_timestamp("l").alias("landed_at"))
    got = [(r["source_file"], r["announcements"]) for r in late_log_files(manifest).collect()]
    assert got == [("f1", 2)]


def test_top_sessions_of_one_category(spark):
    from visitflow.operators.sessions import top_sessions_of_category

    df = action_rows(spark, [act(1, click=5, session="a"), act(2, click=5, session="a"),
                             act(3, click=5, session="b"), act(4, click=-1, session="c")])
    assert [tuple(r) for r in top_sessions_of_category(df, 5).collect()] == [("a", 2, 1), ("b", 1, 2)]
    assert top_sessions_of_category(df, -1).count() == 0
    ids = spark.createDataFrame([(5,), (6,)], "category_id bigint")
    assert top_sessions_of_category(df, ids.limit(1)).count() == 2
    with pytest.raises(PySparkException, match="takes one category"):
        top_sessions_of_category(df, ids).collect()
