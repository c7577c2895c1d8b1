"""The three core reports over the hand-written golden log."""

from __future__ import annotations

from golden import GOLDEN_LINES, golden_actions
from conftest import line_rows

from visitflow.operators.categories import top_categories
from visitflow.operators.paths import page_conversion
from visitflow.operators.sessions import category_session_lists, top_category_sessions
from visitflow.plans.reports import conversion_report


def test_top_categories(spark):
    rows = [tuple(r) for r in top_categories(golden_actions(spark)).collect()]
    assert rows == [("1", 3, 1, 0, 1), ("2", 2, 2, 1, 2), ("3", 0, 1, 1, 3)]


def test_top_category_sessions(spark):
    rows = sorted(tuple(r) for r in top_category_sessions(golden_actions(spark)).collect())
    assert rows == [(1, "s1", 2, 1), (1, "s3", 1, 2), (2, "s2", 1, 1), (2, "s4", 1, 2)]


def test_category_session_lists_keep_categories_without_clicks(spark):
    rows = {r["category_id"]: [tuple(e) for e in r["sessions"]]
            for r in category_session_lists(golden_actions(spark)).collect()}
    assert rows == {1: [(1, "s1", 2), (2, "s3", 1)], 2: [(1, "s2", 1), (2, "s4", 1)], 3: []}


def test_page_conversion(spark):
    rows = sorted(tuple(r) for r in page_conversion(golden_actions(spark), [1, 2, 3, 4]).collect())
    assert rows == [(1, 2, "1->2", 2, 3, 2 / 3, "66.67%"), (2, 3, "2->3", 1, 4, 0.25, "25.00%")]


def test_conversion_report_from_raw_lines(spark):
    rows = sorted(tuple(r)[:5] for r in conversion_report(line_rows(spark, GOLDEN_LINES), [1, 2, 3, 4]).collect())
    assert rows == [(1, 2, "1->2", 2, 3), (2, 3, "2->3", 1, 4)]
