"""What brings orders, against plain versions."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from test_users import rows
from visitflow.operators.anomalies import hourly_click_anomalies
from visitflow.operators.attribution import last_click_attribution
from visitflow.operators.categories import metrics_cube
from visitflow.operators.journeys import page_order_contribution
from visitflow.operators.users import time_to_first_order
from visitflow.sources.tables import read_visit_actions


def plain_contribution(actions) -> dict:
    """Solved once for each page, with the moves to it led to the exit."""
    visits = defaultdict(list)
    for seq, session, time, page, click, order in {tuple(r) for r in actions.select(
            "action_seq", "session_id", "action_time", "page_id", "click_category_id", "order_category_ids").collect()}:
        visits[session].append((time, seq, page, click in (None, -1) and order not in (None, "null")))
    moves = defaultdict(lambda: defaultdict(int))
    for steps in visits.values():
        at = "start"
        for _, _, page, ordered in sorted(steps):
            moves[at][page] += 1
            at = page
            if ordered:
                break
        moves[at]["order" if ordered else "exit"] += 1

    def chances(without=None) -> dict:
        places = list(moves)
        a, b = np.eye(len(places)), np.zeros(len(places))
        for i, place in enumerate(places):
            total = sum(moves[place].values())
            for to, n in moves[place].items():
                if to == "order":
                    b[i] += n / total
                elif to not in ("exit", without):
                    a[i, places.index(to)] -= n / total
        return dict(zip(places, np.linalg.solve(a, b)))

    whole = chances()
    return {page: (whole[page], 1 - chances(page)["start"] / whole["start"] if whole["start"] else None)
            for page in moves if page != "start"}


def test_contribution_equals_that_without_each_page(spark, data_dir):
    actions = read_visit_actions(spark, f"{data_dir}/odd")
    expected = plain_contribution(actions)
    found = {r.page_id: (r.order_chance, r.contribution) for r in page_order_contribution(actions).collect()}
    assert found.keys() == expected.keys()
    for page, values in expected.items():
        assert found[page] == pytest.approx(values, abs=1e-9)


def test_contribution_without_orders_and_without_actions(spark):
    found = page_order_contribution(rows(spark, dict(page_id=4), dict(page_id=5))).collect()
    assert [tuple(r) for r in found] == [(4, 0.0, None), (5, 0.0, None)]
    for query in (page_order_contribution, last_click_attribution, time_to_first_order,
                  hourly_click_anomalies, metrics_cube):
        assert query(rows(spark)).count() == 0


def test_the_latest_click_within_a_week_is_credited(spark):
    order = dict(order_category_ids="3,4,3,")
    found = last_click_attribution(rows(
        spark, dict(click_category_id=3, action_time="2024-01-01 10:00:00", page_id=1, session_id="a"),
        dict(click_category_id=3, action_time="2024-01-02 10:00:00", page_id=2, session_id="b"),
        dict(click_category_id=4, action_time="2024-01-03 00:00:00", user_id=2),
        order | dict(action_time="2024-01-09 10:00:00"), order | dict(action_time="2024-01-09 10:00:01"),
        dict(click_category_id=4, action_time="2024-01-10 00:00:00", page_id=6, session_id="c"),
        order | dict(action_time="2024-01-10 00:00:00"))).collect()
    assert {(r[0], r[1]): tuple(r)[3:] for r in found} == {
        (3, "3"): (1, "b", 2), (3, "4"): (None,) * 3, (4, "3"): (None,) * 3, (4, "4"): (None,) * 3,
        (6, "3"): (None,) * 3, (6, "4"): (5, "c", 6)}


def test_a_planted_spike_is_found(spark):
    hours = [(day, hour) for day in range(1, 29) for hour in (9, 10)]
    clicks = [dict(click_category_id=1, action_time=f"2024-01-{day:02} {hour:02}:{n:02}:00")
              for day, hour in hours for n in range(40 if (day, hour) == (17, 10) else 5 + day % 2)]
    found = hourly_click_anomalies(rows(spark, *clicks)).collect()
    assert [(r.hour, r.clicks) for r in found] == [("2024-01-17 10", 40)]
