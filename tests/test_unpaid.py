"""Unpaid orders from a stream against the whole log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from conftest import action_rows
from visitflow.operators.actions import category_items
from visitflow.schema import ACTION_COLUMNS
from visitflow.sources.tables import read_visit_actions
from visitflow.streaming.sources import action_stream
from visitflow.streaming.unpaid import read_unpaid_orders, start_unpaid_orders


def run(spark, batches, folder: str) -> list:
    """The reports after each of the batches, with a restart before every one."""
    found = []
    for batch in batches:
        batch.coalesce(1).write.mode("append").parquet(f"{folder}/in")
        start_unpaid_orders(action_stream(spark, f"{folder}/in", None), f"{folder}/out", f"{folder}/checkpoint",
                            trigger={"availableNow": True}).awaitTermination()
        found.append([tuple(r) for r in read_unpaid_orders(spark, f"{folder}/out").collect()])
    return found


def test_items_are_reported_when_their_time_is_up(spark, scratch):
    start = datetime(2024, 1, 1)

    def action(seq, hour, user=1, orders="null", pays="null"):  # made up for the test
        base = dict.fromkeys(ACTION_COLUMNS, "null") | dict(
            date="2024-01-01", user_id=user, session_id="s", page_id=1, click_category_id=-1, click_product_id=-1,
            city_id=1, action_seq=seq, action_time=str(start + timedelta(hours=hour)),
            order_category_ids=orders, pay_category_ids=pays)
        return tuple(base[c] for c in ACTION_COLUMNS)

    batches = [
        [action(1, 0, orders="7,8,7"), action(1, 0, orders="7,8,7"), action(2, 1, user=2, orders="7")],
        [action(3, 23, pays="8"), action(4, 25, user=2, pays="7")],
        [action(5, 26.5)],
        [action(6, 30, orders="9"), action(7, 60)],
    ]
    found = run(spark, [action_rows(spark, b) for b in batches], scratch)
    report = (1, "7", 1, "2024-01-01 00:00:00")
    assert found[:3] == [[], [], [report]]
    assert sorted(found[3]) == [report, (6, "9", 1, "2024-01-02 06:00:00")]


def test_reports_of_a_log_read_in_pieces(spark, data_dir, scratch):
    actions = read_visit_actions(spark, f"{data_dir}/sf0.001")
    cut = actions.agg(F.percentile("action_seq", 0.6)).first()[0]
    found = run(spark, [actions.where(F.col("action_seq") <= cut), actions.where(F.col("action_seq") > cut)], scratch)[1]
    items = {tuple(r) for r in category_items(actions, ("action_seq", "action_time", "user_id")).collect()}
    time = lambda t: datetime.fromisoformat(t)
    day, end = timedelta(hours=24), max(time(t) for _, t, *_ in items)
    orders = {(seq, item, user, t) for seq, t, user, item, kind in items if kind == "order"}
    unpaid = {o for o in orders if not any(
        kind == "pay" and (user, item) == (o[2], o[1]) and time(o[3]) <= time(t) <= time(o[3]) + day
        for _, t, user, item, kind in items)}
    assert len(found) == len(set(found)) and set(found) <= orders
    assert not any(time(o[3]) >= end - day for o in found)
    # Late actions, a fiftieth of the log, may go either way.
    due = {o for o in unpaid if time(o[3]) < end - timedelta(hours=26)}
    assert len(due - set(found)) <= 0.05 * len(due) and len(set(found) - unpaid) <= 0.05 * len(due)
