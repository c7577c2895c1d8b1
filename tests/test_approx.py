"""Approximate queries stay within their stated error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from visitflow.functions.markers import id_present
from visitflow.operators import approx, categories
from visitflow.operators.actions import category_items
from visitflow.sources.tables import read_visit_actions


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def actions(request, spark, data_dir):
    return read_visit_actions(spark, f"{data_dir}/{request.param}")


def test_top_categories_bound(actions):
    clicks = actions.where(id_present("click_category_id")).groupBy("click_category_id").count()
    exact = {r[0]: r[1] for r in clicks.collect()}
    n_total = sum(exact.values())
    t = sorted(exact.values(), reverse=True)[9]
    got = approx.approx_top_categories(actions).collect()
    assert [r["rank"] for r in got] == list(range(1, 11))
    for r in got:
        assert abs(r["est_clicks"] - exact[r["category_id"]]) <= 0.001 * n_total
        assert exact[r["category_id"]] >= t - 0.002 * n_total
    returned = {r["category_id"] for r in got}
    assert all(c in returned for c, v in exact.items() if v > t + 0.002 * n_total)


def test_distinct_sessions_within_five_percent(actions):
    exact = category_items(actions, keep=("session_id",)).groupBy("item").agg(
        F.countDistinct("session_id").alias("n"))
    got = approx.approx_distinct_sessions_per_category(actions)
    joined = got.join(exact.withColumnRenamed("item", "category_id"), "category_id", "full")
    assert joined.where(F.col("n").isNull() | F.col("est_sessions").isNull()).count() == 0
    assert joined.where(F.abs(F.col("est_sessions") - F.col("n")) > 0.05 * F.col("n")).count() == 0


def test_distinct_users_within_five_percent(actions):
    exact = actions.groupBy("page_id").agg(F.countDistinct("user_id").alias("n"))
    joined = approx.approx_distinct_users_per_page(actions).join(exact, "page_id", "full")
    assert joined.where(F.col("n").isNull() | F.col("est_users").isNull()).count() == 0
    assert joined.where(F.abs(F.col("est_users") - F.col("n")) > 0.05 * F.col("n")).count() == 0


def test_length_quantiles(actions):
    lengths = sorted(r[0] for r in actions.groupBy("session_id").count().select("count").collect())
    s = len(lengths)
    row = approx.approx_session_length_quantiles(actions).first()
    for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
        assert v in lengths
        assert sum(1 for x in lengths if x < v) <= (q + 0.01) * s
        assert sum(1 for x in lengths if x <= v) >= (q - 0.01) * s


def test_conversion_ratios(actions):
    r = categories.category_conversion_ratios(actions)
    assert r.where(F.col("click_count") <= 0).count() == 0
    assert r.where((F.col("order_count") == 0) & F.col("pay_per_order").isNotNull()).count() == 0


def test_small_groups_are_within_bounds(spark):
    # Made-up visits: 5,000 pages with 15 users each.
    visits = spark.range(75_000).selectExpr("id % 5000 as page_id", "id * 7919 as user_id")
    wrong = approx.approx_distinct_users_per_page(visits).where("abs(est_users - 15) > 0.05 * 15")
    assert wrong.count() == 0
