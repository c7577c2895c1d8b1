"""Users' activity, segments and recommendations, and what happens along sessions."""

from __future__ import annotations

import itertools
import math
from collections import Counter

from conftest import action_rows, line_rows
from visitflow.operators.baskets import category_association_rules
from visitflow.operators.journeys import session_conversion_paths, session_walks
from visitflow.operators.users import active_users_by_day, recommend_products, user_segments
from visitflow.schema import ACTION_COLUMNS
from visitflow.sources import ingest, recovery


def rows(spark, *actions: dict):
    """Actions made up for the test; what is not given is absent."""
    base = dict.fromkeys(ACTION_COLUMNS, "null") | dict(
        date="2024-01-01", user_id=1, session_id="s", page_id=1, action_time="2024-01-01 00:00:00",
        click_category_id=-1, click_product_id=-1, city_id=1, action_seq=0)
    filled = [base | {"action_seq": n} | a for n, a in enumerate(actions)]
    return action_rows(spark, [tuple(a[c] for c in ACTION_COLUMNS) for a in filled])


def test_active_users_leave_after_7_and_30_days(spark):
    days = [(1, "2024-01-01"), (2, "2024-01-01"), (1, "2024-01-05"), (1, "2024-02-10"), (None, "2024-01-03")]
    found = active_users_by_day(rows(spark, *[
        dict(user_id=u, action_time=f"{d} 10:00:00") for u, d in days])).collect()
    by_day = {r[0]: tuple(r[1:]) for r in found}
    assert len(by_day) == 41
    assert by_day["2024-01-01"] == (2, 2, 2, 2)
    assert by_day["2024-01-03"] == (0, 2, 2, 0)
    assert by_day["2024-01-08"] == (0, 1, 2, 0)
    assert by_day["2024-01-12"] == (0, 0, 2, 0)
    assert by_day["2024-01-31"] == (0, 0, 1, 0)
    assert by_day["2024-02-10"] == (1, 1, 1, 0)


def test_no_actions(spark):
    none = rows(spark)
    for query in (active_users_by_day, user_segments, recommend_products,
                  session_conversion_paths, category_association_rules):
        assert query(none).count() == 0


def test_segments_are_near_the_best_split(spark):
    # Users with n sessions of one click each; the best split is found by trying all.
    sizes = [1, 2, 3, 9, 10, 40, 45, 200, 900, 1000]
    actions = spark.range(len(sizes)).selectExpr(
        "id AS user_id", f"explode(sequence(1, array({','.join(map(str, sizes))})[int(id)])) AS n")
    actions = actions.selectExpr(
        "user_id", "concat(user_id, '-', n) AS session_id", "user_id * 10000 + n AS action_seq",
        "7L AS click_category_id", "'null' AS order_category_ids", "'null' AS pay_category_ids")
    segment = {r["user_id"]: r["segment"] for r in user_segments(actions).collect()}
    assert set(segment.values()) == {1, 2, 3, 4, 5}

    def cost(groups):
        logs = [[math.log1p(sizes[u]) for u in g] for g in groups]
        return sum(2 * sum((x - sum(g) / len(g)) ** 2 for x in g) for g in logs)

    users = range(len(sizes))
    best = min(cost([users[a:b] for a, b in itertools.pairwise((0, *cuts, len(sizes)))])
               for cuts in itertools.combinations(range(1, len(sizes)), 4))
    assert cost([[u for u in users if segment[u] == s] for s in range(1, 6)]) <= 1.1 * best


def test_recommends_what_users_of_the_same_taste_click(spark):
    # Users of even ids click products below 100 in category 1, the others from 100 in category 2.
    clicks = [dict(user_id=u, click_category_id=1 + u % 2, click_product_id=100 * (u % 2) + p)
              for u in range(20) for p in range(8) if p != u // 2 % 8]
    found = recommend_products(rows(spark, *clicks), n=3, tastes=2).collect()
    assert {(r["user_id"], r["product_id"]) for r in found} == {
        (u, 100 * (u % 2) + u // 2 % 8) for u in range(20)}


def test_users_without_clicks_get_the_most_clicked_products(spark):
    # User u clicks products 0 to u; user 9 only searches.
    clicks = [dict(user_id=u, click_category_id=1, click_product_id=p) for u in range(5) for p in range(u + 1)]
    found = recommend_products(
        rows(spark, *clicks, dict(user_id=9), dict(user_id=9), dict(user_id=None)), n=3, tastes=2).collect()
    assert sorted(tuple(r) for r in found if r["user_id"] not in range(5)) == [
        (9, 1, 0, 1.0), (9, 2, 1, 0.8), (9, 3, 2, 0.6)]


def test_walks_cross_the_cuts_of_a_long_session(spark):
    pages = [n * n % 11 for n in range(2500)]
    actions = rows(spark, *[dict(page_id=p, action_time=f"2024-01-01 {n // 3600:02}:{n // 60 % 60:02}:{n % 60:02}")
                            for n, p in enumerate(pages)])
    found = Counter(r["path"] for r in session_walks(actions, 3).collect())
    assert found == Counter("->".join(map(str, pages[i:i + 3])) for i in range(2498))


def test_recovers_lines_with_known_quirks_once(spark, scratch):
    # Log lines made up for the test.
    line = "2024-01-01_{user}_s_3_2024-01-01 00:00:00_{word}_-1_-1_null_null_null_null_{city}"
    lines = line_rows(spark, [
        line.format(user=1, word="tea", city=5),
        line.format(user=2, word="tea", city="5\r"),
        line.format(user=" 3 ", word=" tea ", city=5),
        line.format(user=4, word="green_tea_", city=" 5\r"),
        line.format(user="x", word="tea", city=5),
        line.format(user=6, word="tea", city="5\r\r"),
        "cut_off", "", None])
    path = ingest.ingest_with_quarantine(lines, f"{scratch}/table")
    before = ingest.read_quarantine(spark, path).count()
    for _ in range(2):
        recovery.recover_quarantine(spark, path)
        found = recovery.read_recovered(spark, path).orderBy("line_no").collect()
        assert [(r["line_no"], r["user_id"], r["search_keyword"], r["city_id"]) for r in found] == [
            (2, 2, "tea", 5), (3, 3, " tea ", 5), (4, 4, "green_tea_", 5)]
        assert ingest.read_valid_actions(spark, path).count() == 4
        assert ingest.read_quarantine(spark, path).count() == before - 3
