"""Laws that relate queries to each other, over the generated tables."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from visitflow.operators import categories, paths, sequence, sessions
from visitflow.sources.tables import read_visit_actions


@pytest.fixture(scope="module")
def actions(spark, data_dir):
    return read_visit_actions(spark, f"{data_dir}/odd")


def test_transitions_equal_rows_minus_sessions(actions):
    total = paths.transition_counts(actions).agg(F.sum("transition_count")).first()[0]
    assert total == actions.count() - actions.select("session_id").distinct().count()


def test_two_level_order_equals_one_window(actions):
    w = Window.partitionBy("session_id").orderBy("action_time", "action_seq")
    plain = actions.select("session_id", "action_seq", "page_id",
                           F.lead("action_seq").over(w).alias("to_seq"),
                           F.lead("page_id").over(w).alias("to_page")).where(F.col("to_seq").isNotNull())
    ours = sequence.page_transitions(actions)
    a = ours.select("session_id", F.col("from_seq").alias("action_seq"), F.col("from_page").alias("page_id"),
                    "to_seq", "to_page")
    assert a.exceptAll(plain).count() == 0 and plain.exceptAll(a).count() == 0


def test_steps_have_no_gaps(actions):
    s = sequence.session_sequence(actions).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("step").alias("mx"), F.countDistinct("step").alias("d"))
    assert s.where((F.col("n") != F.col("mx")) | (F.col("n") != F.col("d"))).count() == 0


def test_rates_within_bounds(actions):
    r = paths.transition_rates(actions)
    assert r.where((F.col("rate") <= 0) | (F.col("rate") > 1)).count() == 0


def test_conversion_equals_counts_joined_to_page_counts(actions):
    conv = paths.page_conversion(actions).select("from_page", "to_page", "transition_count", "page_count")
    joined = (paths.transition_counts(actions)
              .join(paths.page_counts(actions).withColumnRenamed("page_id", "from_page")
                    .withColumnRenamed("action_count", "page_count"), "from_page")
              .join(paths.path_edges(actions.sparkSession, paths.DEFAULT_PATH), ["from_page", "to_page"])
              .select("from_page", "to_page", "transition_count", "page_count"))
    assert sorted(conv.collect()) == sorted(joined.collect())


def test_by_day_sums_to_whole(actions):
    by_day = paths.page_conversion_by_day(actions).groupBy("from_page", "to_page").agg(
        F.sum("transition_count").alias("t"))
    whole = paths.page_conversion(actions).select("from_page", "to_page", F.col("transition_count").alias("t"))
    assert sorted(by_day.collect()) == sorted(whole.collect())
    m = categories.category_metrics_by_day(actions).groupBy("category_id").agg(
        *[F.sum(c).alias(c) for c in ("click_count", "order_count", "pay_count")])
    assert sorted(m.collect()) == sorted(categories.category_metrics(actions).collect())


def test_single_category_top_equals_per_category(actions):
    c = sessions.most_clicked_category(actions)
    one = sessions.top_sessions_of_category(actions, c).collect()
    cid = c.first()["category_id"]
    every = sessions.top_sessions_per_category(actions).where(F.col("category_id") == cid).select(
        "session_id", "click_count", "rank").collect()
    assert sorted(one) == sorted(every)


def test_result_independent_of_partitioning(spark, actions):
    a = paths.page_conversion(actions.repartition(1)).collect()
    b = paths.page_conversion(actions.repartition(17, "page_id")).collect()
    assert sorted(a) == sorted(b)
    assert sorted(categories.top_categories(actions.repartition(13)).collect()) == \
        sorted(categories.top_categories(actions).collect())


def test_completions_match_a_direct_scan(spark):
    from conftest import action_rows
    pages = [1, 2, 3, 1, 2, 3, 9, 1, 2, 1, 2, 3]
    rows = [("2024-01-01", 1, "s", p, f"2024-01-01 00:00:{i:02d}", "null", -1, -1, "null", "null",
             "null", "null", 1, i) for i, p in enumerate(pages)]
    df = action_rows(spark, rows)
    got = paths.sessions_completing_path(df, [1, 2, 3]).collect()
    starts = [i for i in range(len(pages) - 2) if pages[i:i + 3] == [1, 2, 3]]
    assert [(r["completions"], r["first_time"]) for r in got] == [(len(starts), "2024-01-01 00:00:00")]
    got = paths.sessions_completing_path(df, [1, 2, 1, 2]).collect()
    assert got[0]["completions"] == 1


@pytest.mark.parametrize("bits", [0, 3, 7])
def test_out_of_order_buckets_do_not_change_the_result(actions, bits):
    from visitflow.operators.quality import out_of_order_actions

    wide = out_of_order_actions(actions)
    narrow = out_of_order_actions(actions, bucket_bits=bits)
    assert sorted(narrow.collect()) == sorted(wide.collect())


def test_hot_session_is_spread_over_tasks(spark):
    from conftest import action_rows
    from visitflow.operators.sequence import _slot_groups

    # Made-up log: one session with 6,000 actions over 23 hours and 200 small sessions.
    rows = [("2024-01-01", 1, "hot", i % 7, f"2024-01-01 {i * 14 // 3600:02d}:{i * 14 // 60 % 60:02d}:{i * 14 % 60:02d}",
             "null", -1, -1, "null", "null", "null", "null", 1, i) for i in range(6000)]
    rows += [("2024-01-01", 2, f"s{j}", 1, "2024-01-01 00:00:00", "null", -1, -1, "null", "null", "null",
              "null", 1, 10000 + j) for j in range(200)]
    df = action_rows(spark, rows)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        ranked = _slot_groups(df, ["page_id"], ["action_seq"])
        # counting a window output keeps the window (and its shuffle) in the plan
        per_task = ranked.where(F.col("session_id") == "hot").groupBy(
            F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("n"), F.max("_pos").alias("m"))
        counts = [r["n"] for r in per_task.collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(counts) == 8 and max(counts) < 0.25 * 6000
    # One row per ten minutes goes on to the order of the whole session.
    assert ranked.where("session_id = 'hot' and _last").count() == 6000 * 14 // 600


def test_rates_sum_to_one_minus_exit_share(actions):
    rates = paths.transition_rates(actions).groupBy(F.col("from_page").alias("page_id")).agg(
        F.sum("rate").alias("total"))
    exits = paths.entry_exit_pages(actions).select("page_id", "exit_rate")
    joined = exits.join(rates, "page_id", "left").select(
        "page_id", (F.coalesce("total", F.lit(0.0)) + F.col("exit_rate")).alias("one"))
    assert joined.where(F.abs(F.col("one") - 1.0) > 1e-9).count() == 0
