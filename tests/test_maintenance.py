"""Daily merges and incremental file ingest: reruns and stops never double count."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import spark_rows
from visitflow.operators.categories import category_metrics
from visitflow.operators.sessions import session_summary
from visitflow.plans import maintenance
from visitflow.sources import incremental
from visitflow.sources.ingest import ingest_with_quarantine, read_valid_actions
from visitflow.sources.tables import read_log_files, read_log_lines, read_visit_actions


def test_daily_merges_are_idempotent(spark, data_dir, scratch):
    actions = read_visit_actions(spark, f"{data_dir}/odd")
    days = sorted(r[0] for r in actions.select("date").distinct().collect())
    metrics, summary = f"{scratch}/metrics", f"{scratch}/summary"
    late_first = days[len(days) // 2:] + days[: len(days) // 2]
    # one day alone, a rerun of it, then all other days in one batch, then a rerun of them
    first = actions.where(F.col("date") == late_first[0])
    maintenance.merge_daily_category_metrics(first, metrics)
    maintenance.upsert_session_summary(first, summary)
    assert maintenance.read_running_category_metrics(spark, metrics).count() > 0
    maintenance.merge_daily_category_metrics(first, metrics)
    maintenance.upsert_session_summary(first, summary)
    rest = actions.where(F.col("date").isin(late_first[1:]))
    for _ in range(2):
        maintenance.merge_daily_category_metrics(rest, metrics)
        maintenance.upsert_session_summary(rest, summary)
    assert spark_rows(maintenance.read_running_category_metrics(spark, metrics)) == \
        spark_rows(category_metrics(actions))
    assert spark_rows(maintenance.read_session_summary(spark, summary)) == \
        spark_rows(session_summary(actions))


def test_incremental_ingest_survives_stops(spark, data_dir, scratch):
    store = f"{data_dir}/sf0.01"
    files, lines = read_log_files(spark, store), read_log_lines(spark, store)
    target = f"{scratch}/inc"
    assert incremental.ingest_ready_files(spark, files, lines, target, 4, max_runs=1) == 4
    # stop after the data write of the next batch, before its commit
    assert incremental.write_next_batch(spark, files, lines, target, 5) is not None
    assert incremental.read_commits(spark, target).count() == 4
    incremental.ingest_ready_files(spark, files, lines, target, 3)
    assert incremental.ingest_ready_files(spark, files, lines, target, 3) == 0
    got = incremental.read_committed_actions(spark, target)
    listed = files.select("source_file").distinct()
    want = read_valid_actions(spark, ingest_with_quarantine(lines, f"{scratch}/all")).join(
        listed, "source_file", "left_semi").select(*got.columns)
    assert spark_rows(got) == spark_rows(want)
    commits = incremental.read_commits(spark, target)
    assert commits.count() == listed.count() == commits.select("source_file").distinct().count()


def test_rerun_without_category_items_clears_a_day(spark, scratch):
    from conftest import action_rows

    # Made-up actions: a click, then the same day delivered again without it.
    row = ("2024-01-01", 1, "s", 1, "2024-01-01 00:00:00", "null", 7, 7, "null", "null", "null", "null", 1, 1)
    maintenance.merge_daily_category_metrics(action_rows(spark, [row]), f"{scratch}/m")
    assert maintenance.read_running_category_metrics(spark, f"{scratch}/m").count() == 1
    again = row[:6] + (-1, -1) + row[8:]
    maintenance.merge_daily_category_metrics(action_rows(spark, [again]), f"{scratch}/m")
    assert maintenance.read_running_category_metrics(spark, f"{scratch}/m").count() == 0


def test_restart_with_a_smaller_batch_repeats_no_line(spark, scratch):
    from datetime import datetime

    from conftest import line_rows

    # Made-up log: the first file is listed but holds no lines.
    good = "2024-01-01_1_s1_2_2024-01-01 00:00:00_null_3_4_null_null_null_null_5"
    files = spark.createDataFrame([(f, "c", datetime(2024, 1, 1), datetime(2024, 1, 1, i))
                                   for i, f in enumerate(("a", "b"))],
                                  "source_file string, collector string, opened_at timestamp, landed_at timestamp")
    lines = line_rows(spark, [good, good], "b")
    target = f"{scratch}/inc"
    incremental.write_next_batch(spark, files, lines, target, 2)  # stopped before its commit
    incremental.ingest_ready_files(spark, files, lines, target, 1)
    assert incremental.read_committed_actions(spark, target).count() == 2


def test_runs_grow_with_the_backlog(spark, scratch):
    from datetime import datetime

    # Made-up log: forty files of one line each.
    names = [f"f{i:02d}" for i in range(40)]
    files = spark.createDataFrame([(f, "c", datetime(2024, 1, 1), datetime(2024, 1, 1, 0, i))
                                   for i, f in enumerate(names)],
                                  "source_file string, collector string, opened_at timestamp, landed_at timestamp")
    lines = spark.createDataFrame([(f, 1, "2024-01-01_1_s1_2_2024-01-01 00:00:00_null_3_4_null_null_null_null_5")
                                   for f in names], "source_file string, line_no bigint, value string")
    target = f"{scratch}/inc"
    assert incremental.ingest_ready_files(spark, files, lines, target, 4, share=0.5) == 40
    taken = incremental.read_commits(spark, target).groupBy("batch_id").count().orderBy("batch_id").collect()
    assert [r["count"] for r in taken] == [20, 10, 5, 4, 1]
    got = incremental.read_committed_actions(spark, target).select("source_file").collect()
    assert sorted(r[0] for r in got) == names
