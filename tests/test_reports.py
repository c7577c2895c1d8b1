"""Report jobs from clean raw lines, and table writers that must overwrite."""

from __future__ import annotations

from conftest import line_rows
from golden import GOLDEN_LINES, golden_actions
from visitflow.plans.reports import category_report_from_log, conversion_report_from_log
from visitflow.sources.sinks import read_actions_by_date, store_actions_by_date


def test_category_report_writes_both_tables(spark, scratch):
    cats, sess = category_report_from_log(spark, line_rows(spark, GOLDEN_LINES),
                                          f"{scratch}/cats", f"{scratch}/sessions")
    assert sorted(tuple(r) for r in spark.read.parquet(cats).collect()) == [
        ("1", 3, 1, 0, 1), ("2", 2, 2, 1, 2), ("3", 0, 1, 1, 3)]
    assert sorted(tuple(r) for r in spark.read.parquet(sess).collect()) == [
        (1, "s1", 2, 1), (1, "s3", 1, 2), (2, "s2", 1, 1), (2, "s4", 1, 2)]


def test_conversion_report_is_written(spark, scratch):
    out = conversion_report_from_log(line_rows(spark, GOLDEN_LINES), f"{scratch}/conv", [1, 2, 3, 4])
    rows = sorted((r["flow"], r["transition_count"], r["page_count"], r["rate_pct"])
                  for r in spark.read.parquet(out).collect())
    assert rows == [("1->2", 2, 3, "66.67%"), ("2->3", 1, 4, "25.00%")]


def test_store_by_date_overwrites_on_rerun(spark, scratch):
    actions = golden_actions(spark)
    path = f"{scratch}/by_date"
    store_actions_by_date(actions, path)
    store_actions_by_date(actions, path)
    back = read_actions_by_date(spark, path)
    assert back.count() == actions.count()
    assert sorted(back.collect()) == sorted(actions.collect())
    assert sorted(r["date"] for r in back.select("date").distinct().collect()) == ["2024-01-01", "2024-01-02"]
    assert back.where("date = '2024-01-02'").count() == 1
