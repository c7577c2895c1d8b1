"""Physical plans: pruning, pushdown, bounded top-n and no Python in batch jobs."""

from __future__ import annotations

import pytest

from visitflow.plans import jobs

BATCH_JOBS = ["top_categories", "top_category_sessions", "page_conversion", "transition_rates",
              "session_summary", "page_conversion_all_paths", "sessions_completing_path",
              "out_of_order_actions", "log_line_validation_summary", "category_rank_changes"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_batch_plans(spark, data_dir, name):
    p = plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "Python" not in p and "ArrowEval" not in p


def test_scan_reads_only_needed_columns(spark, data_dir):
    p = plan(jobs.page_conversion(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<session_id:string,page_id:bigint,action_time:string,action_seq:bigint>" in p


def test_top_category_scan_and_topn(spark, data_dir):
    p = plan(jobs.top_categories(spark, f"{data_dir}/sf0.001"))
    assert p.count("FileScan parquet") == 1
    assert "TakeOrderedAndProject" in p


def test_per_group_limit_runs_before_shuffle(spark, data_dir):
    df = jobs.top_sessions_per_category(spark, f"{data_dir}/sf0.001")
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in optimized


def test_click_filter_is_pushed_to_scan(spark, data_dir):
    p = plan(jobs.category_session_clicks(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(click_category_id), Not(EqualTo(click_category_id,-1))]" in p
