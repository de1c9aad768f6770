"""Physical plans: pruned scans, pushed filters, one shuffle for sweep pages, no row-at-a-time UDFs."""

from __future__ import annotations

import os

from joblake.operators import sweep as S
from joblake.plans import queries as Q
from joblake.sources import landed as L
from joblake.sources import tables as TB


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sweep_scan_is_pruned_and_filtered(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    plan = _plan(S.sweep_categories(
        TB.landed_responses(spark, data), TB.crawl_runs(spark, data), TB.category_list(spark, data)))
    assert "PushedFilters: [IsNotNull(endpoint), IsNotNull(is_probe), EqualTo(endpoint,search)" in plan
    assert "page_size" not in plan.split("ReadSchema")[1].split("\n")[0]
    # Outcome and stop-rule windows share the (run_id, category) partitioning: body rows move once.
    assert plan.count("hashpartitioning(run_id") == 2  # sweep pages, then dedup by (run_id, uuid)
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan


def test_snapshot_jobs_avoid_single_task_windows(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    for job in (Q.posting_change_log, Q.category_daily_counts, Q.top_companies_by_day, Q.snapshot_dedup_day):
        plan = _plan(job(spark, data))
        assert "SinglePartition" not in plan, job.__name__
        assert "BatchEvalPython" not in plan
    # Lifetimes number the distinct snapshot dates (one row per day) in one task, nothing else.
    assert _plan(Q.posting_lifetimes(spark, data)).count("SinglePartition") == 1


def test_page_of_search_is_a_top_k(spark, data_root):
    plan = _plan(Q.search_jobs(spark, os.path.join(data_root, "sf0.01")))
    assert "TakeOrderedAndProject" in plan


def test_good_bodies_are_not_shuffled(spark, data_root):
    """Only the flag and the error text of an attempt reach the removal of copies."""
    plan = L.split_failed_responses(TB.landed_responses(spark, os.path.join(data_root, "sf0.01")))
    below = _plan(plan).split("Exchange")[1]
    projected = next(line for line in below.splitlines() if "Project" in line)
    assert "AS error" in projected and "body#" not in projected.split("Project [")[1].split("CASE WHEN")[0]
    for line in _plan(plan).splitlines():
        if "Aggregate" in line:
            assert "body" not in line
