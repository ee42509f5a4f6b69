"""Plan checks: no Python evaluation, pruned scans, pushed lookbacks, top-k without a full sort."""

from __future__ import annotations

import tempfile

import pytest

from shoplens.operators import serving as S
from shoplens.plans import dashboard, detail, metrics, replay


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [detail.orders_processed, detail.malformed_message_report, metrics.order_metrics_all,
        metrics.final_error_metrics, metrics.final_active_users_exact, dashboard.kpi_overview,
        dashboard.kpi_history, dashboard.error_rate, replay.order_metrics_replay,
        replay.late_click_records, replay.replay_progress]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf0001, job):
    plan = plan_text(job(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_text(metrics.order_metrics_all(spark, sf0001))
    assert "ReadSchema: struct<msg_partition:int,msg_offset:bigint,value:string>" in plan


def test_lookback_reaches_the_scan(spark, sf0001):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/order_metrics"
    metrics.final_order_metrics(spark, sf0001).write.parquet(path)
    stored = spark.read.parquet(path)
    plan = plan_text(S.recent_orders(stored, "2026-03-14 14:00:00"))
    assert "PushedFilters: [IsNotNull(window_end), GreaterThan(window_end," in plan


def test_lists_are_top_k(spark, sf0001):
    assert "TakeOrderedAndProject" in plan_text(dashboard.latest_orders(spark, sf0001))
    assert "TakeOrderedAndProject" in plan_text(dashboard.latest_errors(spark, sf0001))


def test_input_is_decoded_once(spark, sf0001):
    for job in (metrics.order_metrics_all, metrics.active_users_approx_all, metrics.active_users_exact_all):
        assert plan_text(job(spark, sf0001)).count("from_json") == 1


def test_events_are_not_copied_into_windows(spark, sf0001):
    for job in (metrics.order_metrics_all, metrics.error_metrics_all, metrics.active_users_approx_all):
        above, below = plan_text(job(spark, sf0001)).split("Expand")
        assert "Aggregate" in below and "from_json" not in above


def test_only_needed_columns_are_shuffled(spark, sf0001):
    plan = plan_text(metrics.error_metrics_all(spark, sf0001))
    assert "error_message#" not in "".join(x for x in plan.splitlines() if "Exchange" in x or "HashAggregate" in x)
    rate = plan_text(dashboard.error_rate(spark, sf0001))
    assert not any(c in x for x in rate.splitlines() if "Exchange" in x for c in ("error_message#", "url#", "product_id#"))


def test_error_groups_are_not_gathered_for_the_final_cut(spark, sf0001):
    assert "Window" not in plan_text(metrics.final_error_metrics(spark, sf0001))
