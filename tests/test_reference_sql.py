"""Each batch job equals its reference SQL, run in DuckDB over the same landings."""

from __future__ import annotations

import pytest

from shoplens.plans import dashboard, detail, metrics, replay
from shoplens.plans import reference_sql as R
from tests.compare import assert_same_rows, duck

CASES = [
    (detail.decode_order_messages, R.DECODE_ORDER_MESSAGES_SQL, False),
    (detail.decode_click_messages, R.DECODE_CLICK_MESSAGES_SQL, False),
    (detail.decode_error_messages, R.DECODE_ERROR_MESSAGES_SQL, False),
    (detail.orders_processed, R.ORDERS_PROCESSED_SQL, False),
    (detail.clicks_processed, R.CLICKS_PROCESSED_SQL, False),
    (detail.errors_processed, R.ERRORS_PROCESSED_SQL, False),
    (detail.malformed_message_report, R.MALFORMED_MESSAGE_REPORT_SQL, False),
    (metrics.order_metrics_all, R.ORDER_METRICS_SQL, False),
    (metrics.error_metrics_all, R.ERROR_METRICS_SQL, False),
    (metrics.active_users_exact_all, R.ACTIVE_USERS_EXACT_SQL, False),
    (metrics.final_order_metrics, R.FINAL_ORDER_METRICS_SQL, False),
    (metrics.final_error_metrics, R.FINAL_ERROR_METRICS_SQL, False),
    (metrics.final_active_users_exact, R.FINAL_ACTIVE_USERS_EXACT_SQL, False),
    (dashboard.kpi_orders, R.KPI_ORDERS_SQL, False),
    (dashboard.kpi_revenue, R.KPI_REVENUE_SQL, False),
    (dashboard.kpi_errors, R.KPI_ERRORS_SQL, False),
    (dashboard.kpi_orders_no_overlap, R.KPI_ORDERS_NO_OVERLAP_SQL, False),
    (dashboard.kpi_revenue_no_overlap, R.KPI_REVENUE_NO_OVERLAP_SQL, False),
    (dashboard.order_freshness, R.ORDER_FRESHNESS_SQL, False),
    (dashboard.error_freshness, R.ERROR_FRESHNESS_SQL, False),
    (dashboard.kpi_active_users_exact, R.KPI_ACTIVE_USERS_EXACT_SQL, False),
    (dashboard.order_trend, R.ORDER_TREND_SQL, True),
    (dashboard.recent_alerts, R.RECENT_ALERTS_SQL, True),
    (dashboard.latest_errors, R.LATEST_ERRORS_SQL, True),
    (dashboard.kpi_history, R.KPI_HISTORY_SQL, True),
    (dashboard.error_rate, R.ERROR_RATE_SQL, False),
    (dashboard.final_error_rate, R.STREAM_ERROR_RATE_SQL, False),
    (dashboard.latest_orders, R.LATEST_ORDERS_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, which, job, sql, ordered):
    folder = request.getfixturevalue(which)
    got = job(spark, folder).collect()
    want = duck(folder).execute(sql).fetchall()
    assert_same_rows(got, want, ordered=ordered)


def test_fatal_alerts_match_reference_without_ids(spark, sf001):
    got = metrics.final_fatal_alerts(spark, sf001).drop("alert_id").collect()
    want = duck(sf001).execute(R.FATAL_ALERTS_SQL).fetchall()
    assert_same_rows(got, want)


REPLAY_CASES = [
    (replay.order_metrics_replay, R.ORDER_METRICS_REPLAY_SQL),
    (replay.error_metrics_replay, R.ERROR_METRICS_REPLAY_SQL),
    (replay.late_order_records, R.LATE_ORDER_RECORDS_SQL),
    (replay.late_click_records, R.LATE_CLICK_RECORDS_SQL),
    (replay.late_error_records, R.LATE_ERROR_RECORDS_SQL),
    (replay.replay_progress, R.REPLAY_PROGRESS_SQL),
]


@pytest.mark.parametrize("job,sql", REPLAY_CASES, ids=[c[0].__name__ for c in REPLAY_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_replay_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder).collect(), duck(folder).execute(sql).fetchall())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_replay_active_users_within_bound_of_exact(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.window_start: r.active_users_approx
           for r in replay.active_users_replay(spark, folder).collect()}
    exact = {r[0]: r[2] for r in duck(folder).execute(R.ACTIVE_USERS_EXACT_REPLAY_SQL).fetchall()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.15 * v, (k, got[k], v)


def test_approximate_users_within_bound_of_exact(spark, sf001):
    approx = {r.window_start: r.active_users_approx
              for r in metrics.final_active_users(spark, sf001).collect()}
    exact = {r[0]: r[2] for r in duck(sf001).execute(R.FINAL_ACTIVE_USERS_EXACT_SQL).fetchall()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - v) <= 0.15 * v for k, v in exact.items())
    tile = dashboard.kpi_active_users(spark, sf001).first()[0]
    newest = max(exact)
    assert abs(tile - exact[newest]) <= 0.15 * exact[newest]
