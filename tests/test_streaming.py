"""Streaming behaviour: watermark timeline, stream equals batch, replay restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shoplens.plans import detail, metrics, replay as model
from shoplens.schemas import LANDING, TOPICS
from shoplens.sources.landing import landing_path, read_landing, read_landing_stream
from shoplens.sources.topics import read_text_topic
from shoplens.streaming import jobs
from shoplens.streaming import pipeline as P
from shoplens.streaming.sinks import append_to_path
from tests.compare import assert_same_rows
from tests.landing import write_landing

UTC = dt.timezone.utc


def _order(i, when):
    # A made-up order payload with a fixed amount.
    t = None if when is None else when.strftime("%Y-%m-%dT%H:%M:%S")
    return json.dumps({"order_id": f"ORD-{i:05d}", "user_id": "user_1", "quantity": 1,
                       "price": 10.0, "order_time": t, "status": "CREATED"})


def T(h, m, s=0):
    return dt.datetime(2024, 1, 1, h, m, s)


def test_watermark_timeline_appends_each_window_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, out, ck = f"{root}/src", f"{root}/out", f"{root}/ck"
    steps = [
        [T(10, 0, 10), T(10, 0, 30), T(10, 0, 50), None],
        [T(10, 3)],
        [T(10, 0, 20), T(10, 0, 45)],
        [T(10, 10)],
    ]
    expected = [
        {},
        {T(9, 59, 30): 1, T(10, 0): 3},
        {},
        {T(10, 0, 30): 3, T(10, 2, 30): 1, T(10, 3): 1},
    ]
    seen: dict = {}
    offset = 0
    for step, (times, want) in enumerate(zip(steps, expected)):
        rows = [(0, offset + i, dt.datetime(2024, 1, 1, 12, tzinfo=UTC), None, _order(offset + i, t))
                for i, t in enumerate(times)]
        offset += len(times)
        write_landing(src, f"step{step}.parquet", rows)
        stream = P.order_metrics_stream(spark.readStream.schema(LANDING).parquet(src), dedupe=False)
        q = append_to_path(stream, out, ck, trigger={"availableNow": True})
        q.awaitTermination()
        now = {r.window_start: r.orders_count for r in spark.read.parquet(out).collect()}
        appended = {k: v for k, v in now.items() if k not in seen}
        assert appended == want, f"step {step + 1}"
        assert all(seen[k] == now[k] for k in seen)
        seen = now


def _dirty_orders():
    """Made-up order records over a few broker minutes: copies, late rows, a bad time."""
    base = dt.datetime(2024, 1, 1, 10, 0, tzinfo=UTC)
    rows, off = [], 0
    for minute in range(8):
        for j in range(4):
            event = base.replace(tzinfo=None) + dt.timedelta(minutes=minute, seconds=10 * j + 5)
            if minute == 5 and j == 0:
                event -= dt.timedelta(minutes=4)   # late by four minutes
            if minute == 6 and j == 1:
                event = None
            rows.append((j % 2, off, base + dt.timedelta(minutes=minute, seconds=10 * j + 6), None,
                         _order(off, event)))
            off += 1
    rows.append(rows[3])           # repeat landings of two records
    rows.append(rows[17])
    rows.append((1, off, base + dt.timedelta(minutes=7, seconds=59), None, rows[9][4]))  # a retry
    return rows


def test_one_batch_stream_equals_batch_closed_windows(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_landing(folder, "order_messages.parquet", _dirty_orders())
    streamed = jobs.stream_order_metrics(spark, folder).collect()
    batch = metrics.final_order_metrics(spark, folder).collect()
    assert len(batch) > 0
    assert_same_rows(streamed, batch)
    assert_same_rows(jobs.ingest_orders(spark, folder).collect(),
                     detail.orders_processed(spark, folder).collect())


def _clicks_and_errors():
    """Made-up click and error records around the order records, one error late by an hour."""
    base = dt.datetime(2024, 1, 1, 10, 0, tzinfo=UTC)
    clicks, errors = [], []
    for i in range(40):
        at = base + dt.timedelta(seconds=25 * i)
        when = at.strftime("%Y-%m-%dT%H:%M:%S")
        clicks.append((0, i, at, None, json.dumps({"click_id": f"CLK-{i}", "user_id": f"user_{i % 7}", "click_time": when})))
        if i == 30:
            when = (at - dt.timedelta(hours=1)).strftime("%Y-%m-%dT%H:%M:%S")
        errors.append((0, i, at, None, json.dumps({
            "error_id": f"ERR-{i}", "service_name": "frontend-web", "error_message": "timeout",
            "severity": "FATAL" if i % 4 == 0 else "WARN", "error_time": when})))
    return clicks + clicks[:3], errors + errors[4:6]


def _write_topics(folder):
    clicks, errors = _clicks_and_errors()
    write_landing(folder, "order_messages.parquet", _dirty_orders())
    write_landing(folder, "click_messages.parquet", clicks)
    write_landing(folder, "error_messages.parquet", errors)


def _without_alert_id(df):
    return df.drop("alert_id").collect()


def test_records_that_land_hours_late_are_kept_once(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = _dirty_orders()
    root, name = f"{folder}/run", "shop_late_records"
    stream = lambda: P.detail_stream(spark.readStream.schema(LANDING).parquet(f"{folder}/in"), "orders")
    write_landing(f"{folder}/in", "a.parquet", first)
    append_to_path(stream(), f"{root}/{name}", f"{root}/ck", trigger={"availableNow": True}).awaitTermination()
    late = [(7, i, r[2] - dt.timedelta(hours=2), None, r[4]) for i, r in enumerate(first[:5])]
    write_landing(f"{folder}/in", "b.parquet", late + first[:1])
    append_to_path(stream(), f"{root}/{name}", f"{root}/ck", trigger={"availableNow": True}).awaitTermination()
    assert spark.read.parquet(f"{root}/{name}").count() == 33 + 5


def test_a_second_run_continues_the_tables(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write_topics(f"{folder}/in")
    run = lambda: jobs.run_streams(spark, f"{folder}/in", ["errors_processed", "alerts"], "shop_second_run", f"{folder}/run")
    tables = run()
    assert spark.read.table(tables["errors_processed"]).count() == 40
    run()
    assert spark.read.table(tables["errors_processed"]).count() == 40
    assert spark.read.table(tables["alerts"]).count() == 10


def test_live_job_ends_when_any_query_ends(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write_topics(f"{folder}/in")
    started = {}

    def stop_one(queries):
        started.update(queries)
        queries["alerts"].stop()

    P.run_live(spark, lambda topic: read_landing_stream(spark, f"{folder}/in", topic), "shop_live", f"{folder}/ck",
               f"{folder}/tables", trigger={"processingTime": "1 second"}, on_start=stop_one)
    assert len(started) == 7 and not any(q.isActive for q in started.values())


def test_every_text_line_counts(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    base = dt.datetime(2024, 1, 1, 10, 0)
    with open(f"{folder}/lines.txt", "w") as f:
        f.writelines(_order(1, base) + "\n" for _ in range(5))
    append_to_path(P.detail_stream(read_text_topic(spark, f"{folder}/*.txt"), "orders"), f"{folder}/out", f"{folder}/ck",
                   trigger={"availableNow": True}).awaitTermination()
    assert spark.read.parquet(f"{folder}/out").count() == 5


def test_all_seven_streams_count_like_batch(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_landing(folder, "order_messages.parquet", _dirty_orders())
    for name in ("click_messages.parquet", "error_messages.parquet"):
        write_landing(folder, name, [])
    counts = {r.table_name: r.row_count for r in jobs.run_all_streams(spark, folder).collect()}
    assert counts["orders_processed"] == detail.orders_processed(spark, folder).count()
    assert counts["orders_revenue_per_minute"] == metrics.final_order_metrics(spark, folder).count()
    assert counts["clicks_processed"] == 0 and counts["alerts"] == 0
    assert set(counts) == {"orders_processed", "clicks_processed", "errors_processed",
                           "orders_revenue_per_minute", "active_users_per_window",
                           "errors_per_minute", "alerts"}


def test_stream_alert_ids_are_unique(spark, sf0001):
    alerts = jobs.stream_fatal_alerts(spark, sf0001)
    n = alerts.count()
    assert n > 0 and alerts.select("alert_id").distinct().count() == n
    assert alerts.where(F.col("alert_type") != "FATAL_ERROR").count() == 0


def test_dashboard_pass_over_stored_tables(spark, sf0001):
    from shoplens.plans import dashboard
    from shoplens.session import run_dir

    store = run_dir(spark, "stored-tables")
    for name, df in dashboard.final_tables(spark, sf0001).items():
        df.write.parquet(f"{store}/{name}")
    stored = {name: spark.read.parquet(f"{store}/{name}")
              for name in dashboard.final_tables(spark, sf0001)}
    panels = {}
    for r in dashboard.dashboard_pass(stored, "2026-03-14 14:00:00").collect():
        panels.setdefault(r.panel, []).append(json.loads(r.content))
    assert set(panels) == {"overview", "order_trend", "recent_alerts", "latest_orders", "latest_errors"}
    over = panels["overview"][0]
    want = dashboard.kpi_overview(spark, sf0001).first()
    assert over["current_orders"] == want.current_orders
    assert over["current_errors"] == want.current_errors
    assert len(panels["latest_orders"]) == 10 and len(panels["recent_alerts"]) <= 5


def test_error_rate_stream_equals_batch(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write_topics(folder)
    from shoplens.plans import dashboard

    got = jobs.stream_error_rate(spark, folder).collect()
    assert any(r.error_rate for r in got)
    assert_same_rows(got, dashboard.final_error_rate(spark, folder).collect())


@pytest.fixture(scope="module")
def topics_in_folders(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for topic in TOPICS:
        read_landing(spark, sf0001, topic).repartition(3).write.parquet(landing_path(folder, topic))
    return folder


def test_exact_users_of_a_topic_in_several_files(spark, topics_in_folders):
    got = jobs.stream_active_users_exact(spark, topics_in_folders).collect()
    assert len(got) > 100
    assert_same_rows(got, metrics.final_active_users_exact(spark, topics_in_folders).collect())


def test_error_rate_of_topics_in_several_files(spark, topics_in_folders):
    from shoplens.plans import dashboard

    got = jobs.stream_error_rate(spark, topics_in_folders).collect()
    assert any(r.error_rate for r in got)
    assert_same_rows(got, dashboard.final_error_rate(spark, topics_in_folders).collect())


def test_top_products_of_a_topic_in_several_files(spark, sf0001, topics_in_folders):
    got = jobs.stream_top_products(spark, topics_in_folders).collect()
    assert len(got) > 100
    assert_same_rows(got, jobs.stream_top_products(spark, sf0001).collect())


@pytest.fixture(scope="module")
def empty_topics():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for topic in TOPICS:
        os.makedirs(landing_path(folder, topic))  # no file has come yet
    return folder


def test_exact_users_of_an_empty_topic(spark, empty_topics):
    got = jobs.stream_active_users_exact(spark, empty_topics)
    assert got.columns == ["window_start", "window_end", "active_users"] and got.count() == 0


def test_error_rate_of_empty_topics(spark, empty_topics):
    got = jobs.stream_error_rate(spark, empty_topics)
    assert got.columns[:2] == ["window_start", "window_end"] and "error_rate" in got.columns and got.count() == 0


def test_top_products_of_an_empty_topic(spark, empty_topics):
    got = jobs.stream_top_products(spark, empty_topics)
    assert got.columns == ["window_start", "window_end", "rank", "product_id", "orders_count", "units", "total_revenue"]
    assert got.count() == 0


def test_streams_parse_each_payload_once(spark, sf0001, capsys):
    for topic, build in (("orders", P.order_metrics_stream), ("errors", P.error_metrics_stream), ("clicks", P.active_users_stream)):
        build(read_landing_stream(spark, sf0001, topic), False).explain()
        assert capsys.readouterr().out.count("from_json") == 1
