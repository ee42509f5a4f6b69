"""Late records against a plain simulation of the streams: live tiles, repairs and continued runs."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from shoplens.plans import metrics, repair
from shoplens.plans.detail import processed
from shoplens.plans.live_history import kpi_history_live
from shoplens.schemas import TOPICS
from shoplens.streaming import jobs

MINUTE = dt.timedelta(minutes=1)
SHAPES = {"orders": (MINUTE, MINUTE / 2, 2 * MINUTE), "clicks": (5 * MINUTE, MINUTE, 6 * MINUTE),
          "errors": (MINUTE, MINUTE / 2, 2 * MINUTE)}
EPOCH = dt.datetime(1970, 1, 1)


def load(spark, folder, topic):
    return processed(spark, folder, topic, keep=("msg_partition", "msg_offset", "msg_ts")).collect()


def simulate(topic, batches):
    """Rows that each window (or error group) counted and dropped, and the watermark after each batch."""
    size, slide, delay = SHAPES[topic]
    counted, dropped, marks, mark = defaultdict(list), defaultdict(list), [], None
    for batch in batches:
        latest = mark
        for row in batch:
            at = row[TOPICS[topic].ts_col]
            if at is None:
                continue
            group = (row.service_name, row.severity) if topic == "errors" else ()
            end = EPOCH + (at - EPOCH) // slide * slide + size
            while end > at:
                (counted if mark is None or end > mark else dropped)[end, *group].append(row)
                end -= slide
            at = at.replace(microsecond=at.microsecond // 1000 * 1000) - delay
            latest = at if latest is None else max(latest, at)
        mark = latest
        marks.append(mark)
    return counted, dropped, marks


def by_broker_minute(rows):
    minutes = defaultdict(list)
    for row in rows:
        minutes[row.msg_ts.replace(second=0, microsecond=0)].append(row)
    return dict(sorted(minutes.items()))


def total(rows, column):
    values = [r[column] for r in rows if r[column] is not None]
    return sum(values) if values else None


def count(rows, column):
    return sum(r[column] is not None for r in rows)


def users(rows):
    return len({r.user_id for r in rows} - {None})


def close(estimate, exact):
    return abs(estimate - exact) <= max(1, 0.15 * exact)


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_live_tiles_equal_the_simulation(spark, request, data):
    folder = request.getfixturevalue(data)
    runs = {}
    for topic in TOPICS:
        minutes = by_broker_minute(load(spark, folder, topic))
        counted, _, marks = simulate(topic, minutes.values())
        runs[topic] = counted, list(zip(minutes, marks))
    tiles = kpi_history_live(spark, folder).collect()
    start = dt.datetime(2026, 3, 14, 8)
    assert sorted(t.as_of for t in tiles) == [start + i * MINUTE for i in range(361)]
    for tile in tiles:
        assert tile.cutoff == tile.as_of - 5 * MINUTE
        shown = {}
        for topic, (counted, marks) in runs.items():
            mark = max((m for minute, m in marks if minute + MINUTE <= tile.as_of and m), default=None)
            shown[topic] = {k: rows for k, rows in counted.items() if mark and k[0] <= mark}
        recent = {topic: [rows for k, rows in seen.items() if k[0] > tile.cutoff] for topic, seen in shown.items()}
        assert tile.current_orders == sum(count(rows, "order_id") for rows in recent["orders"])
        assert tile.current_revenue == pytest.approx(sum(total(rows, "order_total") or 0 for rows in recent["orders"]))
        assert tile.current_errors == sum(count(rows, "error_id") for rows in recent["errors"])
        newest = max(shown["clicks"], default=None)
        assert close(tile.active_users, users(shown["clicks"][newest]) if newest else 0)
        for column, topic in (("order_latest_ts", "orders"), ("error_latest_ts", "errors")):
            assert tile[column] == max((k[0] for k in shown[topic]), default=None)


def test_repair_restores_the_true_tables(spark, sf0001):
    tables = repair.store_replayed_tables(spark, sf0001)
    found = {(r.table_name, r.window_start, r.service_name, r.severity): r
             for r in repair.repair_metric_tables(spark, sf0001, tables).collect()}
    want = {}
    for table, topic in repair.METRIC_TABLES.items():
        counted, dropped, marks = simulate(topic, by_broker_minute(load(spark, sf0001, topic)).values())
        for key, late in dropped.items():
            if key[0] <= marks[-1]:
                want[table, key[0] - SHAPES[topic][0], *(key[1:] or (None, None))] = counted.get(key, []), counted.get(key, []) + late
    assert found.keys() == want.keys() and len(want) > 50
    for key, (stored, true) in want.items():
        row = found[key]
        if key[0] == "active_users_per_window":
            assert close(row.true_users, users(true)) and (close(row.stored_users, users(stored)) if stored else row.stored_users is None)
            continue
        name = "order_id" if key[0] == "orders_revenue_per_minute" else "error_id"
        assert (row.stored_count, row.true_count) == (count(stored, name) if stored else None, count(true, name))
        if name == "order_id":
            assert row.true_revenue == pytest.approx(total(true, "order_total"))
            assert row.stored_revenue == (pytest.approx(total(stored, "order_total")) if stored else None)

    def content(df):
        return sorted((tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)

    for table, true in (("orders_revenue_per_minute", metrics.final_order_metrics), ("errors_per_minute", metrics.final_error_metrics)):
        assert content(spark.read.table(tables[table])) == content(true(spark, sf0001))
    exact = {r.window_end: r.active_users for r in metrics.final_active_users_exact(spark, sf0001).collect()}
    repaired = {r.window_end: r.active_users_approx for r in spark.read.table(tables["active_users_per_window"]).collect()}
    assert repaired.keys() == exact.keys() and all(close(repaired[k], n) for k, n in exact.items())


def test_a_second_run_goes_on_where_the_first_stopped(spark, sf0001):
    got = {r.table_name: tuple(r)[1:] for r in jobs.continue_all_streams(spark, sf0001).collect()}
    split, want = dt.datetime(2026, 3, 14, 11), {}
    windows = {"orders": ("orders_revenue_per_minute", "order_id"), "clicks": ("active_users_per_window", None),
               "errors": ("errors_per_minute", "error_id")}
    for topic, (table, name) in windows.items():
        rows = load(spark, sf0001, topic)
        lowest = min(r.msg_partition for r in rows)
        runs = [[r for r in rows if (r.msg_ts < split and r.msg_partition != lowest) == first] for first in (True, False)]
        counted, _, (w1, w2) = simulate(topic, runs)
        # What the first run wrote did not change afterwards, so it holds rows of that run only.
        early, final = [[k for k in counted if k[0] <= w] for w in (w1, w2)]
        want[table] = len(early), len(final), sum(count(counted[k], name) for k in final) if name else None
        want[TOPICS[topic].processed_table] = len(runs[0]), len(rows), None
        if topic == "errors":
            fatal = [sum(r.severity == "FATAL" for r in part) for part in (runs[0], rows)]
            want["alerts"] = *fatal, None
    assert got == want


def test_users_of_any_period(spark, sf0001):
    clicks = [r for r in load(spark, sf0001, "clicks") if r.click_ts]
    rows = metrics.active_users_any_period(spark, sf0001).collect()
    assert len(rows) == 360
    for r in rows:
        today = [c for c in clicks if r.as_of.replace(hour=0, minute=0) <= c.click_ts < r.as_of]
        assert close(r.users_today, users(today))
        assert close(r.users_last_hour, users([c for c in clicks if r.as_of - 60 * MINUTE <= c.click_ts < r.as_of]))


def test_a_repair_replays_every_topic_once(spark, sf0001, monkeypatch):
    replayed, compute = [], repair.window_outcomes
    monkeypatch.setattr(repair, "window_outcomes", lambda s, folder, topic: replayed.append(topic) or compute(s, folder, topic))
    assert not repair.repair_metric_tables(spark, sf0001).isEmpty()
    assert sorted(replayed) == ["clicks", "errors", "orders"]
