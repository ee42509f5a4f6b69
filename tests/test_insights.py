"""Anomalies, last clicks and the field report against plain Python over the whole tables."""

from __future__ import annotations

import json
import statistics
from collections import defaultdict

import pytest
from shoplens.plans import detail, metrics


@pytest.fixture(params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_last_clicks(spark, folder):
    keep = ("msg_partition", "msg_offset")
    clicks = defaultdict(list)
    for c in detail.processed(spark, folder, "clicks", keep).collect():
        if c.user_id is not None and c.click_ts is not None:
            clicks[c.user_id].append((c.click_ts, c.msg_partition, c.msg_offset, c.click_id, c.url, c.device_type))
    want = []
    for o in detail.processed(spark, folder, "orders", keep).collect():
        before = [c for c in clicks.get(o.user_id, ()) if o.order_ts is not None and c[0] <= o.order_ts]
        ts, _, _, *shown = max(before, key=lambda c: c[:3], default=(None,) * 6)
        want.append((o.msg_partition, o.msg_offset, o.order_id, o.user_id, o.order_total, o.status, o.order_ts, *shown, ts))
    got = detail.orders_with_last_click(spark, folder).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_anomalies(spark, folder):
    series = defaultdict(dict)
    for r in metrics.final_order_metrics(spark, folder).collect():
        series["orders", None][r.window_start] = r.orders_count
    for r in metrics.final_error_metrics(spark, folder).collect():
        own = series["errors", r.service_name]
        own[r.window_start] = own.get(r.window_start, 0) + r.error_count
    want = set()
    for key, points in series.items():
        ordered = sorted((t, v) for t, v in points.items() if t.second == 0)
        for i in range(30, len(ordered)):
            base = [v for _, v in ordered[i - 30:i]]
            if (30 * ordered[i][1] - sum(base)) ** 2 > 9 * (30 * sum(v * v for v in base) - sum(base) ** 2):
                want.add((*key, *ordered[i], round(statistics.fmean(base), 9), round(statistics.pstdev(base), 9)))
    got = {(*r[:4], round(r.moving_avg, 9), round(r.moving_stddev, 9)) for r in metrics.metric_anomalies(spark, folder).collect()}
    assert got == want and got
