"""Visits, incidents and best-selling products against plain Python over the whole tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from shoplens.plans import detail, incidents
from shoplens.streaming import jobs

MINUTE = dt.timedelta(minutes=1)


@pytest.fixture(params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def revenue(orders):
    totals = [o.order_total for o in orders if o.order_total is not None]
    return pytest.approx(sum(totals)) if totals else None


def test_visits(spark, folder):
    events = defaultdict(list)
    for topic, ts in (("clicks", "click_ts"), ("orders", "order_ts")):
        for r in detail.processed(spark, folder, topic, ("msg_partition", "msg_offset")).collect():
            if r.user_id is not None and r[ts] is not None:
                events[r.user_id].append((r[ts], topic, r.msg_partition, r.msg_offset, r))
    want = {}
    for user, found in events.items():
        found.sort(key=lambda e: e[:4])
        visit = []
        for event, following in zip(found, [*found[1:], None]):
            visit.append(event)
            if following is None or following[0] - event[0] > 30 * MINUTE:
                clicks, orders = ([e[4] for e in visit if e[1] == t] for t in ("clicks", "orders"))
                want[user, visit[0][0]] = (visit[-1][0], len(clicks), len(orders), revenue(orders), clicks[0].url if clicks else None)
                visit = []
    got = detail.user_visits(spark, folder).collect()
    assert len(got) == len(want) > 100
    assert {(r.user_id, r.visit_start): tuple(r)[2:] for r in got} == want


def test_incidents(spark, folder):
    start, end = dt.datetime(2026, 3, 14, 8), dt.datetime(2026, 3, 14, 14)
    fatal = Counter((e.service_name, e.error_ts.replace(second=0, microsecond=0)) for e in detail.processed(spark, folder, "errors").collect()
                    if e.severity == "FATAL" and e.error_ts and start <= e.error_ts < end)
    high = {k for k, n in fatal.items() if n > 2 * fatal.total() / 360}
    requests = {r.request_id: r for r in spark.read.parquet(f"{folder}/request_log.parquet").collect()}.values()
    orders = detail.processed(spark, folder, "orders").collect()
    want = {}
    for service, first in high:
        if (service, first - MINUTE) in high:
            continue
        last = first
        while (service, last) in high:
            last += MINUTE
        asked = [r for r in requests if r.request_ts and first <= r.request_ts < last]
        failed = [r for r in asked if r.status and 500 <= r.status < 600]
        sold = [o for o in orders if o.order_ts and first <= o.order_ts < last]
        want[service, first] = (last, sum(n for (s, m), n in fatal.items() if s == service and first <= m < last), len(asked), len(failed),
                                len({r.user_id for r in failed} - {None}), sum(o.order_id is not None for o in sold), revenue(sold))
    got = incidents.incident_report(spark, folder).collect()
    assert len(got) == len(want) > 0
    assert {(r.service_name, r.incident_start): tuple(r)[2:] for r in got} == want


def test_top_products(spark, folder):
    orders = [o for o in detail.processed(spark, folder, "orders").collect() if o.order_ts]
    closed = max(o.order_ts for o in orders)
    closed = closed.replace(microsecond=closed.microsecond // 1000 * 1000) - 2 * MINUTE
    sales = defaultdict(lambda: defaultdict(list))
    for o in orders:
        end = o.order_ts.replace(second=0, microsecond=0) + 5 * MINUTE
        while end > o.order_ts:
            if end <= closed and o.product_id is not None:
                sales[end][o.product_id].append(o)
            end -= MINUTE
    want = {}
    for end, products in sales.items():
        sums = {p: sum(o.order_total for o in found if o.order_total is not None) for p, found in products.items()
                if any(o.order_total is not None for o in found)}
        for rank, product in enumerate(sorted(sums, key=lambda p: (-round(sums[p], 2), p))[:10], 1):
            found = products[product]
            want[end - 5 * MINUTE, rank] = (end, product, sum(o.order_id is not None for o in found),
                                            sum(o.quantity or 0 for o in found), pytest.approx(sums[product]))
    got = jobs.stream_top_products(spark, folder).collect()
    assert len(got) == len(want) > 100
    assert {(r.window_start, r.rank): (r.window_end, *tuple(r)[3:]) for r in got} == want
