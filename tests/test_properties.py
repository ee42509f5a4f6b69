"""Property tests: window laws, encode/decode identity, partitioning independence."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens.operators.decode import decode_events
from shoplens.operators.encode import encode_errors, encode_orders
from shoplens.operators.process import process_errors, process_orders
from shoplens.operators.windows import active_users_exact, error_metrics, order_metrics
from shoplens.schemas import ERRORS, ERRORS_PROCESSED, ORDERS, ORDERS_PROCESSED
from tests.compare import assert_same_rows
from tests.landing import landing_df, landing_rows

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])
BASE = dt.datetime(2024, 1, 1, 10, 0)

# Made-up order rows: optional id, time within ten minutes (or none), amounts.
order_rows = st.lists(st.tuples(
    st.one_of(st.none(), st.integers(0, 30).map(lambda i: f"ORD-{i:05d}")),
    st.one_of(st.none(), st.integers(0, 600_000_000)),
    st.integers(-1, 99), st.floats(-10, 1000, allow_nan=False).map(lambda x: round(x, 2)),
), min_size=1, max_size=25)


def _payloads(rows):
    out = []
    for oid, us, qty, price in rows:
        t = None if us is None else (BASE + dt.timedelta(microseconds=us)).isoformat()
        out.append(json.dumps({"order_id": oid, "user_id": "user_7", "quantity": qty,
                               "price": price, "order_time": t, "status": "CREATED"}))
    return out


@SETTINGS
@given(rows=order_rows)
def test_each_timed_order_counts_in_two_windows(spark, rows):
    orders = process_orders(decode_events(landing_df(spark, landing_rows(_payloads(rows))), ORDERS))
    total = order_metrics(orders).agg(F.sum("orders_count")).first()[0] or 0
    assert total == 2 * sum(1 for oid, us, _, _ in rows if oid is not None and us is not None)


@SETTINGS
@given(rows=order_rows)
def test_each_timed_click_falls_in_five_windows(spark, rows):
    clicks = spark.createDataFrame(
        [(None if us is None else BASE + dt.timedelta(microseconds=us), oid) for oid, us, _, _ in rows],
        "click_ts timestamp, user_id string")
    m = active_users_exact(clicks)
    windows_per_row = (clicks.where(F.col("click_ts").isNotNull())
                       .select(F.window("click_ts", "5 minutes", "1 minute")).count())
    assert windows_per_row == 5 * sum(1 for _, us, _, _ in rows if us is not None)
    assert m.where(F.col("active_users") < 0).count() == 0


@SETTINGS
@given(rows=order_rows, parts=st.integers(1, 7))
def test_metrics_do_not_depend_on_partitioning(spark, rows, parts):
    land = landing_df(spark, landing_rows(_payloads(rows)))
    one = order_metrics(process_orders(decode_events(land.coalesce(1), ORDERS))).collect()
    many = order_metrics(process_orders(decode_events(land.repartition(parts), ORDERS))).collect()
    assert_same_rows(one, many)


text = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30))


@SETTINGS
@given(rows=st.lists(st.tuples(text, text, st.one_of(st.none(), st.integers(-5, 10 ** 6)),
                               st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)),
                               st.one_of(st.none(), st.integers(0, 10 ** 15))),
                     min_size=1, max_size=20))
def test_encode_then_decode_is_identity(spark, rows):
    typed = spark.createDataFrame(
        [(a, b, "prod_1", q, p, None if q is None or p is None else q * p, "SHIPPED",
          None if us is None else dt.datetime(2026, 3, 14) + dt.timedelta(microseconds=us))
         for a, b, q, p, us in rows], ORDERS_PROCESSED)
    back = process_orders(decode_events(encode_orders(typed), ORDERS, keep=()))
    assert_same_rows(back.collect(), typed.collect())


@SETTINGS
@given(rows=st.lists(st.tuples(text, text, st.one_of(st.none(), st.sampled_from(["FATAL", "fatal", " WARN"]))),
                     min_size=1, max_size=20))
def test_error_text_survives_encoding(spark, rows):
    typed = spark.createDataFrame(
        [(f"ERR-{i:06d}", s, m, sev, dt.datetime(2026, 3, 14, 9, 40, i)) for i, (s, m, sev) in enumerate(rows)],
        ERRORS_PROCESSED)
    back = process_errors(decode_events(encode_errors(typed), ERRORS, keep=()))
    assert_same_rows(back.collect(), typed.collect())
    assert error_metrics(back).agg(F.sum("error_count")).first()[0] == 2 * len(rows)


# Made-up metric windows: ends on a 30-second grid around a short as-of range.
window_rows = st.lists(st.tuples(st.integers(-20, 60), st.integers(0, 9),
                                 st.one_of(st.none(), st.floats(0, 100, allow_nan=False))),
                       max_size=30)


@SETTINGS
@given(orders=window_rows, errors=window_rows, step=st.sampled_from([30, 60, 90]))
def test_tile_history_equals_brute_force(spark, orders, errors, step):
    from shoplens.plans.dashboard import tile_history

    start, end = dt.datetime(2024, 1, 1, 10, 0), dt.datetime(2024, 1, 1, 10, 12)

    def end_of(k):
        return start + dt.timedelta(seconds=30 * k)

    om = spark.createDataFrame(
        [(end_of(k) - dt.timedelta(minutes=1), end_of(k), n, r) for k, n, r in orders],
        "window_start timestamp, window_end timestamp, orders_count long, total_revenue double")
    em = spark.createDataFrame(
        [(end_of(k) - dt.timedelta(minutes=1), end_of(k), n) for k, n, _ in errors],
        "window_start timestamp, window_end timestamp, error_count long")
    got = tile_history(om, em, start, end, step_seconds=step).collect()
    want = []
    at = start
    while at <= end:
        cut = at - dt.timedelta(minutes=5)
        o = [(n, r) for k, n, r in orders if end_of(k) > cut]
        want.append((at, cut, sum(n for n, _ in o),
                     sum(r for _, r in o if r is not None), sum(n for k, n, _ in errors if end_of(k) > cut)))
        at += dt.timedelta(seconds=step)
    assert_same_rows(got, want, ordered=True)
