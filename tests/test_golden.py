"""Golden cases: boundaries, NULLs and malformed payloads on small built inputs."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from shoplens.operators import serving as S
from shoplens.operators.alerts import fatal_alerts
from shoplens.operators.decode import decode_events
from shoplens.operators.process import process_clicks, process_errors, process_orders
from shoplens.operators.windows import active_users_exact, error_metrics, order_metrics
from shoplens.schemas import CLICKS, ERRORS, ORDERS
from tests.landing import landing_df, landing_rows


def T(h, m, s=0, us=0):
    return dt.datetime(2024, 1, 1, h, m, s, us)


# Made-up order payloads covering window bounds, a NULL id, a NULL quantity and a bad time.
ORDER_PAYLOADS = [
    '{"order_id":"ORD-00001","user_id":"user_1","product_id":"prod_1","quantity":2,"price":10.0,"order_time":"2024-01-01T10:00:10.250000","status":"CREATED"}',
    '{"order_id":"ORD-00002","user_id":"user_2","product_id":"prod_2","quantity":1,"price":100.5,"order_time":"2024-01-01T10:00:30","status":"SHIPPED"}',
    '{"order_id":"ORD-00003","user_id":"user_1","product_id":"prod_3","quantity":5,"price":400.0,"order_time":"2024-01-01T10:00:50","status":"CANCELLED"}',
    '{"order_id":null,"user_id":"user_3","product_id":"prod_1","quantity":1,"price":10.0,"order_time":"2024-01-01T10:01:05","status":"CREATED"}',
    '{"order_id":"ORD-00005","user_id":"user_4","product_id":"prod_4","quantity":null,"price":25.0,"order_time":"2024-01-01T10:02:10","status":"PROCESSING"}',
    '{"order_id":"ORD-00006","user_id":"user_5","product_id":"prod_5","quantity":1,"price":30.0,"order_time":"not-a-time","status":"DELIVERED"}',
]


def _orders(spark):
    return process_orders(decode_events(landing_df(spark, landing_rows(ORDER_PAYLOADS)), ORDERS))


def test_orders_typed_and_windowed(spark):
    orders = _orders(spark)
    assert orders.count() == 6
    assert orders.where(F.col("order_ts").isNull()).count() == 1
    got = {r.window_start: (r.orders_count, r.total_revenue) for r in order_metrics(orders).collect()}
    assert got == {
        T(9, 59, 30): (1, 20.0),
        T(10, 0): (3, 2120.5),
        T(10, 0, 30): (2, 2110.5),
        T(10, 1): (0, 10.0),
        T(10, 1, 30): (1, None),
        T(10, 2): (1, None),
    }


def test_order_tiles_sum_overlapping_windows_with_strict_cutoff(spark):
    m = order_metrics(_orders(spark))
    at = lambda as_of: (S.recent_orders(m, as_of).first()[0], S.recent_revenue(m, as_of).first()[0])
    assert at("2024-01-01 10:05:00") == (8, 4261.0)
    assert at("2024-01-01 10:05:30") == (7, 4241.0)
    assert at("2024-01-01 11:00:00") == (0, 0.0)
    assert S.order_trend(m, "2024-01-01 10:05:00").count() == 4


def test_order_tiles_without_overlap_count_each_order_once(spark):
    m = order_metrics(_orders(spark))
    # windows starting on whole minutes: 10:00 (3), 10:01 (0), 10:02 (1)
    assert S.recent_orders(m, "2024-01-01 10:05:00", whole_minutes_only=True).first()[0] == 4


# Made-up clicks: one user twice, a second user, and a NULL user much later.
CLICK_PAYLOADS = [
    '{"click_id":"CLK-0000001","user_id":"user_1","url":"/page/home","device_type":"mobile","click_time":"2024-01-01T10:00:10"}',
    '{"click_id":"CLK-0000002","user_id":"user_1","url":"/page/cart","device_type":"mobile","click_time":"2024-01-01T10:00:40"}',
    '{"click_id":"CLK-0000003","user_id":"user_2","url":"/page/home","device_type":"tablet","click_time":"2024-01-01T10:01:00"}',
    '{"click_id":"CLK-0000004","user_id":null,"url":"/page/home","device_type":"desktop","click_time":"2024-01-01T10:06:30"}',
]


def test_exact_active_users_per_window(spark):
    clicks = process_clicks(decode_events(landing_df(spark, landing_rows(CLICK_PAYLOADS)), CLICKS))
    got = {r.window_start: r.active_users for r in active_users_exact(clicks).collect()}
    want = {T(9, 56): 1, T(9, 57): 2, T(9, 58): 2, T(9, 59): 2, T(10, 0): 2, T(10, 1): 1}
    want.update({T(10, m): 0 for m in range(2, 7)})
    assert got == want
    users = active_users_exact(clicks).withColumnRenamed("active_users", "n")
    assert S.current_active_users(users, "n").first()[0] == 0


# Made-up errors: two fatal payment errors in one window, a NULL message, a lower-case severity.
ERROR_PAYLOADS = [
    '{"error_id":"ERR-000001","service_name":"payment-service","error_message":"Database connection timeout","severity":"FATAL","error_time":"2024-01-01T10:00:05"}',
    '{"error_id":"ERR-000002","service_name":"order-service","error_message":"Invalid user input","severity":"WARN","error_time":"2024-01-01T10:00:20"}',
    '{"error_id":"ERR-000003","service_name":"payment-service","error_message":"Service Unavailable","severity":"FATAL","error_time":"2024-01-01T10:00:35"}',
    '{"error_id":"ERR-000004","service_name":"frontend-web","error_message":null,"severity":"FATAL","error_time":"2024-01-01T10:00:40"}',
    '{"error_id":"ERR-000005","service_name":"order-service","error_message":"NullPointerException","severity":"fatal","error_time":"2024-01-01T10:00:45"}',
]


def test_error_groups_and_alerts(spark):
    errors = process_errors(decode_events(landing_df(spark, landing_rows(ERROR_PAYLOADS)), ERRORS))
    m = error_metrics(errors)
    rows = m.collect()
    assert len(rows) == 9
    counts = {(r.window_start, r.service_name, r.severity): r.error_count for r in rows}
    assert counts.pop((T(10, 0), "payment-service", "FATAL")) == 2
    assert set(counts.values()) == {1}
    assert S.recent_errors(m, "2024-01-01 10:05:00").first()[0] == 10
    alerts = fatal_alerts(errors).collect()
    assert sorted(a.alert_timestamp for a in alerts) == [T(10, 0, 5), T(10, 0, 35), T(10, 0, 40)]
    assert sum(a.description is None for a in alerts) == 1
    assert {a.alert_type for a in alerts} == {"FATAL_ERROR"} and {a.metric_value for a in alerts} == {1.0}
    assert len({a.alert_id for a in alerts}) == 3


def test_malformed_payloads_decode_without_dropping_rows(spark):
    # Made-up corrupt payloads: each kind of damage the decoder must tolerate.
    bad = ["not json", '{"order_id": "ORD-1", "us', "", "null", '[{"order_id": "ORD-2"}]', None,
           '\ufeff{"order_id": "ORD-3", "quantity": 2}',
           '{"order_id": 7, "quantity": "2", "price": "1.5", "Status": "X", "coupon": "Z"}',
           '{"order_id": "ORD-4", "quantity": 2.5, "price": 3}',
           '{"order_id": "a"} ] }', '{"order_id": "a"}}', '{"order_id": "a"},{"order_id": "b"}', '{"order_id": "a"} junk }']
    out = decode_events(landing_df(spark, landing_rows(bad)), ORDERS).orderBy("msg_offset").collect()
    assert len(out) == len(bad)
    for r in out[:6]:
        assert all(r[f] is None for f in ("order_id", "quantity", "price", "status"))
    assert (out[6].order_id, out[6].quantity) == ("ORD-3", 2)
    assert (out[7].order_id, out[7].quantity, out[7].price, out[7].status) == ("7", None, None, None)
    assert (out[8].quantity, out[8].price) == (None, 3.0)
    assert all(r.order_id is None for r in out[9:])


def test_event_time_grammar(spark):
    cases = {
        "2024-01-01T10:00:00Z": T(10, 0),
        "2024-01-01T10:00:00+07:00": T(3, 0),
        "2024-01-01 10:00:00.123": T(10, 0, 0, 123000),
        "2024-01-01": T(0, 0),
        "2024-01-01T10:00:00.123456": T(10, 0, 0, 123456),
        "2024-01-01T10:00:00.1234567": None,
        "": None, "N/A": None, "1704103200": None, "2024": None, "2024-02-30": None,
    }
    payloads = [json.dumps({"order_id": str(i), "order_time": t}) for i, t in enumerate(cases)]
    got = {r.order_id: r.order_ts for r in
           process_orders(decode_events(landing_df(spark, landing_rows(payloads)), ORDERS)).collect()}
    assert [got[str(i)] for i in range(len(cases))] == list(cases.values())


def test_lists_format_and_order(spark):
    from shoplens.functions.formatting import currency_text

    df = spark.createDataFrame([(0.125,), (1234.5,), (-5.0,), (None,), (2.675,)], "x double")
    assert [r[0] for r in df.select(currency_text("x")).collect()] == [
        "$0.12", "$1,234.50", "$-5.00", None, "$2.67"]
    top = S.latest_orders(_orders(spark), n=3).collect()
    assert [r.order_id for r in top] == ["ORD-00005", None, "ORD-00003"]
    assert top[0].order_total is None and top[2].order_total == "$2,000.00"
    assert top[0].order_time == "2024-01-01 10:02:10"
