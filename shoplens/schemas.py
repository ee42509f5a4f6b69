"""Wire and table schemas, declared once.

The topic schemas describe the JSON payloads the producers send; the table
schemas describe what the streams append.  Table DDL is derived from these
StructTypes (see ``shoplens.sources.catalog``), so a column is never declared
twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Payload of one order message, in the producers' key order.
ORDER_PAYLOAD = _struct(
    ("order_id", S), ("user_id", S), ("product_id", S), ("quantity", I),
    ("price", D), ("order_time", S), ("status", S),
)
# Payload of one click message.
CLICK_PAYLOAD = _struct(
    ("click_id", S), ("user_id", S), ("url", S), ("device_type", S), ("click_time", S),
)
# Payload of one service-error message.
ERROR_PAYLOAD = _struct(
    ("error_id", S), ("service_name", S), ("error_message", S), ("severity", S), ("error_time", S),
)

# Columns every landed topic record carries besides its payload.
LANDING = _struct(
    ("msg_partition", I), ("msg_offset", L), ("msg_ts", TS), ("msg_key", S), ("value", S),
)
RECORD_KEY = ["msg_partition", "msg_offset"]

ORDERS_PROCESSED = _struct(
    ("order_id", S), ("user_id", S), ("product_id", S), ("quantity", I), ("price", D),
    ("order_total", D), ("status", S), ("order_ts", TS),
)
CLICKS_PROCESSED = _struct(
    ("click_id", S), ("user_id", S), ("url", S), ("device_type", S), ("click_ts", TS),
)
ERRORS_PROCESSED = _struct(
    ("error_id", S), ("service_name", S), ("error_message", S), ("severity", S), ("error_ts", TS),
)
ORDER_METRICS = _struct(
    ("window_start", TS), ("window_end", TS), ("orders_count", L), ("total_revenue", D),
)
ACTIVE_USERS = _struct(
    ("window_start", TS), ("window_end", TS), ("active_users_approx", L),
)
ERROR_METRICS = _struct(
    ("window_start", TS), ("window_end", TS), ("service_name", S), ("severity", S),
    ("error_count", L),
)
ALERTS = _struct(
    ("alert_id", S), ("alert_type", S), ("description", S), ("alert_timestamp", TS),
    ("metric_value", D),
)


@dataclass(frozen=True)
class Topic:
    """One event stream: its payload schema and the names of its key columns."""

    name: str
    payload: T.StructType
    id_col: str
    time_col: str
    ts_col: str
    processed_table: str


ORDERS = Topic("orders", ORDER_PAYLOAD, "order_id", "order_time", "order_ts", "orders_processed")
CLICKS = Topic("clicks", CLICK_PAYLOAD, "click_id", "click_time", "click_ts", "clicks_processed")
ERRORS = Topic("errors", ERROR_PAYLOAD, "error_id", "error_time", "error_ts", "errors_processed")
TOPICS = {t.name: t for t in (ORDERS, CLICKS, ERRORS)}

# The seven stored tables, in the order the pipeline creates them.
TABLES: dict[str, T.StructType] = {
    "orders_processed": ORDERS_PROCESSED,
    "clicks_processed": CLICKS_PROCESSED,
    "errors_processed": ERRORS_PROCESSED,
    "orders_revenue_per_minute": ORDER_METRICS,
    "active_users_per_window": ACTIVE_USERS,
    "errors_per_minute": ERROR_METRICS,
    "alerts": ALERTS,
}

# The time that tells which hour a row of a stored table belongs to.
TIME_COLUMNS = {
    "orders_processed": "order_ts", "clicks_processed": "click_ts", "errors_processed": "error_ts",
    "orders_revenue_per_minute": "window_end", "active_users_per_window": "window_end",
    "errors_per_minute": "window_end", "alerts": "alert_timestamp",
}
# Column that tables stored by hour have besides their own: the start of that hour.
HOUR = "event_hour"
