"""Typing decoded events into the rows of the three detail tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.timeparse import parse_event_time


def process_orders(orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """order_ts from order_time and order_total = quantity * price (unrounded)."""
    return orders.select(
        *keep, "order_id", "user_id", "product_id", "quantity", "price",
        (F.col("quantity") * F.col("price")).alias("order_total"),
        "status", parse_event_time("order_time").alias("order_ts"),
    )


def process_clicks(clicks: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """click_ts from click_time."""
    return clicks.select(
        *keep, "click_id", "user_id", "url", "device_type",
        parse_event_time("click_time").alias("click_ts"),
    )


def process_errors(errors: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """error_ts from error_time; every text field passes through untouched."""
    return errors.select(
        *keep, "error_id", "service_name", "error_message", "severity",
        parse_event_time("error_time").alias("error_ts"),
    )


PROCESSORS = {"orders": process_orders, "clicks": process_clicks, "errors": process_errors}
