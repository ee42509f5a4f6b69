"""Encoding typed rows back into wire messages, for replay or backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.jsoncodec import encode_payload, wire_time


def encode_orders(orders: DataFrame) -> DataFrame:
    """One ``value`` per order row; order_time is order_ts as zone-less microsecond UTC text."""
    return orders.select(encode_payload(
        F.col("order_id"), F.col("user_id"), F.col("product_id"), F.col("quantity"),
        F.col("price"), wire_time("order_ts").alias("order_time"), F.col("status"),
    ).alias("value"))


def encode_clicks(clicks: DataFrame) -> DataFrame:
    return clicks.select(encode_payload(
        F.col("click_id"), F.col("user_id"), F.col("url"), F.col("device_type"),
        wire_time("click_ts").alias("click_time"),
    ).alias("value"))


def encode_errors(errors: DataFrame) -> DataFrame:
    return errors.select(encode_payload(
        F.col("error_id"), F.col("service_name"), F.col("error_message"), F.col("severity"),
        wire_time("error_ts").alias("error_time"),
    ).alias("value"))


ENCODERS = {"orders": encode_orders, "clicks": encode_clicks, "errors": encode_errors}
