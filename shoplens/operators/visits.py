"""Visits: a user's events with no long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.windows import micros
from shoplens.schemas import RECORD_KEY


def user_visits(clicks: DataFrame, orders: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """One row per visit: its bounds, clicks, orders, revenue and the url of its first click.

    Both sides carry the record key.  An event more than ``gap`` after its
    user's last one opens a new visit; events without a user or time are left
    out.  Time is cut into cells as long as the gap: one holds events of one visit only,
    so each user's cells are aggregated first, and only one row per cell is
    put in order, however busy the user.
    """
    click = F.struct("click_ts", *RECORD_KEY, "url")
    clicked = clicks.select("user_id", F.col("click_ts").alias("ts"), click.alias("click"))
    ordered = orders.select("user_id", F.col("order_ts").alias("ts"), F.lit(1).alias("order"), "order_total")
    events = clicked.unionByName(ordered, allowMissingColumns=True).where("user_id is not null and ts is not null")
    cell = F.floor(F.unix_micros("ts") / F.lit(micros(gap)))
    cells = events.groupBy("user_id", cell.alias("cell")).agg(
        F.min("ts").alias("visit_start"), F.max("ts").alias("visit_end"), F.count("click").alias("clicks"),
        F.count("order").alias("orders"), F.sum("order_total").alias("total_revenue"), F.min("click").alias("click"))
    in_order = Window.partitionBy("user_id").orderBy("cell")
    pause = F.unix_micros("visit_start") - F.unix_micros(F.lag("visit_end").over(in_order))
    opened = cells.withColumn("opens", F.when(pause <= micros(gap), 0).otherwise(1))
    return opened.withColumn("visit", F.sum("opens").over(in_order)).groupBy("user_id", "visit").agg(
        F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), F.sum("clicks").alias("clicks"),
        F.sum("orders").alias("orders"), F.sum("total_revenue").alias("total_revenue"), F.min("click")["url"].alias("first_url")).drop("visit")
