"""Metric jobs: windowed metrics over whole tables, and the final stream tables.

``*_all`` functions aggregate every window, closed or not.  ``final_*``
functions give the content a stream writes when the whole topic arrives in
one micro-batch: the windows whose end is at or before the watermark, i.e.
the greatest event time (cut to milliseconds) minus the delay.  That
watermark is the greatest per-window maximum, taken by an unpartitioned
window function over the aggregated rows: the input is scanned once, and the
single task sees one row per window and group (a few thousand for a day of
data), never the events themselves.  Where groups are free text or users, the
watermark comes from a second scan of the event times instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.timeparse import cut_to_millis, parse_event_time
from shoplens.operators import windows as W
from shoplens.operators.anomalies import moving_anomalies
from shoplens.operators.sketches import minute_sketches, user_sketch, users_in, users_of_periods
from shoplens.plans.detail import landed, processed
from shoplens.schemas import TOPICS
from shoplens.session import run_dir

# What the metrics read besides the event time.  Distinct users need no
# de-duplication at all: a repeat landing changes neither a distinct count nor a maximum.
ORDER_COLUMNS = ("order_id", "order_total")
ERROR_COLUMNS = ("error_id", "service_name", "severity")


def _with_final_cut(metrics: DataFrame, delay: str) -> DataFrame:
    overall = F.max("_max_ts").over(Window.partitionBy())
    watermark = cut_to_millis(overall) - F.expr(f"INTERVAL {delay}")
    return (metrics.withColumn("_watermark", watermark)
            .where(F.col("window_end") <= F.col("_watermark"))
            .drop("_max_ts", "_watermark"))


def last_watermark(spark: SparkSession, folder: str, topic: str, delay: str) -> Column:
    """The watermark that a stream over the whole topic ends with, from a scan of the event times alone.

    For metrics whose groups are free text, which one task must not gather.
    """
    return cut_to_millis(landed(spark, folder, topic).agg(F.max(TOPICS[topic].ts_col)).scalar()) - F.expr(f"INTERVAL {delay}")


def order_metrics_all(spark: SparkSession, folder: str) -> DataFrame:
    return W.order_metrics(processed(spark, folder, "orders", columns=ORDER_COLUMNS))


def error_metrics_all(spark: SparkSession, folder: str) -> DataFrame:
    return W.error_metrics(processed(spark, folder, "errors", columns=ERROR_COLUMNS))


def active_users_approx_all(spark: SparkSession, folder: str) -> DataFrame:
    return W.active_users(landed(spark, folder, "clicks"))


def active_users_exact_all(spark: SparkSession, folder: str) -> DataFrame:
    return W.active_users_exact(landed(spark, folder, "clicks"))


def final_order_metrics(spark: SparkSession, folder: str) -> DataFrame:
    size, slide, delay = W.ORDER_WINDOW
    aggs = W.order_metric_aggs()
    m = W.paned_agg(processed(spark, folder, "orders", columns=ORDER_COLUMNS), "order_ts", size, slide, aggs,
                    {**{n: F.sum(n) for n in aggs}, "_max_ts": F.max("order_ts")})
    return _with_final_cut(m, delay)


def final_error_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return error_metrics_all(spark, folder).where(
        F.col("window_end") <= last_watermark(spark, folder, "errors", W.ERROR_WINDOW[2]))


def final_active_users(spark: SparkSession, folder: str) -> DataFrame:
    size, slide, delay = W.USER_WINDOW
    m = W.paned_agg(landed(spark, folder, "clicks"), "click_ts", size, slide, {"users": user_sketch("user_id")},
                    {"active_users_approx": users_in("users"), "_max_ts": F.max("click_ts")})
    return _with_final_cut(m, delay)


def final_active_users_exact(spark: SparkSession, folder: str) -> DataFrame:
    return active_users_exact_all(spark, folder).where(
        F.col("window_end") <= last_watermark(spark, folder, "clicks", W.USER_WINDOW[2]))


def active_users_any_period(spark: SparkSession, folder: str, start: str = "2026-03-14 08:01:00",
                            end: str = "2026-03-14 14:00:00") -> DataFrame:
    """Active users of the last hour and of the day so far, at every minute from ``start`` to ``end``.

    The clicks are read once, to store one sketch of users per minute; every
    period is answered from these.
    """
    path = f"{run_dir(spark, 'user-minutes')}/sketches"
    minute_sketches(landed(spark, folder, "clicks")).write.parquet(path)
    ends = spark.range(1).select(F.explode(F.sequence(
        parse_event_time(F.lit(start)), parse_event_time(F.lit(end)), F.expr("INTERVAL 1 minute"))).alias("as_of"))
    return users_of_periods(spark.read.parquet(path), ends).select(
        "as_of", F.col("users_recent").alias("users_last_hour"), "users_today")


def final_fatal_alerts(spark: SparkSession, folder: str) -> DataFrame:
    from shoplens.operators.alerts import fatal_alerts

    return fatal_alerts(processed(spark, folder, "errors"))


def metric_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes whose orders, or errors of one service, differ from the half hour before by over three deviations."""
    whole_minute = F.second("window_start") == 0
    orders = final_order_metrics(spark, folder).where(whole_minute).select(
        F.lit("orders").alias("metric"), F.lit(None).cast("string").alias("service_name"), "window_start",
        F.col("orders_count").alias("value"))
    errors = (final_error_metrics(spark, folder).where(whole_minute).groupBy("service_name", "window_start")
              .agg(F.sum("error_count").alias("value"))
              .select(F.lit("errors").alias("metric"), "service_name", "window_start", "value"))
    return moving_anomalies(orders.union(errors), ["metric", "service_name"])
