"""Incidents of services: surges of fatal errors, and what users and sales felt of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.timeparse import parse_event_time
from shoplens.plans.detail import processed

MINUTE = "INTERVAL 1 minute"


def surges(errors: DataFrame, start: str, end: str) -> DataFrame:
    """Unbroken runs of minutes in which one service has over twice the average number of fatal errors.

    The average is that of all services together over all minutes from
    ``start`` to ``end``, quiet ones too.  A NULL service is one of its own.
    """
    first, last = (parse_event_time(F.lit(t)) for t in (start, end))
    fatal = errors.where((F.col("severity") == "FATAL") & (F.col("error_ts") >= first) & (F.col("error_ts") < last))
    per_minute = fatal.groupBy("service_name", F.date_trunc("minute", "error_ts").alias("minute")).agg(F.count(F.lit(1)).alias("n"))
    minutes = (F.unix_seconds(last) - F.unix_seconds(first)) / 60
    high = per_minute.where(F.col("n") * minutes > 2 * per_minute.agg(F.sum("n")).scalar())
    # Minutes in a row keep the same distance to their rank.
    rank = F.row_number().over(Window.partitionBy("service_name").orderBy("minute"))
    run = F.unix_seconds("minute") / 60 - rank
    return high.withColumn("run", run).groupBy("service_name", "run").agg(
        F.min("minute").alias("incident_start"), (F.max("minute") + F.expr(MINUTE)).alias("incident_end"),
        F.sum("n").alias("fatal_errors")).drop("run")


def incident_report(spark: SparkSession, folder: str, start: str = "2026-03-14 08:00:00",
                    end: str = "2026-03-14 14:00:00") -> DataFrame:
    """Every incident with its requests, failed requests, users hit, orders and revenue.

    Requests come from ``request_log.parquet`` beside the topics' landings;
    one with a status from 500 to 599 failed.  Requests and orders are
    aggregated per minute (failed ones per user, too) before they meet the
    incidents of that minute.
    """
    incidents = surges(processed(spark, folder, "errors", columns=("service_name", "severity")), start, end)
    failed = F.col("status").between(500, 599)
    requests = (spark.read.parquet(f"{folder.rstrip('/')}/request_log.parquet")
                .select("request_id", "request_ts", "user_id", "status").distinct()
                .groupBy(F.date_trunc("minute", "request_ts").alias("minute"), F.when(failed, F.col("user_id")).alias("user_hit"))
                .agg(F.count(F.lit(1)).alias("requests"), F.count_if(failed).alias("failed_requests")))
    orders = (processed(spark, folder, "orders", columns=("order_id", "order_total"))
              .groupBy(F.date_trunc("minute", "order_ts").alias("minute"))
              .agg(F.count("order_id").alias("orders_count"), F.sum("order_total").alias("total_revenue")))
    minute = F.explode(F.sequence("incident_start", F.col("incident_end") - F.expr(MINUTE), F.expr(MINUTE)))
    felt = incidents.withColumn("minute", minute).join(requests.unionByName(orders, allowMissingColumns=True), "minute", "left")
    key, counts = incidents.columns, ("requests", "failed_requests", "orders_count")
    per_user = felt.groupBy(*key, "user_hit").agg(*[F.sum(c).alias(c) for c in (*counts, "total_revenue")])
    total = {c: F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts}
    return per_user.groupBy(*key).agg(total["requests"], total["failed_requests"], F.count("user_hit").alias("users_hit"),
                                      total["orders_count"], F.sum("total_revenue").alias("total_revenue"))
