"""Streaming jobs over a landing folder: each consumes the whole landing and stops.

Every run gets its namespace, table folder and checkpoint folder under the
session's shared folder (``spark.checkpoint.dir``), runs its queries with an
``availableNow`` trigger, and returns the final table content.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.timeparse import parse_event_time
from shoplens.operators.serving import top_products
from shoplens.schemas import LANDING, TABLES, TOPICS
from shoplens.session import LARGE_STATE, hadoop_path, run_dir, session_conf
from shoplens.sources.catalog import ensure_tables
from shoplens.sources.landing import read_landing, read_landing_stream
from shoplens.streaming.pipeline import (active_users_exact_stream, await_pipeline,
                                         error_rate_stream, product_sales_stream, start_pipeline)
from shoplens.streaming.sinks import append_to_path, write_batch_once

AVAILABLE_NOW = {"availableNow": True}


def run_streams(spark: SparkSession, folder: str, only: list[str] | None = None,
                namespace: str | None = None, root: str | None = None,
                read_source: Callable[[str], DataFrame] | None = None, fmt: str = "parquet",
                properties: dict[str, str] | None = None) -> dict[str, str]:
    """Run the chosen queries to the end of the landing and return the full table names.

    A run that is given the ``namespace`` and ``root`` folder of an earlier
    one continues its tables and checkpoints and adds only new records; by
    default both are new.  ``read_source(topic)`` opens another source than
    the landing folder; missing tables are created in the format ``fmt`` with
    ``properties``.
    """
    root = root or run_dir(spark, "streams")
    tables = ensure_tables(spark, namespace or f"shop_{uuid.uuid4().hex[:10]}", fmt=fmt,
                           location=f"{root}/tables", properties=properties)
    with session_conf(spark, LARGE_STATE):
        queries = start_pipeline(spark, read_source or (lambda topic: read_landing_stream(spark, folder, topic)),
                                 tables, f"{root}/checkpoints", trigger=AVAILABLE_NOW, only=only)
    await_pipeline(spark, queries)
    return tables


def _one(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.table(run_streams(spark, folder, [table])[table])


def ingest_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _one(spark, folder, "orders_processed")


def ingest_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return _one(spark, folder, "clicks_processed")


def ingest_errors(spark: SparkSession, folder: str) -> DataFrame:
    return _one(spark, folder, "errors_processed")


def stream_order_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return _one(spark, folder, "orders_revenue_per_minute")


def stream_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return _one(spark, folder, "active_users_per_window")


def stream_error_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return _one(spark, folder, "errors_per_minute")


def stream_fatal_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return _one(spark, folder, "alerts")


def stream_active_users_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct users per closed 5-minute window, as a stream into its own folder."""
    root = run_dir(spark, "active-users-exact")
    users = active_users_exact_stream(read_landing_stream(spark, folder, "clicks"))
    with session_conf(spark, LARGE_STATE):
        q = append_to_path(users, f"{root}/table", f"{root}/checkpoint", trigger=AVAILABLE_NOW)
    await_pipeline(spark, {"active_users_exact": q})
    # The schema is given, because a table without any closed window has no file to take it from.
    return spark.read.schema(users.schema).parquet(f"{root}/table")


def stream_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Error rate per closed sliding minute, streamed from all three topics at once."""
    root = run_dir(spark, "error-rate")
    src = {t: read_landing_stream(spark, folder, t) for t in ("orders", "clicks", "errors")}
    rates = error_rate_stream(src["orders"], src["clicks"], src["errors"])
    with session_conf(spark, LARGE_STATE):
        q = append_to_path(rates, f"{root}/table", f"{root}/checkpoint", trigger=AVAILABLE_NOW)
    await_pipeline(spark, {"error_rate": q})
    return spark.read.schema(rates.schema).parquet(f"{root}/table")


def stream_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the most revenue in every closed 5-minute window.

    All products of a window come in the micro-batch after it closed, so each
    batch ranks its own windows and adds them to the table once.
    """
    root = run_dir(spark, "top-products")
    sales = product_sales_stream(read_landing_stream(spark, folder, "orders"))
    fs, table = hadoop_path(spark, f"{root}/table")
    fs.mkdirs(table)  # a topic without records brings no batch that would make it

    def add(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(top_products(batch), f"{root}/table", batch_id)

    with session_conf(spark, LARGE_STATE):
        q = (sales.writeStream.foreachBatch(add)
             .trigger(**AVAILABLE_NOW).option("checkpointLocation", f"{root}/checkpoint").start())
    await_pipeline(spark, {"top_products": q})
    return spark.read.schema(top_products(sales).schema).parquet(f"{root}/table").drop("batch")


def run_all_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Create the tables, run all seven queries at once, and count each table's rows."""
    tables = run_streams(spark, folder)
    counts = [spark.read.table(tables[t]).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(t).alias("table_name"), "row_count") for t in TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _table_sizes(spark: SparkSession, tables: dict[str, str], name: str) -> DataFrame:
    """Rows of each table, and the events that its windows count (NULL where windows hold none)."""
    counted = {"orders_revenue_per_minute": "orders_count", "errors_per_minute": "error_count"}
    out = None
    for table, full in tables.items():
        events: Column = F.sum(counted[table]) if table in counted else F.lit(None).cast("long")
        part = spark.read.table(full).agg(F.count(F.lit(1)).alias(name), events.alias("events")).select(
            F.lit(table).alias("table_name"), name, "events")
        out = part if out is None else out.unionByName(part)
    return out


def continue_all_streams(spark: SparkSession, folder: str, split: str = "2026-03-14 11:00:00",
                         fmt: str = "parquet", properties: dict[str, str] | None = None) -> DataFrame:
    """Run all seven queries twice on the same tables and checkpoints, and count what each run left.

    The landing arrives in two deliveries.  The first has the records that the
    broker took in before ``split``, but for each topic's lowest partition,
    which lands late; the second has all others.  The second run goes on with
    the windows and watermarks that the first left open: late records join
    open windows and are dropped from closed ones, and detail tables take all.
    """
    root, namespace = run_dir(spark, "continued-streams"), f"shop_{uuid.uuid4().hex[:10]}"
    before = F.col("msg_ts") < parse_event_time(F.lit(split))

    def deliver(first: bool) -> None:
        for topic in TOPICS:
            landing = read_landing(spark, folder, topic)
            in_first = before & (F.col("msg_partition") > landing.agg(F.min("msg_partition")).scalar())
            landing.where(in_first if first else ~in_first).write.mode("append").parquet(f"{root}/feed/{topic}")

    def run() -> dict[str, str]:
        return run_streams(spark, folder, namespace=namespace, root=root, fmt=fmt, properties=properties,
                           read_source=lambda topic: spark.readStream.schema(LANDING).parquet(f"{root}/feed/{topic}"))

    deliver(first=True)
    # Counted now, because the second run adds to the same tables.
    first = spark.createDataFrame(_table_sizes(spark, run(), "rows_first").drop("events").collect(),
                                  "table_name string, rows_first long")
    deliver(first=False)
    return first.join(_table_sizes(spark, run(), "rows_final"), "table_name").select(
        "table_name", "rows_first", "rows_final", "events")
