"""The streaming job: three topics feeding seven concurrent append queries.

Each builder turns a landing-shaped stream (msg_partition, msg_offset,
msg_ts, msg_key, value) into the rows of one table.  Sources that can repeat
a record (an at-least-once landing) set ``dedupe=True``: detail and alert
queries then remember every record key, so that even the latest record is kept
once, and metric queries count each record once per window inside the windowed
aggregation, which keeps open windows only.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators import windows as W
from shoplens.operators.alerts import fatal_alerts
from shoplens.operators.decode import decode_events
from shoplens.operators.process import PROCESSORS
from shoplens.schemas import RECORD_KEY, TOPICS
from shoplens.sources.catalog import ensure_tables
from shoplens.sources.landing import record_stream
from shoplens.streaming.sinks import append_to_table


def typed(landing: DataFrame, topic: str, keep_key: bool = False) -> DataFrame:
    keep = tuple(RECORD_KEY)
    rows = decode_events(landing, TOPICS[topic], keep=keep)
    return PROCESSORS[topic](rows, keep=keep if keep_key else ())


def detail_stream(landing: DataFrame, topic: str, dedupe: bool = True) -> DataFrame:
    """Typed detail rows; no watermark, so late records are kept."""
    src = record_stream(landing) if dedupe else landing
    return typed(src, topic)


def order_metrics_stream(landing: DataFrame, dedupe: bool = True,
                         watermark: str = W.ORDER_WINDOW[2]) -> DataFrame:
    return W.order_metrics(typed(landing, "orders", keep_key=True), watermark=watermark,
                           dedupe_on=RECORD_KEY if dedupe else None)


def error_metrics_stream(landing: DataFrame, dedupe: bool = True,
                         watermark: str = W.ERROR_WINDOW[2]) -> DataFrame:
    return W.error_metrics(typed(landing, "errors", keep_key=True), watermark=watermark,
                           dedupe_on=RECORD_KEY if dedupe else None)


def active_users_stream(landing: DataFrame, dedupe: bool = True,
                        watermark: str = W.USER_WINDOW[2], rsd: float = 0.05) -> DataFrame:
    # A distinct count ignores repeated records, so ``dedupe`` changes nothing here.
    return W.active_users(typed(landing, "clicks"), watermark=watermark, rsd=rsd)


def active_users_exact_stream(landing: DataFrame, dedupe: bool = True,
                              watermark: str = W.USER_WINDOW[2]) -> DataFrame:
    return W.active_users_exact(typed(landing, "clicks"), watermark=watermark)


def alerts_stream(landing: DataFrame, dedupe: bool = True) -> DataFrame:
    return fatal_alerts(detail_stream(landing, "errors", dedupe))


def error_rate_stream(orders: DataFrame, clicks: DataFrame, errors: DataFrame,
                      dedupe: bool = True, watermark: str = W.ERROR_WINDOW[2],
                      size: str = W.ERROR_WINDOW[0], slide: str = W.ERROR_WINDOW[1]) -> DataFrame:
    """Errors per user request (orders plus clicks) per closed sliding window.

    The three topics are stacked before one watermark on their common event
    time, so a window closes when the newest event of any topic has passed
    it by the delay.  Repeat landings count once per window.
    """
    def events(landing: DataFrame, topic: str, kind: str) -> DataFrame:
        t = typed(landing, topic, keep_key=True)
        severity = F.col("severity") if topic == "errors" else F.lit(None).cast("string")
        return t.select(*RECORD_KEY, F.lit(kind).alias("kind"), severity.alias("severity"),
                        F.col(TOPICS[topic].ts_col).alias("ts"))

    stacked = (events(orders, "orders", "o").unionByName(events(clicks, "clicks", "c"))
               .unionByName(events(errors, "errors", "e")))
    aggs = {
        "orders": F.count(F.when(F.col("kind") == "o", F.lit(1))),
        "clicks": F.count(F.when(F.col("kind") == "c", F.lit(1))),
        "errors": F.count(F.when(F.col("kind") == "e", F.lit(1))),
        "fatal_errors": F.count(F.when((F.col("kind") == "e") & (F.col("severity") == "FATAL"), F.lit(1))),
    }
    m = W.windowed_agg(stacked, "ts", size, slide, aggs, watermark=watermark,
                       dedupe_on=("kind", *RECORD_KEY) if dedupe else None,
                       carry=("kind", "severity"))
    requests = F.col("orders") + F.col("clicks")
    return m.withColumn("error_rate", F.when(requests > 0, F.col("errors") / requests))


def product_sales_stream(landing: DataFrame, dedupe: bool = True, watermark: str = W.ORDER_WINDOW[2]) -> DataFrame:
    """Orders, units and revenue per product and closed 5-minute window, every minute.

    A NULL product is a group, too: filtered before, its orders would not move the watermark.
    """
    aggs = {**W.order_metric_aggs(), "units": F.sum("quantity")}
    return W.windowed_agg(typed(landing, "orders", keep_key=True), "order_ts", "5 minutes", "1 minute", aggs, keys=("product_id",),
                          watermark=watermark, dedupe_on=RECORD_KEY if dedupe else None, carry=("order_id", "order_total", "quantity"))


# The seven queries: table name -> (topic read, builder).
QUERIES: dict[str, tuple[str, Callable[..., DataFrame]]] = {
    "orders_processed": ("orders", lambda s, d: detail_stream(s, "orders", d)),
    "clicks_processed": ("clicks", lambda s, d: detail_stream(s, "clicks", d)),
    "errors_processed": ("errors", lambda s, d: detail_stream(s, "errors", d)),
    "orders_revenue_per_minute": ("orders", order_metrics_stream),
    "active_users_per_window": ("clicks", active_users_stream),
    "errors_per_minute": ("errors", error_metrics_stream),
    "alerts": ("errors", alerts_stream),
}


def start_pipeline(spark: SparkSession, read_source: Callable[[str], DataFrame],
                   tables: dict[str, str], checkpoint_root: str, trigger: dict | None = None,
                   dedupe: bool = True, only: list[str] | None = None) -> dict[str, StreamingQuery]:
    """Start the seven append queries; ``read_source(topic)`` opens one topic stream.

    Every query opens its own source and keeps its own checkpoint under
    ``checkpoint_root``, so each resumes independently.
    """
    started: dict[str, StreamingQuery] = {}
    try:
        for table, (topic, build) in QUERIES.items():
            if only and table not in only:
                continue
            df = build(read_source(topic), dedupe)
            started[table] = append_to_table(df, tables[table], f"{checkpoint_root}/{table}",
                                             trigger=trigger)
    except Exception:
        for q in started.values():
            q.stop()
        raise
    return started


def await_pipeline(spark: SparkSession, queries: dict[str, StreamingQuery],
                   timeout_s: float | None = None, together: bool = False) -> None:
    """Block until the queries have ended; if one fails, stop the others and raise.

    With an ``availableNow`` trigger each query ends once its input is
    consumed, and all are awaited.  With a continuous trigger set
    ``together``: the end of any query then ends the job and stops the rest.
    """
    deadline = None if timeout_s is None else time.monotonic() + timeout_s
    pending = dict(queries)
    try:
        while pending:
            for name, q in list(pending.items()):
                if not q.isActive:
                    del pending[name]
                    if q.exception() is not None:
                        raise RuntimeError(f"streaming query for {name} failed: {q.exception()}")
                    if together:
                        return
            if pending:
                next(iter(pending.values())).awaitTermination(1)
            if deadline is not None and time.monotonic() > deadline:
                raise TimeoutError("streaming queries did not finish in time")
    finally:
        for q in pending.values():
            q.stop()


def run_live(spark: SparkSession, read_source: Callable[[str], DataFrame], namespace: str,
             checkpoint_root: str, table_root: str | None = None, fmt: str = "parquet",
             properties: dict[str, str] | None = None, trigger: dict | None = None,
             dedupe: bool = False, on_start: Callable[[dict[str, StreamingQuery]], None] | None = None) -> None:
    """Create missing tables, start all seven queries and run until one of them ends.

    Tables and checkpoints that exist already are continued.  For a lakehouse
    pass its ``fmt`` and table ``properties``.
    """
    tables = ensure_tables(spark, namespace, location=table_root, fmt=fmt, properties=properties)
    started = start_pipeline(spark, read_source, tables, checkpoint_root, trigger, dedupe)
    if on_start:
        on_start(started)
    await_pipeline(spark, started, together=True)
