"""Broker-time replay, computed: what the live streams write when a topic's
records arrive in broker-time order, one micro-batch per broker minute.

In such a replay the watermark in force for a batch is the greatest event
time of all earlier batches, cut to milliseconds, minus the delay; a record
counts in each of its windows that ends after that watermark and is dropped
from the others.  These jobs compute that outcome directly on the whole
landing instead of running hundreds of sequential micro-batches:

* records are tagged with their batch minute, and one row per batch (its
  greatest event time and size) is aggregated;
* the watermark per batch is a running maximum over earlier batches, an
  ordered window over one row per broker minute (bounded by the time span,
  never by the number of events);
* the per-batch watermark joins back to the records (a small side, so
  adaptive execution broadcasts it), and every record's windows are judged
  against it.

``shoplens.streaming.replay`` runs the same replay as a real Structured
Streaming query, with checkpoints and restarts; the two agree exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.timeparse import ISO_EVENT_TIME, cut_to_millis
from shoplens.plans.detail import landed, processed
from shoplens.plans.metrics import ERROR_COLUMNS, ORDER_COLUMNS, last_watermark
from shoplens.schemas import RECORD_KEY, TOPICS

US = 1_000_000


@dataclass(frozen=True)
class ReplaySpec:
    """Window size, slide and watermark delay of one topic's metric, in seconds."""

    size_s: int
    slide_s: int
    delay_s: int

    @property
    def windows_per_event(self) -> int:
        return self.size_s // self.slide_s


SPECS = {
    "orders": ReplaySpec(60, 30, 120),
    "clicks": ReplaySpec(300, 60, 360),
    "errors": ReplaySpec(60, 30, 120),
}


def broker_minute(ts: str = "msg_ts") -> Column:
    us = F.unix_micros(F.col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(60 * US)))


def batch_maxima(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """Greatest event time of every batch: (batch_start, batch_max).  Repeat landings do not change it."""
    return (landed(spark, folder, topic, keep=("msg_ts",)).groupBy(broker_minute().alias("batch_start"))
            .agg(F.max(TOPICS[topic].ts_col).alias("batch_max")))


def replay_records(spark: SparkSession, folder: str, topic: str, columns: tuple[str, ...] = ()) -> DataFrame:
    """Records (each once) with their batch minute and the watermark in force.

    Columns: record key, msg_ts, batch_start, ``columns``, the event time, and
    watermark (NULL while no earlier batch held an event time).
    """
    spec = SPECS[topic]
    per_batch = batch_maxima(spark, folder, topic)
    earlier = Window.orderBy("batch_start").rowsBetween(Window.unboundedPreceding, -1)
    watermark = cut_to_millis(F.max("batch_max").over(earlier)) - F.make_dt_interval(secs=F.lit(spec.delay_s))
    typed = processed(spark, folder, topic, keep=(*RECORD_KEY, "msg_ts"), columns=columns)
    return typed.withColumn("batch_start", broker_minute()).join(
        per_batch.select("batch_start", watermark.alias("watermark")), "batch_start")


def windows_dropped(ts: Column, watermark: Column, spec: ReplaySpec) -> Column:
    """How many of the windows holding ``ts`` end at or before ``watermark``.

    The windows of an event end at base + size - j*slide for j = 0..n-1,
    base being the event time floored to the slide, so the count is closed
    form and needs no per-window rows.
    """
    us = F.unix_micros(ts)
    slide, size, n = spec.slide_s * US, spec.size_s * US, spec.windows_per_event
    base = us - F.pmod(us, F.lit(slide))
    first_dropped = F.ceil((base + F.lit(size) - F.unix_micros(watermark)) / F.lit(slide))
    kept = F.least(F.greatest(first_dropped, F.lit(0)), F.lit(n))
    return F.when(watermark.isNull(), F.lit(0)).otherwise(F.lit(n) - kept).cast("int")


def counted_users(condition: Column) -> Column:
    return F.approx_count_distinct(F.when(condition, F.col("user_id")), 0.05)


#: Per topic: what its metric groups by besides the window, the columns it reads, and its
#: measures over the events that meet a condition.
MEASURES: dict[str, tuple[tuple[str, ...], tuple[str, ...], dict[str, Callable[[Column], Column]]]] = {
    "orders": ((), ORDER_COLUMNS, {"orders_count": lambda c: F.count(F.when(c, F.col("order_id"))),
                                   "total_revenue": lambda c: F.sum(F.when(c, F.col("order_total")))}),
    "clicks": ((), ("user_id",), {"active_users_approx": counted_users}),
    "errors": (("service_name", "severity"), ERROR_COLUMNS, {"error_count": lambda c: F.count(F.when(c, F.col("error_id")))}),
}


def window_outcomes(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """Every window (or error group) that the last watermark closes, as the replay counted it and in full.

    Columns: window_start, window_end, the keys, n_counted and n_dropped (the
    window's events that came in time and too late), and each measure twice:
    under its own name over all events, with ``stored_`` before it over the
    counted ones.
    """
    t, spec = TOPICS[topic], SPECS[topic]
    keys, columns, measures = MEASURES[topic]
    timed = replay_records(spark, folder, topic, columns).where(F.col(t.ts_col).isNotNull())
    windows = timed.select(F.window(t.ts_col, f"{spec.size_s} seconds", f"{spec.slide_s} seconds").alias("w"), "*").withColumn(
        "counted", F.col("watermark").isNull() | (F.col("w.end") > F.col("watermark")))
    counted, every = F.col("counted"), F.lit(True)
    out = windows.groupBy("w", *keys).agg(
        F.count_if(counted).alias("n_counted"), F.count_if(~counted).alias("n_dropped"),
        *[measure(every).alias(name) for name, measure in measures.items()],
        *[measure(counted).alias(f"stored_{name}") for name, measure in measures.items()])
    closed = F.col("window_end") <= last_watermark(spark, folder, topic, f"{spec.delay_s} seconds")
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "*").drop("w").where(closed)


def counted_windows(outcomes: DataFrame, topic: str) -> DataFrame:
    """The metric table that the replay leaves, out of :func:`window_outcomes`: windows with at least one counted event."""
    keys, _, measures = MEASURES[topic]
    return outcomes.where("n_counted > 0").select(
        "window_start", "window_end", *keys, *[F.col(f"stored_{name}").alias(name) for name in measures])


def replayed_metrics(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    return counted_windows(window_outcomes(spark, folder, topic), topic)


def order_metrics_replay(spark: SparkSession, folder: str) -> DataFrame:
    return replayed_metrics(spark, folder, "orders")


def error_metrics_replay(spark: SparkSession, folder: str) -> DataFrame:
    return replayed_metrics(spark, folder, "errors")


def active_users_replay(spark: SparkSession, folder: str) -> DataFrame:
    return replayed_metrics(spark, folder, "clicks")


def late_records(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """Records dropped from at least one window: watermark, lag and windows dropped."""
    t, spec = TOPICS[topic], SPECS[topic]
    recs = replay_records(spark, folder, topic).where(F.col(t.ts_col).isNotNull())
    dropped = windows_dropped(F.col(t.ts_col), F.col("watermark"), spec)
    recs = recs.withColumn("windows_dropped", dropped).where(F.col("windows_dropped") >= 1)
    return recs.select(*RECORD_KEY, t.ts_col, "watermark",
                       (F.col("watermark") - F.col(t.ts_col)).alias("lag"), "windows_dropped")


def late_order_records(spark: SparkSession, folder: str) -> DataFrame:
    return late_records(spark, folder, "orders")


def late_click_records(spark: SparkSession, folder: str) -> DataFrame:
    return late_records(spark, folder, "clicks")


def late_error_records(spark: SparkSession, folder: str) -> DataFrame:
    return late_records(spark, folder, "errors")


def topic_progress(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """Per batch: its records, the watermark in force, and rows late for every window."""
    t, spec = TOPICS[topic], SPECS[topic]
    recs = replay_records(spark, folder, topic)
    all_late = (F.col(t.ts_col).isNotNull()
                & (windows_dropped(F.col(t.ts_col), F.col("watermark"), spec)
                   == spec.windows_per_event))
    per_batch = recs.groupBy("batch_start").agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.first("watermark").alias("watermark"),
        F.count(F.when(all_late, F.lit(1))).alias("late_rows"),
    )
    return per_batch.select(F.lit(topic).alias("topic"), "batch_start", "input_rows",
                            "watermark", "late_rows")


def replay_progress(spark: SparkSession, folder: str) -> DataFrame:
    parts = [topic_progress(spark, folder, t) for t in ("orders", "clicks", "errors")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
