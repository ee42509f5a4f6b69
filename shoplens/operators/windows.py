"""Sliding event-time window aggregation, for batch tables and streams alike.

Windows are epoch-aligned and half-open, [start, end).  A row with a NULL
event time joins no window.  On a stream, ``watermark`` bounds the state and
decides when a window is final; in append mode each window is written once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.timeparse import cut_to_millis
from shoplens.operators.sketches import user_sketch, users_in

ORDER_WINDOW = ("1 minute", "30 seconds", "2 minutes")
ERROR_WINDOW = ("1 minute", "30 seconds", "2 minutes")
USER_WINDOW = ("5 minutes", "1 minute", "6 minutes")


def windowed_agg(df: DataFrame, ts: str, size: str, slide: str, aggs: dict[str, Column],
                 keys: Sequence[str] = (), watermark: str | None = None,
                 dedupe_on: Sequence[str] | None = None,
                 carry: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``aggs`` per sliding window of ``ts`` and ``keys``.

    ``dedupe_on`` names a record key whose repeats must count once.  The
    window is then computed in two stages: first one row per window and
    record (carrying the ``carry`` columns), then the requested aggregates
    per window.  On a stream both stages keep only open windows in state, so
    the de-duplication is bounded by the same watermark as the metric.
    """
    if watermark:
        df = df.withWatermark(ts, watermark)
    # Behind the watermark, because a filter before it moves down to the scan and parses every payload again.
    df = df.where(F.col(ts).isNotNull())
    win = F.window(ts, size, slide).alias("window")
    if dedupe_on:
        firsts = [F.first(c).alias(c) for c in dict.fromkeys([*keys, *carry])
                  if c not in dedupe_on]
        df = df.groupBy(win, *dedupe_on).agg(*firsts)
        grouped = df.groupBy("window", *keys)
    else:
        grouped = df.groupBy(win, *keys)
    out = grouped.agg(*[c.alias(n) for n, c in aggs.items()])
    return out.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *keys, *aggs.keys(),
    )


MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def micros(duration: str) -> int:
    """Microseconds of a duration like '30 seconds'."""
    number, unit = duration.split()
    return int(number) * MICROS[unit.removesuffix("s")]


def paned_agg(df: DataFrame, ts: str, size: str, slide: str, parts: dict[str, Column], merged: dict[str, Column],
              keys: Sequence[str] = ()) -> DataFrame:
    """:func:`windowed_agg` of a table, with each event aggregated once instead of once per window.

    ``parts`` aggregates the disjoint panes that the windows' bounds cut time
    into, and ``merged`` combines panes of those names to windows.  A pane
    keeps its greatest event time in ``ts``.  Rows without a time fall out
    only after that, so the events are not parsed a second time to filter them.
    """
    if micros(size) % micros(slide):
        raise ValueError("a window must be a whole number of slides long")
    pane = F.floor(F.unix_micros(ts) / F.lit(micros(slide))).alias("pane")
    panes = df.groupBy(pane, *keys).agg(*[c.alias(n) for n, c in parts.items()], F.max(ts).alias(ts))
    return windowed_agg(panes, ts, size, slide, merged, keys=keys)


def order_metric_aggs() -> dict[str, Column]:
    return {
        "orders_count": F.count("order_id"),
        "total_revenue": F.sum("order_total"),
    }


def order_metrics(orders: DataFrame, size: str = ORDER_WINDOW[0], slide: str = ORDER_WINDOW[1],
                  watermark: str | None = None, dedupe_on: Sequence[str] | None = None) -> DataFrame:
    """Orders and revenue per window: count of non-NULL order_id, sum of order_total.

    Every status counts, cancelled too; a window of NULL-id rows counts 0 and
    a window without any order_total has NULL revenue.
    """
    if not orders.isStreaming:
        aggs = order_metric_aggs()
        return paned_agg(orders, "order_ts", size, slide, aggs, {n: F.sum(n) for n in aggs})
    return windowed_agg(orders, "order_ts", size, slide, order_metric_aggs(),
                        watermark=watermark, dedupe_on=dedupe_on,
                        carry=("order_id", "order_total"))


def error_metrics(errors: DataFrame, size: str = ERROR_WINDOW[0], slide: str = ERROR_WINDOW[1],
                  watermark: str | None = None, dedupe_on: Sequence[str] | None = None) -> DataFrame:
    """Errors per window, service_name and severity (exact text; NULL is its own group)."""
    keys, aggs = ("service_name", "severity"), {"error_count": F.count("error_id")}
    if not errors.isStreaming:
        return paned_agg(errors, "error_ts", size, slide, aggs, {"error_count": F.sum("error_count")}, keys)
    return windowed_agg(errors, "error_ts", size, slide, aggs, keys=keys, watermark=watermark,
                        dedupe_on=dedupe_on, carry=("error_id",))


def active_users(clicks: DataFrame, size: str = USER_WINDOW[0], slide: str = USER_WINDOW[1],
                 watermark: str | None = None, rsd: float = 0.05) -> DataFrame:
    """Approximate distinct non-NULL user_id per window.

    A distinct count is unchanged by repeated records, so no de-duplication
    is needed before it.  Streams use HyperLogLog++ at ``rsd``, tables one
    sketch per pane (see ``shoplens.operators.sketches``).
    """
    if not clicks.isStreaming:
        return paned_agg(clicks, "click_ts", size, slide, {"users": user_sketch("user_id")},
                         {"active_users_approx": users_in("users")})
    return windowed_agg(clicks, "click_ts", size, slide,
                        {"active_users_approx": F.approx_count_distinct("user_id", rsd)},
                        watermark=watermark)


def active_users_exact(clicks: DataFrame, size: str = USER_WINDOW[0], slide: str = USER_WINDOW[1],
                       watermark: str | None = None) -> DataFrame:
    """Exact distinct non-NULL user_id per window.

    Built as two aggregations, one row per (window, user) and then a count
    per window, which works on streams too (a distinct aggregate does not) and
    keeps a heavy user from concentrating rows: each task pre-aggregates its
    own rows of that user before the shuffle.
    """
    df = clicks
    if watermark:
        df = df.withWatermark("click_ts", watermark)
    if not df.isStreaming:  # one row per user and pane; see paned_agg for the filter
        pane = F.floor(F.unix_micros("click_ts") / F.lit(micros(slide)))
        df = df.groupBy(pane, "user_id").agg(F.max("click_ts").alias("click_ts"))
    per_user = df.where(F.col("click_ts").isNotNull()).groupBy(F.window("click_ts", size, slide).alias("window"), "user_id").agg(
        F.count(F.lit(1)).alias("_rows"))
    out = per_user.groupBy("window").agg(F.count("user_id").alias("active_users"))
    return out.select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "active_users")


def closed_windows(metrics: DataFrame, max_event_time: Column, delay: str) -> DataFrame:
    """Windows a stream would have written once its watermark reached
    ``max_event_time`` (cut to milliseconds) minus ``delay``: window_end <= watermark."""
    watermark = cut_to_millis(max_event_time) - F.expr(f"INTERVAL {delay}")
    return metrics.where(F.col("window_end") <= watermark)
