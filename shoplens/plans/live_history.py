"""Headline tiles as a viewer saw them at the time, from the windows that streams had closed by then.

A window row has two times: when it ends, and when the stream's watermark
closed it, which makes it visible.  Tile i counts the rows that were visible at
as_of i and end after its cutoff, so each row counts in one unbroken run of
tiles.  Rows with the same run are added up first and then spread over it; the
newest visible window is a running maximum over the tiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.timeparse import cut_to_millis
from shoplens.plans.dashboard import epoch_seconds
from shoplens.plans.replay import SPECS, US, batch_maxima, replayed_metrics

#: The tile that each measure feeds.
TILES = {"orders_count": "current_orders", "total_revenue": "current_revenue", "error_count": "current_errors"}


def _step_at(us: Column, t0: int, step_s: int) -> Column:
    """Number of the first tile whose as_of is at or after a time in microseconds."""
    return F.greatest(F.ceil((us - F.lit(t0 * US)) / F.lit(step_s * US)), F.lit(0)).cast("long")


def watermarks_at(maxima: DataFrame, delay_s: int, t0: int, n: int, step_s: int) -> DataFrame:
    """One row with the watermark in microseconds at each of the n tiles: after all batches that had ended by then."""
    at = _step_at(F.unix_micros("batch_start") + 60 * US, t0, step_s)
    per_tile = maxima.groupBy(at.alias("i")).agg(F.max("batch_max").alias("latest")).where(F.col("i") < n)
    grid = maxima.sparkSession.range(n).withColumnRenamed("id", "i").join(per_tile, "i", "left")
    latest = cut_to_millis(F.max("latest").over(Window.orderBy("i")))  # over n rows
    marks = grid.select("i", (F.unix_micros(latest) - delay_s * US).alias("watermark"))
    return marks.agg(F.sort_array(F.collect_list(F.struct("i", "watermark"))).alias("marks"))


def visible_runs(metrics: DataFrame, marks: DataFrame, t0: int, n: int, step_s: int, lookback_s: int) -> DataFrame:
    """Add ``first``, the tile that first shows a row (n: none does), and ``last``, the last that sums it up."""
    end = F.unix_micros("window_end")
    hidden = F.size(F.filter("marks.watermark", lambda w: w.isNull() | (w < end))).cast("long")
    last = F.least(_step_at(end + lookback_s * US, t0, step_s), F.lit(n)) - 1
    return metrics.join(F.broadcast(marks)).select("*", hidden.alias("first"), last.alias("last")).drop("marks")  # one row


def live_tiles(tables: dict[str, DataFrame], marks: dict[str, DataFrame], start: str, end: str,
               step_seconds: int = 60, lookback_seconds: int = 300) -> DataFrame:
    """Tiles at every step from ``start`` to ``end``, for the metric tables and watermarks of the three topics."""
    t0 = epoch_seconds(start)
    n = (epoch_seconds(end) - t0) // step_seconds + 1
    parts = []
    for topic, table in tables.items():
        seen = visible_runs(table, marks[topic], t0, n, step_seconds, lookback_seconds).where(F.col("first") < n)
        newest = F.struct("window_end", *(["active_users_approx"] if topic == "clicks" else []))
        parts.append(seen.groupBy(F.col("first").alias("i")).agg(F.max(newest).alias(f"newest_{topic}")))
        sums = [F.sum(m).alias(tile) for m, tile in TILES.items() if m in table.columns]
        if sums:
            runs = seen.where("first <= last").groupBy("first", "last").agg(*sums)
            parts.append(runs.select(F.explode(F.sequence("first", "last")).alias("i"), *[
                tile for tile in TILES.values() if tile in runs.columns]))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    newest = [f"newest_{topic}" for topic in tables]
    per_tile = stacked.groupBy("i").agg(*[F.sum(t).alias(t) for t in TILES.values()], *[F.max(c).alias(c) for c in newest])
    so_far = Window.orderBy("i")  # over n rows
    tiles = stacked.sparkSession.range(n).withColumnRenamed("id", "i").join(per_tile, "i", "left").select(
        "i", *TILES.values(), *[F.max(c).over(so_far).alias(c) for c in newest])
    as_of = F.timestamp_seconds(F.lit(t0) + F.col("i") * step_seconds)
    return tiles.select(
        as_of.alias("as_of"), (as_of - F.make_dt_interval(secs=F.lit(lookback_seconds))).alias("cutoff"),
        F.coalesce("current_orders", F.lit(0)).cast("long").alias("current_orders"),
        F.coalesce("current_revenue", F.lit(0.0)).alias("current_revenue"),
        F.coalesce("current_errors", F.lit(0)).cast("long").alias("current_errors"),
        F.coalesce("newest_clicks.active_users_approx", F.lit(0)).cast("long").alias("active_users"),
        F.col("newest_orders.window_end").alias("order_latest_ts"),
        F.col("newest_errors.window_end").alias("error_latest_ts"))


def kpi_history_live(spark: SparkSession, folder: str, start: str = "2026-03-14 08:00:00", end: str = "2026-03-14 14:00:00",
                     step_seconds: int = 60) -> DataFrame:
    """What the dashboard's tiles showed at every minute of the day, with each topic arriving in broker-time order."""
    t0 = epoch_seconds(start)
    n = (epoch_seconds(end) - t0) // step_seconds + 1
    marks = {topic: watermarks_at(batch_maxima(spark, folder, topic), spec.delay_s, t0, n, step_seconds)
             for topic, spec in SPECS.items()}
    return live_tiles({topic: replayed_metrics(spark, folder, topic) for topic in SPECS}, marks, start, end, step_seconds)
