"""Dashboard jobs over the final metric, alert and detail tables.

The KPI tiles read the closed-window tables a live stream writes
(``shoplens.plans.metrics.final_*``); the lists read the detail tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators import serving as S
from shoplens.operators.windows import ERROR_WINDOW, ORDER_WINDOW
from shoplens.plans import metrics as M
from shoplens.plans.detail import landed, newest_records, processed
from shoplens.schemas import TOPICS


def kpi_orders(spark: SparkSession, folder: str, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    return S.recent_orders(M.final_order_metrics(spark, folder), as_of)


def kpi_revenue(spark: SparkSession, folder: str, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    return S.recent_revenue(M.final_order_metrics(spark, folder), as_of)


def kpi_errors(spark: SparkSession, folder: str, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    return S.recent_errors(M.final_error_metrics(spark, folder), as_of)


def kpi_orders_no_overlap(spark: SparkSession, folder: str, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    return S.recent_orders(M.final_order_metrics(spark, folder), as_of, whole_minutes_only=True)


def kpi_revenue_no_overlap(spark: SparkSession, folder: str, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    return S.recent_revenue(M.final_order_metrics(spark, folder), as_of, whole_minutes_only=True)


def order_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return S.freshness(M.final_order_metrics(spark, folder))


def error_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return S.freshness(M.final_error_metrics(spark, folder))


def kpi_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return S.current_active_users(M.final_active_users(spark, folder))


def kpi_active_users_exact(spark: SparkSession, folder: str) -> DataFrame:
    return S.current_active_users(M.final_active_users_exact(spark, folder), "active_users")


def kpi_overview(spark: SparkSession, folder: str, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    return S.overview(M.final_order_metrics(spark, folder), M.final_active_users(spark, folder),
                      M.final_error_metrics(spark, folder), as_of)


def kpi_overview_no_overlap(spark: SparkSession, folder: str, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    return S.overview(M.final_order_metrics(spark, folder),
                      M.final_active_users_exact(spark, folder),
                      M.final_error_metrics(spark, folder), as_of,
                      whole_minutes_only=True, users_measure="active_users")


def order_trend(spark: SparkSession, folder: str, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    return S.order_trend(M.final_order_metrics(spark, folder), as_of)


def recent_alerts(spark: SparkSession, folder: str, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    return S.recent_alerts(M.final_fatal_alerts(spark, folder), as_of)


def latest_orders(spark: SparkSession, folder: str) -> DataFrame:
    return S.latest_orders(newest_records(spark, folder, "orders"))


def latest_errors(spark: SparkSession, folder: str) -> DataFrame:
    return S.latest_errors(newest_records(spark, folder, "errors"))


def epoch_seconds(value: str | dt.datetime) -> int:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return int(value.timestamp())


def tile_history(order_metrics: DataFrame, error_metrics: DataFrame, start: str | dt.datetime,
                 end: str | dt.datetime, step_seconds: int = 60,
                 lookback_seconds: int = 300) -> DataFrame:
    """The recent-orders, revenue and errors tiles at every step from ``start`` to ``end``.

    Tile i sums the windows ending after cutoff_i = start + i*step - lookback,
    with no upper bound.  Instead of pairing every window with every as_of,
    each window is tagged with the number k of cutoffs it ends after (a
    closed-form ceiling), totals are summed per k, and the tile for cutoff i
    is the suffix sum over k > i.  The suffix sum runs over at most one row
    per grid point, a size fixed by the parameters, not by the data.
    """
    t0, t1 = epoch_seconds(start), epoch_seconds(end)
    if t1 < t0 or step_seconds <= 0:
        raise ValueError("need start <= end and a positive step")
    n = (t1 - t0) // step_seconds + 1
    first_cutoff = (t0 - lookback_seconds) * 1_000_000
    step = step_seconds * 1_000_000

    def tagged(df: DataFrame, cols: dict[str, str]) -> DataFrame:
        # k = number of grid cutoffs strictly before window_end, clamped to [0, n]
        behind = F.unix_micros("window_end") - F.lit(first_cutoff)
        k = F.least(F.greatest(F.ceil(behind / F.lit(step)), F.lit(0)), F.lit(n)).cast("long")
        return df.select(k.alias("k"), *[F.col(src).alias(dst) for dst, src in cols.items()])

    parts = tagged(order_metrics, {"o": "orders_count", "r": "total_revenue"}).unionByName(
        tagged(error_metrics, {"e": "error_count"}), allowMissingColumns=True)
    per_k = parts.groupBy("k").agg(F.sum("o").alias("o"), F.sum("r").alias("r"),
                                   F.sum("e").alias("e"))
    grid = per_k.sparkSession.range(n + 1).withColumnRenamed("id", "k")
    dense = grid.join(per_k, "k", "left")
    later = Window.orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, -1)
    suffix = dense.select(
        "k",
        F.sum("o").over(later).alias("o"),
        F.sum("r").over(later).alias("r"),
        F.sum("e").over(later).alias("e"),
    ).where(F.col("k") < n)
    as_of = F.timestamp_seconds(F.lit(t0) + F.col("k") * F.lit(step_seconds))
    return suffix.select(
        as_of.alias("as_of"),
        (as_of - F.make_dt_interval(secs=F.lit(lookback_seconds))).alias("cutoff"),
        F.coalesce(F.col("o"), F.lit(0)).cast("bigint").alias("current_orders"),
        F.coalesce(F.col("r"), F.lit(0.0)).alias("current_revenue"),
        F.coalesce(F.col("e"), F.lit(0)).cast("bigint").alias("current_errors"),
    ).orderBy("as_of")


def kpi_history(spark: SparkSession, folder: str, start: str = "2026-03-14 08:00:00",
                end: str = "2026-03-14 14:00:00", step_seconds: int = 60) -> DataFrame:
    """Headline tiles at every minute of the day's span, over the final metric tables."""
    return tile_history(M.final_order_metrics(spark, folder), M.final_error_metrics(spark, folder),
                        start, end, step_seconds)


def dashboard_pass(tables: dict[str, DataFrame], as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """One dashboard pass over the stored tables: every panel's rows, as
    (panel, position, content JSON).

    Panels: overview (all KPI tiles and freshness texts), trend, recent
    alerts, latest orders and latest errors, all for the same ``as_of``.
    ``tables`` maps the stored table names to DataFrames, e.g. from
    :func:`final_tables` or from ``spark.read.table``.
    """
    om = tables["orders_revenue_per_minute"]
    ov = S.overview(om, tables["active_users_per_window"], tables["errors_per_minute"], as_of).select(
        "*",
        S.text_or_na(S.utc_text("order_latest_ts")).alias("order_latest_text"),
        S.text_or_na(S.utc_text("error_latest_ts")).alias("error_latest_text"),
        S.currency_text("current_revenue").alias("current_revenue_text"),
    )
    panels = {
        "overview": (ov, None),
        "order_trend": (S.order_trend(om, as_of), F.col("window_start").asc()),
        "recent_alerts": (S.recent_alerts(tables["alerts"], as_of), None),
        "latest_orders": (S.latest_orders(tables["orders_processed"]), None),
        "latest_errors": (S.latest_errors(tables["errors_processed"]), None),
    }
    out = None
    for name, (df, order) in panels.items():
        position = (F.row_number().over(Window.orderBy(order)) if order is not None
                    else F.monotonically_increasing_id() + 1)
        part = df.select(F.lit(name).alias("panel"), position.cast("int").alias("position"),
                         F.to_json(F.struct(*df.columns)).alias("content"))
        out = part if out is None else out.unionByName(part)
    return out


def dashboard_refresh(spark: SparkSession, folder: str, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """One dashboard pass over the tables the streams build from the landing folder."""
    return dashboard_pass(final_tables(spark, folder), as_of)


def error_rate(spark: SparkSession, folder: str, size: str = ERROR_WINDOW[0],
               slide: str = ERROR_WINDOW[1]) -> DataFrame:
    """Errors per user request in each sliding window.

    Requests are orders plus clicks (one per record with an event time);
    error_rate = errors / requests, NULL when a window has errors but no
    requests.  fatal_errors counts severity exactly 'FATAL'.  All three
    topics are stacked and aggregated in one pass.
    """
    def events_of(topic: str, kind: str, columns: tuple[str, ...] = ()) -> DataFrame:
        severity = F.col("severity") if columns else F.lit(None).cast("string")
        return processed(spark, folder, topic, columns=columns).select(
            F.col(TOPICS[topic].ts_col).alias("ts"), F.lit(kind).alias("kind"), severity.alias("severity"))

    o, c, e = events_of("orders", "o"), events_of("clicks", "c"), events_of("errors", "e", ("severity",))
    events = o.unionByName(c).unionByName(e).where(F.col("ts").isNotNull())
    agg = events.groupBy(F.window("ts", size, slide).alias("w")).agg(
        F.count(F.when(F.col("kind") == "o", 1)).alias("orders"),
        F.count(F.when(F.col("kind") == "c", 1)).alias("clicks"),
        F.count(F.when(F.col("kind") == "e", 1)).alias("errors"),
        F.count(F.when((F.col("kind") == "e") & (F.col("severity") == "FATAL"), 1)).alias("fatal_errors"),
    )
    requests = F.col("orders") + F.col("clicks")
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "orders", "clicks", "errors", "fatal_errors",
        F.when(requests > 0, F.col("errors") / requests).alias("error_rate"),
    )


def final_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Error-rate windows a stream over all three topics writes when each topic
    arrives whole: window_end at or before the newest event time of any topic
    (cut to milliseconds) minus the 2 minute delay."""
    from shoplens.functions.timeparse import cut_to_millis

    latest = [landed(spark, folder, name).agg(F.max(topic.ts_col).alias("m")) for name, topic in TOPICS.items()]
    newest = latest[0].unionByName(latest[1]).unionByName(latest[2]).agg(F.max("m").alias("m"))
    watermark = cut_to_millis(newest.scalar()) - F.expr(f"INTERVAL {ERROR_WINDOW[2]}")
    return error_rate(spark, folder).where(F.col("window_end") <= watermark)


def final_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The seven stored tables as a stream reading each whole topic would leave them."""
    return {
        "orders_processed": processed(spark, folder, "orders"),
        "clicks_processed": processed(spark, folder, "clicks"),
        "errors_processed": processed(spark, folder, "errors"),
        "orders_revenue_per_minute": M.final_order_metrics(spark, folder),
        "active_users_per_window": M.final_active_users(spark, folder),
        "errors_per_minute": M.final_error_metrics(spark, folder),
        "alerts": M.final_fatal_alerts(spark, folder),
    }


# Table sizes: one row per stored table with its row count.
TABLE_SIZES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}"
    for t in ("orders_processed", "clicks_processed", "errors_processed",
              "orders_revenue_per_minute", "active_users_per_window", "errors_per_minute", "alerts"))


def run_sql(spark: SparkSession, text: str, tables: dict[str, DataFrame],
            args: dict | None = None) -> DataFrame:
    """Run caller-given SQL with each table visible under its name.

    Values go in as named parameters (``:name`` markers), never spliced into
    the text.  Temporary views that the caller has under these names come back.
    """
    own = {t.name: spark.table(t.name) for t in spark.catalog.listTables() if t.isTemporary and t.name in tables}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    try:
        return spark.sql(text, args=args or None)  # names are resolved here
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)
        for name, df in own.items():
            df.createOrReplaceTempView(name)


def sql_over_tables(spark: SparkSession, folder: str, text: str = TABLE_SIZES_SQL,
                    args: dict | None = None) -> DataFrame:
    return run_sql(spark, text, final_tables(spark, folder), args)

