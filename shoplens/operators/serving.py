"""Dashboard reads over the stored tables: KPI tiles, freshness, trend and lists.

The clock is always an explicit ``as_of`` (a UTC time); lookbacks are cut to
whole seconds and have no upper bound, like the dashboard's queries.  Each
function returns a DataFrame; results stay small because they are filtered,
aggregated or limited on the cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.formatting import (DATETIME_TEXT, TIME_OF_DAY_TEXT, currency_text,
                                           text_or_na, utc_text)
from shoplens.functions.timeparse import parse_event_time
from shoplens.schemas import HOUR

DEFAULT_AS_OF = "2026-03-14 14:00:00"
KPI_LOOKBACK = "5 minutes"
TREND_LOOKBACK = "30 minutes"
ALERT_LOOKBACK = "10 minutes"


def as_of_col(as_of: str | dt.datetime | Column | None) -> Column:
    """``as_of`` as a timestamp column: ISO text or naive datetimes are UTC; None is now."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
        as_of = as_of.isoformat(sep="T")
    return parse_event_time(F.lit(str(as_of)))


def cutoff_col(as_of: str | dt.datetime | Column | None, lookback: str) -> Column:
    """``as_of`` minus ``lookback``, cut to whole seconds."""
    return F.date_trunc("second", as_of_col(as_of) - F.expr(f"INTERVAL {lookback}"))


def since(df: DataFrame, col: str, as_of=DEFAULT_AS_OF, lookback: str = KPI_LOOKBACK,
          inclusive: bool = False) -> DataFrame:
    """Rows whose ``col`` is after (or, ``inclusive``, at or after) as_of - lookback.

    There is no upper bound, as in the dashboard's lookbacks; the comparison
    is on the bare column, so it reaches a Parquet scan as a pushed filter.
    """
    cut = cutoff_col(as_of, lookback)
    # Hours go by a window's end, which is never before its start.
    return from_hour(df, cut).where(F.col(col) >= cut if inclusive else F.col(col) > cut)


def from_hour(df: DataFrame, cutoff: Column) -> DataFrame:
    """Leave out the hours before the cutoff's in a table stored by hour; other tables stay whole."""
    return df.where(F.col(HOUR) >= F.date_trunc("hour", cutoff)) if HOUR in df.columns else df


def from_newest_hour(df: DataFrame, cutoff: Column) -> DataFrame:
    """:func:`from_hour`, but with the newest hour in any case, for values that count however old."""
    if HOUR not in df.columns:
        return df
    return df.where(F.col(HOUR) >= F.least(F.date_trunc("hour", cutoff), df.agg(F.max(HOUR)).scalar()))


def on_whole_minute(ts: str) -> Column:
    return (F.unix_micros(F.col(ts)) % F.lit(60_000_000)) == 0


def _recent(cutoff: Column, whole_minutes_only: bool) -> Column:
    cond = F.col("window_end") > cutoff
    if whole_minutes_only:
        cond = cond & on_whole_minute("window_start")
    return cond


def recent_total(metrics: DataFrame, measure: str, name: str, as_of=DEFAULT_AS_OF,
                 lookback: str = KPI_LOOKBACK, whole_minutes_only: bool = False,
                 default=0) -> DataFrame:
    """One row: the sum of ``measure`` over windows ending after the cutoff (strict).

    With ``whole_minutes_only`` only windows starting on a whole minute count,
    so sliding windows that overlap do not count an event twice.  No
    qualifying window gives ``default``.
    """
    cut = cutoff_col(as_of, lookback)
    return from_hour(metrics, cut).where(_recent(cut, whole_minutes_only)).agg(F.coalesce(F.sum(measure), F.lit(default)).alias(name))


def recent_orders(order_metrics: DataFrame, as_of=DEFAULT_AS_OF, lookback: str = KPI_LOOKBACK,
                  whole_minutes_only: bool = False) -> DataFrame:
    return recent_total(order_metrics, "orders_count", "current_orders", as_of, lookback,
                        whole_minutes_only, 0)


def recent_revenue(order_metrics: DataFrame, as_of=DEFAULT_AS_OF, lookback: str = KPI_LOOKBACK,
                   whole_minutes_only: bool = False) -> DataFrame:
    return recent_total(order_metrics, "total_revenue", "current_revenue", as_of, lookback,
                        whole_minutes_only, 0.0)


def recent_errors(error_metrics: DataFrame, as_of=DEFAULT_AS_OF, lookback: str = KPI_LOOKBACK,
                  whole_minutes_only: bool = False) -> DataFrame:
    return recent_total(error_metrics, "error_count", "current_errors", as_of, lookback,
                        whole_minutes_only, 0)


def freshness(metrics: DataFrame) -> DataFrame:
    """One row: the greatest window_end of the whole table and its UTC text ('N/A' if none)."""
    latest = metrics.agg(F.max("window_end").alias("latest_ts"))
    return latest.select("latest_ts", text_or_na(utc_text("latest_ts", DATETIME_TEXT)).alias("latest_text"))


def current_active_users(user_windows: DataFrame, measure: str = "active_users_approx",
                         name: str = "active_users") -> DataFrame:
    """One row: the measure of the newest window however old, or 0 without windows."""
    return user_windows.agg(
        F.coalesce(F.max_by(measure, "window_end"), F.lit(0)).cast("bigint").alias(name))


def order_trend(order_metrics: DataFrame, as_of=DEFAULT_AS_OF,
                lookback: str = TREND_LOOKBACK) -> DataFrame:
    """Windows starting at or after the cutoff with both measures present, oldest first."""
    return (since(order_metrics, "window_start", as_of, lookback, inclusive=True)
            .dropna(subset=["orders_count", "total_revenue"])
            .select("window_start", "window_end", "orders_count", "total_revenue")
            .orderBy("window_start"))


def recent_alerts(alerts: DataFrame, as_of=DEFAULT_AS_OF, lookback: str = ALERT_LOOKBACK,
                  n: int = 5) -> DataFrame:
    """The ``n`` newest alerts raised at or after the cutoff, with their UTC time of day."""
    top = (since(alerts, "alert_timestamp", as_of, lookback, inclusive=True)
           .orderBy(F.col("alert_timestamp").desc(), F.col("description").asc_nulls_last())
           .limit(n))
    return top.select("alert_type", "description",
                      utc_text("alert_timestamp", TIME_OF_DAY_TEXT).alias("alert_time"))


def top_products(sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the most revenue, to the cent, in each window; ties go by product_id.

    Rows without a product or without revenue have no rank.
    """
    order = Window.partitionBy("window_start", "window_end").orderBy(F.round("total_revenue", 2).desc(), "product_id")
    return (sales.where("product_id is not null and total_revenue is not null").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= n)
            .select("window_start", "window_end", "rank", "product_id", "orders_count", "units", "total_revenue"))


def latest_orders(orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` orders with the newest order_ts (NULL last), total shown as currency text."""
    top = orders.orderBy(
        F.col("order_ts").desc_nulls_last(), F.col("order_id").asc_nulls_last(),
        F.col("user_id").asc_nulls_last(), F.col("order_total").asc_nulls_last(),
        F.col("status").asc_nulls_last(),
    ).limit(n)
    return top.select("order_id", "user_id", currency_text("order_total").alias("order_total"),
                      "status", utc_text("order_ts", DATETIME_TEXT).alias("order_time"))


def latest_errors(errors: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` errors with the newest error_ts (NULL last), message shown whole."""
    top = errors.orderBy(
        F.col("error_ts").desc_nulls_last(), F.col("error_id").asc_nulls_last(),
        F.col("service_name").asc_nulls_last(), F.col("severity").asc_nulls_last(),
        F.col("error_message").asc_nulls_last(),
    ).limit(n)
    return top.select("service_name", "severity", "error_message",
                      utc_text("error_ts", DATETIME_TEXT).alias("error_time"))


def overview(order_metrics: DataFrame, user_windows: DataFrame, error_metrics: DataFrame,
             as_of=DEFAULT_AS_OF, lookback: str = KPI_LOOKBACK, whole_minutes_only: bool = False,
             users_measure: str = "active_users_approx") -> DataFrame:
    """All headline tiles for one ``as_of`` in one row, one pass over each table.

    Each table is reduced to one row by a conditional aggregate; the three
    single rows are stacked and folded into one, so no join is needed.
    """
    at = as_of_col(as_of)
    cut = cutoff_col(at, lookback)
    recent = _recent(cut, whole_minutes_only)
    orders = from_newest_hour(order_metrics, cut).agg(
        F.sum(F.when(recent, F.col("orders_count"))).alias("current_orders"),
        F.sum(F.when(recent, F.col("total_revenue"))).alias("current_revenue"),
        F.max("window_end").alias("order_latest_ts"),
    )
    errors = from_newest_hour(error_metrics, cut).agg(
        F.sum(F.when(recent, F.col("error_count"))).alias("current_errors"),
        F.max("window_end").alias("error_latest_ts"),
    )
    users = from_newest_hour(user_windows, cut).agg(F.max_by(users_measure, "window_end").cast("bigint").alias("active_users"))
    stacked = (orders.unionByName(errors, allowMissingColumns=True)
               .unionByName(users, allowMissingColumns=True))
    return stacked.agg(
        at.alias("as_of"),
        cut.alias("cutoff"),
        F.coalesce(F.max("current_orders"), F.lit(0)).cast("bigint").alias("current_orders"),
        F.coalesce(F.max("current_revenue"), F.lit(0.0)).alias("current_revenue"),
        F.coalesce(F.max("current_errors"), F.lit(0)).cast("bigint").alias("current_errors"),
        F.coalesce(F.max("active_users"), F.lit(0)).cast("bigint").alias("active_users"),
        F.max("order_latest_ts").alias("order_latest_ts"),
        F.max("error_latest_ts").alias("error_latest_ts"),
    )
