"""Sketches of distinct users: small summaries that merge to any set of rows or periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: A sketch has 2^12 places: estimates are off by 1.6 % (one sigma), and few users are counted exactly.
SKETCH_BITS = 12


def user_sketch(user: str) -> Column:
    """Aggregate: sketch of the distinct non-NULL users."""
    return F.hll_sketch_agg(user, F.lit(SKETCH_BITS))


def users_in(sketches: str) -> Column:
    """Aggregate: estimated distinct users of all sketches together."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))


def minute_sketches(clicks: DataFrame) -> DataFrame:
    """One row per minute with clicks: (minute, users)."""
    minute = F.date_trunc("minute", "click_ts").alias("minute")
    return clicks.groupBy(minute).agg(user_sketch("user_id").alias("users")).where("minute is not null")


def users_of_periods(sketches: DataFrame, ends: DataFrame, lookback_s: int = 3600) -> DataFrame:
    """Users before each ``as_of`` of ``ends`` (whole minutes): of the last ``lookback_s`` seconds and of the UTC day so far.

    Reads stored minutes only.  They are merged in time order, a day in a task:
    1440 small rows, however many clicks they stand for.
    """
    day = F.floor(F.unix_seconds("last") / F.lit(86_400))
    # A period ends with the minute before as_of; that minute need not have clicks.
    minutes = sketches.select(F.col("minute").alias("last"), "users", F.lit(None).cast("timestamp").alias("as_of"))
    asked = ends.select((F.col("as_of") - F.expr("INTERVAL 1 minute")).alias("last"), F.lit(None).cast("binary").alias("users"), "as_of")
    rows = minutes.unionByName(asked).withColumn("at", F.unix_seconds("last"))
    today = W.partitionBy(day).orderBy("at").rangeBetween(W.unboundedPreceding, W.currentRow)
    days_back = -(-lookback_s // 86_400)
    copies = rows.select("*", F.explode(F.sequence(day, day + F.when(F.col("as_of").isNull(), days_back).otherwise(0))).alias("day"))
    recent = W.partitionBy("day").orderBy("at").rangeBetween(60 - lookback_s, W.currentRow)
    per_day = (rows.select("as_of", users_over("users", today).alias("users_today")).where("as_of is not null"))
    per_lookback = copies.select("as_of", "day", day.alias("own_day"), users_over("users", recent).alias("users_recent")).where(
        "as_of is not null and day = own_day")
    return per_lookback.select("as_of", "users_recent").join(per_day, "as_of")


def users_over(sketches: str, frame: W) -> Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketches).over(frame)), F.lit(0))
