"""Minutes that stand out from the ones before them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W


def moving_anomalies(points: DataFrame, keys: list[str], points_before: int = 30, sigmas: int = 3) -> DataFrame:
    """Points (``window_start``, whole-number ``value``) that differ from their moving average.

    The baseline is the mean and population standard deviation of the points
    just before in the same series of ``keys``; the first ones of a series have
    none and are not judged.  The comparison is made in whole numbers, so that
    on a flat baseline every other value stands out and an equal one never.
    """
    before = W.partitionBy(*keys).orderBy("window_start").rowsBetween(-points_before, -1)
    n, value = F.lit(points_before), F.col("value")
    sums = points.select("*", F.count("value").over(before).alias("n"), F.sum("value").over(before).alias("s"),
                         F.sum(value * value).over(before).alias("q")).where(F.col("n") == n)
    spread = n * F.col("q") - F.col("s") * F.col("s")
    distance = n * value - F.col("s")
    return sums.where(distance * distance > sigmas * sigmas * spread).select(
        *keys, "window_start", "value", (F.col("s") / n).alias("moving_avg"), (F.sqrt(spread) / n).alias("moving_stddev"))
