"""Alert rule: one alert per fatal service error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FATAL_ERROR = "FATAL_ERROR"
DESCRIPTION_PREFIX = "Fatal error in service: "


def fatal_alerts(errors: DataFrame, severity: str = "FATAL") -> DataFrame:
    """One alert row per error whose severity equals ``severity`` exactly.

    The match is case-sensitive and untrimmed; NULL never matches.  There is
    no time filter or throttling.  alert_id is a random UUID, so it differs
    between runs.  The description is NULL when service or message is.
    """
    return errors.where(F.col("severity") == F.lit(severity)).select(
        F.expr("uuid()").alias("alert_id"),
        F.lit(FATAL_ERROR).alias("alert_type"),
        F.concat(F.lit(DESCRIPTION_PREFIX), F.col("service_name"), F.lit(" - "),
                 F.col("error_message")).alias("description"),
        F.col("error_ts").alias("alert_timestamp"),
        F.lit(1.0).alias("metric_value"),
    )
