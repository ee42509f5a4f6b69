"""Landed topic records: raw consumer dumps of the three event topics.

A landing holds one row per record as a consumer received it: topic
partition, offset, broker time, key and the untouched JSON payload.  The
landing is at-least-once, so a record can appear more than once as identical
rows; (msg_partition, msg_offset) names a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.schemas import LANDING, RECORD_KEY

# File name of each topic's landing inside a landing folder.
LANDING_FILES = {
    "orders": "order_messages.parquet",
    "clicks": "click_messages.parquet",
    "errors": "error_messages.parquet",
}


def landing_path(folder: str, topic: str) -> str:
    return f"{folder.rstrip('/')}/{LANDING_FILES[topic]}"


def read_landing(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """Batch read of one topic's landing."""
    return spark.read.parquet(landing_path(folder, topic))


def read_landing_stream(spark: SparkSession, folder: str, topic: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one topic's landing, from its earliest record.

    The landing is one file or a folder of files, as for :func:`read_landing`;
    files that come to a folder later are read, too.  The schema is fixed, never inferred.
    """
    reader = spark.readStream.schema(LANDING)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Given as a pattern, because a stream takes a plain path for a folder.
    return reader.parquet(f"{folder.rstrip('/')}/{{{LANDING_FILES[topic]}}}")


def records(df: DataFrame) -> DataFrame:
    """One row per record: repeat landings of a (partition, offset) are dropped.

    ``df`` must carry the record key.  Rows that share a record key are
    identical copies, so dropping whole-row duplicates of the projected
    columns keeps exactly one row per record; unlike keeping the first row
    per key, this runs as a hash aggregation with a map-side pre-merge, so a
    copy never crosses the shuffle twice.  Project to the needed columns
    first: only those are shuffled.  Retried payloads sit at new offsets and
    stay.
    """
    missing = [c for c in RECORD_KEY if c not in df.columns]
    if missing:
        raise ValueError(f"records() needs the record key columns, missing {missing}")
    return df.distinct()


def typed_records(df: DataFrame, ts_col: str) -> DataFrame:
    """:func:`records` for typed rows whose event time is ``ts_col``.

    The event time travels through the de-duplication as an aggregate value
    (the greatest of identical copies) rather than as a grouping key.
    Filters on it, such as the NULL-time filter of event-time windows, then
    stay above the de-duplication: they run once per record, after the
    record shuffle, instead of being pushed down to the scan where they would
    parse every payload a second time before the shuffle.
    """
    missing = [c for c in RECORD_KEY if c not in df.columns]
    if missing:
        raise ValueError(f"typed_records() needs the record key columns, missing {missing}")
    keys = [c for c in df.columns if c != ts_col]
    return df.groupBy(*keys).agg(F.max(ts_col).alias(ts_col)).select(*df.columns)


def record_stream(df: DataFrame) -> DataFrame:
    """Streaming form of :func:`records`: each record once, however late it lands.

    Exactness needs the key of every record in state, so the state grows with
    the landing; a source that never repeats a record should skip this step.
    """
    return df.dropDuplicates(RECORD_KEY)
