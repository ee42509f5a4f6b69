"""Topic sources: a message broker, or a folder of JSON text lines.

Both yield the landing columns (msg_partition, msg_offset, msg_ts, msg_key,
value), so decoding code does not care where records come from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_options(brokers: str, topic: str, starting_offsets: str = "latest",
                  fail_on_data_loss: bool = False,
                  max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Reader options for one broker topic: start at the latest offset, tolerate lost offsets.

    ``max_offsets_per_trigger`` caps a micro-batch (no cap by default), which
    bounds batch size when a stream catches up after downtime.
    """
    opts = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_topic(spark: SparkSession, brokers: str, topic: str, starting_offsets: str = "latest",
               fail_on_data_loss: bool = False,
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream one broker topic as landing columns (needs the Kafka connector on the classpath)."""
    opts = kafka_options(brokers, topic, starting_offsets, fail_on_data_loss, max_offsets_per_trigger)
    raw = spark.readStream.format("kafka").options(**opts).load()
    return raw.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def read_text_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a folder of JSON text lines, one message per line, as landing columns.

    Text lines carry no broker position; a random number in place of the
    offset makes every line a record of its own.
    """
    raw = spark.readStream.text(folder)
    return raw.select(
        F.lit(-1).alias("msg_partition"),
        F.xxhash64(F.uuid()).alias("msg_offset"),
        F.current_timestamp().alias("msg_ts"),
        F.lit(None).cast("string").alias("msg_key"),
        F.col("value"),
    )
