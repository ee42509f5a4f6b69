"""Publishing encoded messages to a broker topic or a folder of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_text(messages: DataFrame, folder: str, mode: str = "append") -> None:
    """Write the ``value`` column as text lines, one JSON message per line."""
    messages.select("value").write.mode(mode).text(folder)


def publish_kafka(messages: DataFrame, brokers: str, topic: str) -> None:
    """Send the ``value`` column to a broker topic, with no key (needs the Kafka connector)."""
    (messages.select("value").write.format("kafka")
     .option("kafka.bootstrap.servers", brokers).option("topic", topic).save())
