"""Payload decoding: landed records to the topic's typed payload fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.jsoncodec import decode_payload
from shoplens.schemas import RECORD_KEY, Topic


def decode_events(df: DataFrame, topic: Topic, keep: tuple[str, ...] = tuple(RECORD_KEY)) -> DataFrame:
    """Decode ``value`` into the topic's payload fields, keeping every row.

    ``keep`` names landing columns carried alongside (the record key by
    default).  A payload that is not a JSON object decodes to all NULLs.
    """
    decoded = df.select(*keep, decode_payload("value", topic.payload).alias("_e"))
    return decoded.select(*keep, *[F.col("_e." + f.name).alias(f.name) for f in topic.payload.fields])
