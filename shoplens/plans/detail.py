"""Detail jobs: decode landed records, type them, report bad ones, re-encode them.

Each job takes a landing folder holding the three topic landings and returns
a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators import visits
from shoplens.operators.attribution import with_last_click
from shoplens.operators.decode import decode_events
from shoplens.operators.encode import ENCODERS
from shoplens.operators.process import PROCESSORS
from shoplens.operators.quality import field_report, malformed_report
from shoplens.schemas import RECORD_KEY, TOPICS
from shoplens.sources.landing import read_landing, records, typed_records


def decoded(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """One row per record with its record key and decoded payload fields."""
    t = TOPICS[topic]
    return records(decode_events(read_landing(spark, folder, topic), t))


def landed(spark: SparkSession, folder: str, topic: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed detail rows as they landed, repeats included: enough for maxima and distinct counts."""
    return PROCESSORS[topic](decode_events(read_landing(spark, folder, topic), TOPICS[topic], keep=keep), keep=keep)


def processed(spark: SparkSession, folder: str, topic: str, keep: tuple[str, ...] = (),
              columns: tuple[str, ...] | None = None) -> DataFrame:
    """One typed detail row per record (repeat landings once, retries again).

    ``keep`` names landing columns to carry along (e.g. the record key), and
    ``columns`` the typed columns that the job needs besides the event time
    (all by default): only these cross the network when repeats are dropped.
    """
    t = TOPICS[topic]
    carried = tuple(dict.fromkeys([*RECORD_KEY, *keep]))
    rows = landed(spark, folder, topic, carried)
    if columns is not None:
        rows = rows.select(*carried, *columns, t.ts_col)
    typed = typed_records(rows, t.ts_col)
    return typed.select(*keep, *[c for c in typed.columns if c not in carried])


def newest_records(spark: SparkSession, folder: str, topic: str, n: int = 10) -> DataFrame:
    """Typed detail rows that hold the ``n`` newest records of the topic, each once, and few others.

    Minutes are counted first, each with at most as many records as it has
    (different places in a bitmap), so that repeats are dropped only among the
    rows from the minute on that makes up ``n``.  With fewer timed records
    than that, all rows are taken.
    """
    t = TOPICS[topic]
    place = F.bitmap_bit_position(F.pmod(F.xxhash64(*RECORD_KEY), F.lit(32_768)))
    minutes = landed(spark, folder, topic, tuple(RECORD_KEY)).groupBy(F.date_trunc("minute", t.ts_col).alias("minute")).agg(
        F.bitmap_count(F.bitmap_construct_agg(place)).alias("found"), F.max(t.ts_col).alias("latest")).where("latest is not null")
    newest = minutes.orderBy(F.desc("minute")).limit(n)  # n minutes hold n records at least
    so_far = F.sum("found").over(Window.orderBy(F.desc("minute")))
    since = newest.select("minute", so_far.alias("so_far")).where(F.col("so_far") >= n).agg(F.max("minute")).scalar()
    rows = landed(spark, folder, topic, tuple(RECORD_KEY))
    return typed_records(rows.where(since.isNull() | (F.col(t.ts_col) >= since)), t.ts_col).drop(*RECORD_KEY)


def decode_order_messages(spark: SparkSession, folder: str) -> DataFrame:
    return decoded(spark, folder, "orders")


def decode_click_messages(spark: SparkSession, folder: str) -> DataFrame:
    return decoded(spark, folder, "clicks")


def decode_error_messages(spark: SparkSession, folder: str) -> DataFrame:
    return decoded(spark, folder, "errors")


def orders_processed(spark: SparkSession, folder: str) -> DataFrame:
    return processed(spark, folder, "orders")


def clicks_processed(spark: SparkSession, folder: str) -> DataFrame:
    return processed(spark, folder, "clicks")


def errors_processed(spark: SparkSession, folder: str) -> DataFrame:
    return processed(spark, folder, "errors")


def malformed_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: landed rows, records, non-object payloads, records lacking id or time."""
    parts = [malformed_report(read_landing(spark, folder, name), TOPICS[name])
             for name in ("orders", "clicks", "errors")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def encoded(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """Wire messages for every typed row of the topic."""
    return ENCODERS[topic](processed(spark, folder, topic))


def encode_and_publish(spark: SparkSession, folder: str, topic: str,
                       target: str | None = None) -> DataFrame:
    """Encode the topic's typed rows and write them as text lines to ``target``.

    Without a target the messages go to a new folder under the session's
    shared folder.  Returns the published messages, read back from there.
    """
    from shoplens.session import run_dir
    from shoplens.sources.publish import publish_text

    target = target or f"{run_dir(spark, f'publish-{topic}')}/messages"
    publish_text(encoded(spark, folder, topic), target, mode="errorifexists")
    return spark.read.text(target)


def encode_order_messages(spark: SparkSession, folder: str) -> DataFrame:
    return encode_and_publish(spark, folder, "orders")


def encode_click_messages(spark: SparkSession, folder: str) -> DataFrame:
    return encode_and_publish(spark, folder, "clicks")


def encode_error_messages(spark: SparkSession, folder: str) -> DataFrame:
    return encode_and_publish(spark, folder, "errors")


def malformed_field_report(spark: SparkSession, folder: str) -> DataFrame:
    """Wrong types, keys in another case and off-list values per topic and payload field."""
    parts = [field_report(read_landing(spark, folder, name), topic) for name, topic in TOPICS.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def orders_with_last_click(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with its user's last click before it: which pages and devices lead to orders."""
    key = tuple(RECORD_KEY)
    orders = processed(spark, folder, "orders", keep=key, columns=("order_id", "user_id", "order_total", "status"))
    clicks = processed(spark, folder, "clicks", keep=key, columns=("click_id", "user_id", "url", "device_type"))
    return with_last_click(orders, clicks)


def user_visits(spark: SparkSession, folder: str, gap: str = "30 minutes") -> DataFrame:
    """Every user's clicks and orders in visits: how long they last, where they start and what they bring."""
    key = tuple(RECORD_KEY)
    return visits.user_visits(processed(spark, folder, "clicks", keep=key, columns=("user_id", "url")),
                              processed(spark, folder, "orders", keep=key, columns=("user_id", "order_total")), gap)
