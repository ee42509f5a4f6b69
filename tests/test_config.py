"""Configuration-only pieces: catalog binding, derived DDL, broker options, tables."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from shoplens.plans.dashboard import run_sql
from shoplens.sources.topics import kafka_options


def test_topic_options_start_latest_and_tolerate_lost_offsets():
    # made-up broker addresses for the test
    assert kafka_options("b1:9092,b2:9092", "orders_topic") == {
        "kafka.bootstrap.servers": "b1:9092,b2:9092", "subscribe": "orders_topic",
        "startingOffsets": "latest", "failOnDataLoss": "false"}


def test_topic_batches_can_be_capped():
    # made-up broker address for the test
    assert kafka_options("b1:9092", "errors_topic", max_offsets_per_trigger=5000)[
        "maxOffsetsPerTrigger"] == "5000"


def test_caller_sql_leaves_temporary_views_alone(spark):
    spark.range(3).createOrReplaceTempView("alerts")
    got = run_sql(spark, "SELECT count(*) AS n FROM alerts JOIN other ON id = :id", {
        "alerts": spark.range(9), "other": spark.range(1).select(F.lit("x").alias("x"))}, {"id": 5})
    assert got.first().n == 1
    assert spark.table("alerts").count() == 3
    assert not spark.catalog.tableExists("other")
    spark.catalog.dropTempView("alerts")
