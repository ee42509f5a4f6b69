"""Upkeep of the streamed tables: their many small files merged and stored by hour.

Each run moves on from the last one: a stream over the files of a table, with
its own checkpoint, copies new rows into folders by hour.  Dashboard reads then
open only the hours that their lookbacks need.  For tables of plain files; a
lakehouse partitions and merges its files itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.schemas import HOUR, TABLES, TIME_COLUMNS
from shoplens.session import hadoop_path, run_dir
from shoplens.streaming.jobs import AVAILABLE_NOW, run_streams
from shoplens.streaming.pipeline import await_pipeline
from shoplens.streaming.sinks import append_to_path


def store_by_hour(spark: SparkSession, table_root: str, root: str, files_per_hour: int = 1) -> None:
    """Copy the rows that the tables under ``table_root`` gained since the last run to ``root``, by hour.

    Rows without a time have a folder of their own.  Each run adds at most
    ``files_per_hour`` files to an hour; more of them spread a busy hour over
    more tasks.  Without new rows nothing changes.
    """
    queries = {}
    for table, schema in TABLES.items():
        fs, target = hadoop_path(spark, f"{root}/{table}")
        fs.mkdirs(target)  # a table without rows can be read, too
        if not fs.exists(hadoop_path(spark, f"{table_root}/{table}")[1]):
            continue  # no stream has written to it yet
        rows = spark.readStream.schema(schema).parquet(f"{table_root}/{table}")
        hours = rows.withColumn(HOUR, F.date_trunc("hour", TIME_COLUMNS[table])).repartition(
            F.col(HOUR), F.pmod(F.xxhash64(*schema.names), F.lit(files_per_hour)))
        queries[table] = append_to_path(hours, f"{root}/{table}", f"{root}/checkpoints/{table}",
                                        trigger=AVAILABLE_NOW, partition_by=(HOUR,))
    await_pipeline(spark, queries)


def hourly_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables that :func:`store_by_hour` keeps, each with its hour as a last column."""
    return {table: spark.read.schema(T.StructType([*schema.fields, T.StructField(HOUR, T.TimestampType())]))
            .parquet(f"{root}/{table}") for table, schema in TABLES.items()}


def store_tables_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landing into the seven tables, store them by hour, and count the rows of every hour."""
    root = run_dir(spark, "by-hour")
    run_streams(spark, folder, root=root)
    store_by_hour(spark, f"{root}/tables", f"{root}/hours")
    out = None
    for table, rows in hourly_tables(spark, f"{root}/hours").items():
        part = rows.groupBy(HOUR).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(table).alias("table_name"), HOUR, "row_count")
        out = part if out is None else out.unionByName(part)
    return out
