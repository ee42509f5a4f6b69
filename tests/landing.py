"""Builders of small landing tables for tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shoplens.schemas import LANDING

BASE_TS = dt.datetime(2024, 1, 1, 10, 0, 0, tzinfo=dt.timezone.utc)


def landing_rows(values, partition: int = 0, first_offset: int = 0, msg_ts=None):
    """Landing tuples for payload texts, at consecutive offsets of one partition."""
    rows = []
    for i, v in enumerate(values):
        ts = msg_ts[i] if msg_ts is not None else BASE_TS + dt.timedelta(seconds=i)
        rows.append((partition, first_offset + i, ts, None, v))
    return rows


def landing_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, LANDING)


def write_landing(folder: str, file_name: str, rows) -> str:
    """Write landing tuples as one parquet file named ``file_name`` inside ``folder``."""
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*rows)) if rows else [[], [], [], [], []]
    table = pa.table({
        "msg_partition": pa.array(cols[0], pa.int32()),
        "msg_offset": pa.array(cols[1], pa.int64()),
        "msg_ts": pa.array(cols[2], pa.timestamp("us", tz="UTC")),
        "msg_key": pa.array(cols[3], pa.string()),
        "value": pa.array(cols[4], pa.string()),
    })
    path = os.path.join(folder, file_name)
    pq.write_table(table, path)
    return path
