"""Streaming append sinks: each query appends to one table under its own checkpoint."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoplens.session import hadoop_path


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None, query_name: str | None):
    w = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    if query_name:
        w = w.queryName(query_name)
    return w


def append_to_table(df: DataFrame, table: str, checkpoint: str, trigger: dict | None = None,
                    query_name: str | None = None) -> StreamingQuery:
    """Start appending ``df`` to a catalog table.

    ``trigger`` takes DataStreamWriter.trigger keywords, e.g.
    ``{"availableNow": True}`` to consume what is there and stop, or
    ``{"processingTime": "10 seconds"}`` to limit small files.  The
    checkpoint holds offsets, window state and the commit log, so a restart
    neither loses nor repeats input.
    """
    return _writer(df, checkpoint, trigger, query_name).toTable(table)


def append_to_path(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                   trigger: dict | None = None, query_name: str | None = None,
                   partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Start appending ``df`` as files under ``path`` (exactly-once file sink)."""
    return _writer(df, checkpoint, trigger, query_name).format(fmt).partitionBy(*partition_by).start(path)


def write_batch_once(rows: DataFrame, path: str, batch_id: int) -> None:
    """Add the rows of a micro-batch to the files under ``path``, unless an earlier attempt did.

    For ``foreachBatch``, which repeats a batch after a failure.  The rows are
    written aside and their folder, once whole, is renamed to the batch's
    number, so the file system must rename folders in one step (object
    stores do not).  Readers see an extra column, ``batch``.
    """
    spark = rows.sparkSession
    fs, target = hadoop_path(spark, f"{path}/batch={batch_id}")
    if fs.exists(target):
        return
    aside = f"{path}/_attempt-{uuid.uuid4().hex}"  # readers pass over names with an underscore
    rows.write.parquet(aside)
    if not fs.rename(hadoop_path(spark, aside)[1], target):
        raise RuntimeError(f"could not add batch {batch_id} to {path}")
