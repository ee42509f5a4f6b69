"""Intermediate tables in the cluster's shared folder, and joins against checked small sides."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import run_dir

#: Most rows of a side of a few numbers that is broadcast: some tens of MB in memory.
SMALL_ROWS = 300_000
#: Most rows that Python workers get at a time; texts are long.
BATCH_ROWS = 1000


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Cuts the lineage at a table that every executor can reach, so work done
    before it is neither repeated nor lost with an executor.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def if_small(keys: DataFrame) -> DataFrame:
    """Mark a staged side of a few numbers per row for broadcast when it is short.

    A longer one is left to a shuffled join.
    """
    return F.broadcast(keys) if keys.count() <= SMALL_ROWS else keys


def short_batches(df: DataFrame) -> None:
    """Hand rows to Python workers in short batches, to bound their memory.

    The setting stays with the session, because results are computed only when
    the caller asks for them.  A shorter one is left as it is.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(df.sparkSession.conf.get(name, "10000")) <= BATCH_ROWS:
        df.sparkSession.conf.set(name, str(BATCH_ROWS))


def tidy(function: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Make a function over a task's batches give its memory back to the system when it ends.

    Python workers live on for other tasks, and what one of them holds back
    is missing for the rest of the executor.
    """
    @wraps(function)
    def run(batches: Iterator) -> Iterator:
        try:
            yield from function(batches)
        finally:
            gc.collect()
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
            if trim:
                trim(0)

    return run


def numbered(df: DataFrame, by: list[str], number: str, name: str) -> DataFrame:
    """Number the rows by the order of some columns, in sorted parts that tasks work on side by side.

    Numbers rise with the order but leave gaps between parts; shifted right by
    33 bits they name the part.  The result is staged.
    """
    placed = df.repartitionByRange(*by).sortWithinPartitions(*by)
    return stage(placed.withColumn(number, F.monotonically_increasing_id()), name)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Join staged rows to the one row of their group, however many of them a group holds.

    ``size`` is the column of ``groups`` that counts a group's rows.  Only few
    groups can hold many rows, so those are broadcast; the shuffled join then
    meets no large group.
    """
    n_groups, n_rows = groups.count(), rows.count()
    if n_groups <= SMALL_ROWS:
        return rows.join(F.broadcast(groups), key)
    large = 1 + n_rows // 100_000  # at most 100,000 groups hold more rows
    heavy = groups.where(F.col(size) > large)
    rest = rows.join(F.broadcast(heavy.select(key)), key, "left_anti")
    return rows.join(F.broadcast(heavy), key).unionByName(rest.join(groups.where(F.col(size) <= large), key))
