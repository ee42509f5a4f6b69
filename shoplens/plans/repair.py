"""Repair of streamed metric tables: put the full figures where late records are missing.

A stream writes a closed window once, so records that come later are missing
from it for good.  The landing still has them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.replay import MEASURES, counted_windows, window_outcomes
from shoplens.schemas import TABLES
from shoplens.session import run_dir
from shoplens.sources.catalog import ensure_tables, replace_rows

METRIC_TABLES = {"orders_revenue_per_minute": "orders", "active_users_per_window": "clicks", "errors_per_minute": "errors"}
#: Columns of the report by measure.
REPORTED = {"count": ("orders_count", "error_count"), "revenue": ("total_revenue",), "users": ("active_users_approx",)}


def stored_outcomes(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """What became of every closed window (or error group) of the three tables, computed once and kept in files."""
    root = run_dir(spark, "outcomes")
    for table, topic in METRIC_TABLES.items():
        window_outcomes(spark, folder, topic).write.parquet(f"{root}/{table}")
    return {table: spark.read.parquet(f"{root}/{table}") for table in METRIC_TABLES}


def _report(table: str, damaged: DataFrame) -> DataFrame:
    keys, _, measures = MEASURES[METRIC_TABLES[table]]
    columns = [F.lit(table).alias("table_name"), "window_start",
               *[F.col(k) if k in keys else F.lit(None).cast("string").alias(k) for k in ("service_name", "severity")]]
    for name, candidates in REPORTED.items():
        measure = next((m for m in candidates if m in measures), None)
        kind = "double" if name == "revenue" else "long"
        value = F.lit(None).cast(kind) if measure is None else F.col(measure)
        stored = F.lit(None).cast(kind) if measure is None else F.when(F.col("n_counted") > 0, F.col(f"stored_{measure}"))
        columns += [stored.alias(f"stored_{name}"), value.alias(f"true_{name}")]
    return damaged.select(columns)


def store_replayed_tables(spark: SparkSession, folder: str, outcomes: dict[str, DataFrame] | None = None) -> dict[str, str]:
    """New tables with the metrics that streams write when records arrive in broker-time order.

    ``outcomes`` are those of :func:`stored_outcomes`, if at hand.
    """
    outcomes = outcomes or stored_outcomes(spark, folder)
    tables = ensure_tables(spark, f"shop_{uuid.uuid4().hex[:10]}", location=f"{run_dir(spark, 'replayed')}/tables")
    for table, topic in METRIC_TABLES.items():
        counted_windows(outcomes[table], topic).select(TABLES[table].names).write.insertInto(tables[table])
    return tables


def repair_metric_tables(spark: SparkSession, folder: str, tables: dict[str, str] | None = None) -> DataFrame:
    """Give every closed window that lost late records its full figures, and report what was wrong.

    ``tables`` names the three stored metric tables, filled from the records in
    ``folder`` as they arrived; by default such tables are made first.  Other
    rows stay as they are.  Returns a row per repaired row; what it had is
    NULL where the table had no such row.
    """
    outcomes = stored_outcomes(spark, folder)
    tables = tables or store_replayed_tables(spark, folder, outcomes)
    report = None
    for table, topic in METRIC_TABLES.items():
        damaged = outcomes[table].where("n_dropped > 0")
        replace_rows(spark, tables[table], damaged.select(TABLES[table].names), ["window_start", *MEASURES[topic][0]])
        part = _report(table, damaged)
        report = part if report is None else report.unionByName(part)
    return report
