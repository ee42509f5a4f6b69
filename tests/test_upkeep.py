"""Cleaned streams with a quarantine, and tables stored by hour, against the plain detail jobs."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplens.plans.dashboard import dashboard_pass
from shoplens.plans.detail import malformed_message_report, processed
from shoplens.schemas import HOUR, TABLES, TIME_COLUMNS
from shoplens.session import run_dir
from shoplens.streaming import hourly
from shoplens.streaming.jobs import run_streams


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def shown(tables, as_of):
    """The dashboard's panels; sums may differ in their last digits."""
    def close(value):
        return round(value, 4) if isinstance(value, float) else value

    return sorted((r.panel, r.position, str({k: close(v) for k, v in json.loads(r.content).items()}))
                  for r in dashboard_pass(tables, as_of).collect())


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_tables_by_hour_hold_and_show_the_same(spark, request, data):
    root = run_dir(spark, "test-hours")
    names = run_streams(spark, request.getfixturevalue(data), root=root)
    stored = {table: spark.read.table(name) for table, name in names.items()}
    hourly.store_by_hour(spark, f"{root}/tables", f"{root}/hours")
    tables = hourly.hourly_tables(spark, f"{root}/hours")
    for table, schema in TABLES.items():
        assert rows_of(tables[table].select(schema.names)) == rows_of(stored[table])
        at = F.date_trunc("hour", TIME_COLUMNS[table])
        assert tables[table].where(~F.col(HOUR).eqNullSafe(at)).isEmpty()
        files = tables[table].select(HOUR, F.col("_metadata.file_path").alias("file")).distinct().groupBy(HOUR).count()
        assert files.where("count > 1").isEmpty()
    for as_of in ("2026-03-14 10:02:00", "2026-03-14 13:59:00", dt.datetime(2026, 3, 15)):
        assert shown(tables, as_of) == shown(stored, as_of)
    before = {table: sorted(rows.inputFiles()) for table, rows in tables.items()}
    hourly.store_by_hour(spark, f"{root}/tables", f"{root}/hours")
    assert {t: sorted(rows.inputFiles()) for t, rows in hourly.hourly_tables(spark, f"{root}/hours").items()} == before


def test_lookbacks_open_only_recent_hours(spark, sf0001, capsys):
    from shoplens.operators.serving import order_trend, recent_orders

    root = run_dir(spark, "test-hours")
    run_streams(spark, sf0001, ["orders_revenue_per_minute"], root=root)
    hourly.store_by_hour(spark, f"{root}/tables", f"{root}/hours")
    table = hourly.hourly_tables(spark, f"{root}/hours")["orders_revenue_per_minute"]
    for read in (recent_orders, order_trend):
        read(table, "2026-03-14 13:30:00").explain("formatted")
        plan = capsys.readouterr().out
        filters = next(line for line in plan.splitlines() if line.startswith("PartitionFilters"))
        assert f"({HOUR}#" in filters and ">= 2026-03-14 13:00:00" in filters
