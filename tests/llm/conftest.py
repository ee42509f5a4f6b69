"""Helpers for tests on small made-up rows."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def rows(spark):
    """Build a DataFrame from tuples and a schema string, spread over a few partitions."""
    return lambda data, schema: spark.createDataFrame(data, schema).repartition(3)
