"""Result comparison helpers: Spark rows against DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

LANDINGS = ("order_messages", "click_messages", "error_messages", "events")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDINGS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def same_value(a, b, rel=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False, float_digits: int = 6):
    """Equal as multisets (or lists when ``ordered``), floats within a tolerance."""
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(left) == len(right), f"{len(left)} rows against {len(right)}"

    def rounded(r):
        return tuple(round(v, float_digits) if isinstance(v, float) else v for v in r)

    if not ordered:
        left = sorted(left, key=lambda r: _key(rounded(r)))
        right = sorted(right, key=lambda r: _key(rounded(r)))
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i}: {a} against {b}"
        for x, y in zip(a, b):
            assert same_value(x, y), f"row {i}: {a} against {b}"
