"""Display formatting for the dashboard: UTC times and currency text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATETIME_TEXT = "yyyy-MM-dd HH:mm:ss"
TIME_OF_DAY_TEXT = "HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_text(ts: Column | str, pattern: str = DATETIME_TEXT) -> Column:
    """Format an instant as UTC wall-clock text, independent of the session zone."""
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), pattern)


def currency_text(amount: Column | str) -> Column:
    """'$' and the amount with two decimals and thousands separators, e.g. '$1,234.50'.

    Rounding is half-to-even on the exact binary value (0.125 gives '0.12');
    negative amounts read '$-5.00'; NULL stays NULL.
    """
    return F.concat(F.lit("$"), F.format_number(_col(amount), 2))


def text_or_na(text: Column) -> Column:
    """The text, or 'N/A' when it is NULL."""
    return F.coalesce(text, F.lit("N/A"))
