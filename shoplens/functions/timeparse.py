"""Event-time parsing for the ISO-8601 texts producers put in payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: a date, optionally followed by 'T' or a space,
# hh:mm:ss, a fraction of up to six digits and a 'Z' or +hh:mm / -hh:mm offset.
ISO_EVENT_TIME = (
    r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?)?$"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """Read an ISO-8601 event time as a UTC instant, or NULL.

    Text without an offset is UTC and a date alone is midnight UTC, whatever
    the session time zone.  Anything outside the grammar above (empty text,
    'N/A', epoch digits, seven fraction digits, impossible dates) gives NULL
    instead of failing the query the way an ANSI cast would.  One regular
    expression match guards the text; the zone is then made explicit with
    plain string functions, which keeps the expression cheap per row.
    """
    text = _col(text)
    n = F.length(text)
    zoned = text.endswith("Z") | ((n > 10) & F.substring(text, -6, 1).isin("+", "-"))
    explicit = (F.when(n == 10, F.concat(text, F.lit("T00:00:00Z")))
                .when(zoned, text)
                .otherwise(F.concat(text, F.lit("Z"))))
    return F.when(text.rlike(ISO_EVENT_TIME), explicit.try_cast("timestamp"))


def cut_to_millis(ts: Column | str) -> Column:
    """Truncate a timestamp to whole milliseconds, as event-time watermarks are kept."""
    return F.date_trunc("millisecond", _col(ts))
