"""JSON payload decoding and encoding as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.formatting import utc_text

BYTE_ORDER_MARK = "\ufeff"
# "NaN" and "Infinity" are no numbers, and single quotes no JSON.
STRICT_JSON = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
# Key of the element that ends a payload when it is read.
END_MARK = "payload_length"
# Zone-less ISO text with six fraction digits, as producers send event times.
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(value: Column | str) -> Column:
    """The payload as text with one leading byte-order mark removed."""
    value = _col(value).cast("string")
    return F.when(value.startswith(BYTE_ORDER_MARK), value.substr(F.lit(2), F.length(value))
                  ).otherwise(value)


def decode_payload(value: Column | str, schema: T.StructType) -> Column:
    """Parse a payload into a struct under a fixed schema.

    A payload that is not exactly one JSON object gives NULL, and a field of
    the wrong JSON type nulls only itself.  Keys match case-sensitively and
    unknown keys are ignored.  The parser overlooks what follows a complete
    value, so the payload is read as the first of two array elements, and the
    second, which holds the payload's length, must be found behind it.  The
    struct has that element's field besides those of ``schema``.
    """
    text = payload_text(value)
    marked = T.StructType([*schema.fields, T.StructField(END_MARK, T.LongType())])
    whole = F.when(F.rtrim(text, F.lit(" \t\r\n")).endswith("}"), F.concat(
        F.lit("["), text, F.lit(f',{{"{END_MARK}":'), F.length(text).cast("string"), F.lit("}]")))
    parsed = F.array(F.from_json(whole, T.ArrayType(marked), STRICT_JSON))
    # Bound to a name by transform, so that the payload is parsed once.
    return F.get(F.transform(parsed, lambda found: F.when(
        (F.size(found) == 2) & (F.get(found, F.lit(1))[END_MARK] == F.length(text)), F.get(found, F.lit(0)))), F.lit(0))


def wire_time(ts: Column | str) -> Column:
    """A timestamp as the zone-less microsecond ISO text producers send (UTC)."""
    return utc_text(ts, WIRE_TIME_FORMAT)


def encode_payload(*fields: Column) -> Column:
    """A JSON object of the given named columns, in order; NULL fields are omitted."""
    return F.to_json(F.struct(*fields))
