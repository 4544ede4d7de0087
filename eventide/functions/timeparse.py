"""Reading event times from JSON.

Event times arrive as ISO 8601 text, as a date alone, or as epoch numbers.
Spark's own lenient parsing accepts too much (a bare year, a time of day
without a date), so the text is first checked against a strict shape and only
then converted. All conversions are built-in expressions and run in whole-stage
code generation; zone-less text is read in the session zone, which the jobs pin
to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, or date and time with 'T' or a space, seconds required, optional
# fraction and optional offset ('Z', '+hh:mm' or '+hhmm').
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"
)
INTEGER_TEXT_PATTERN = r"^-?[0-9]{1,18}$"

# Epoch numbers whose absolute value exceeds this are milliseconds.
MILLIS_THRESHOLD = 20_000_000_000
# Instants representable as year 0001 to 9999, in milliseconds.
MIN_MILLIS = -62_135_596_800_000
MAX_MILLIS = 253_402_300_799_999
# Largest magnitude of epoch seconds that still fits in microseconds.
MAX_SECONDS = 9_223_372_036_853

INTEGER_VARIANT_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def iso_text_to_timestamp(text: Column) -> Column:
    """Strict ISO 8601 text (or a date) to a timestamp; anything else is null."""
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(text))


def epoch_to_timestamp(number: Column) -> Column:
    """Epoch seconds, or milliseconds beyond 2e10 in absolute value; out of range is null."""
    is_ms = ~number.between(-MILLIS_THRESHOLD, MILLIS_THRESHOLD)
    return (F.when(is_ms & number.between(MIN_MILLIS, MAX_MILLIS), F.timestamp_millis(number))
             .when(~is_ms, F.timestamp_seconds(number)))


def seconds_to_timestamp(number: Column) -> Column:
    """Epoch seconds, possibly fractional, to a microsecond timestamp; out of range is null."""
    micros = F.round(number.cast("decimal(38,6)") * F.lit(1_000_000)).cast("decimal(38,0)")
    return F.when(F.abs(number.cast("double")) <= F.lit(MAX_SECONDS),
                  F.timestamp_micros(micros.cast("bigint")))


def variant_type(v: Column) -> Column:
    """Type name of a variant value: 'STRING', 'BIGINT', 'OBJECT<...>', 'VOID' for JSON null."""
    return F.schema_of_variant(v)


def ingest_event_time(v: Column) -> Column:
    """Event time as accepted at ingestion, from a variant holding the JSON value.

    Accepted: ISO text or a date; integer text or an integer number as epoch
    seconds (milliseconds beyond 2e10). Everything else gives null.
    """
    kind = variant_type(v)
    text = F.try_variant_get(v, "$", "string")
    integer = F.try_variant_get(v, "$", "bigint")
    text_integer = F.when(text.rlike(INTEGER_TEXT_PATTERN), text.try_cast("bigint"))
    return (F.when(kind == "STRING",
                   F.coalesce(iso_text_to_timestamp(text), epoch_to_timestamp(text_integer)))
             .when(kind.isin(*INTEGER_VARIANT_TYPES), epoch_to_timestamp(integer)))


def decoded_event_time(v: Column) -> Column:
    """Event time as decoded from the record log, from a variant holding the JSON value.

    Accepted: ISO text or a date, or any JSON number as epoch seconds.
    """
    kind = variant_type(v)
    text = F.try_variant_get(v, "$", "string")
    number = F.try_variant_get(v, "$", "decimal(38,6)")
    is_number = kind.isin(*INTEGER_VARIANT_TYPES) | kind.startswith("DECIMAL") | (kind == "DOUBLE") | (kind == "FLOAT")
    return (F.when(kind == "STRING", iso_text_to_timestamp(text))
             .when(is_number, seconds_to_timestamp(number)))
