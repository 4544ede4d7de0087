"""Permissive decoding of the record log into the six-field event.

A record value is read as UTF-8 JSON against the fixed event fields in one
``from_json`` pass. String fields take any JSON value (non-strings become their
JSON text); metadata becomes a map of strings; the event time is kept as a
variant so its JSON type decides how it is read. A value that is not a JSON
object gives a row of nulls, so every record yields exactly one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.strict_json import parse_json, with_columns_once
from eventide.functions.timeparse import decoded_event_time
from eventide.schemas import EVENT_FIELDS

_VALUE_SCHEMA = ("event_id string, event_type string, user_id string, source string, "
                 "event_time variant, metadata map<string,string>")


def decode(records: DataFrame, keep: list[str] | None = None, value_col: str = "value") -> DataFrame:
    """``keep`` columns (default: log position) plus the six event fields."""
    keep = keep if keep is not None else ["kafka_partition", "offset"]
    parsed = records.select(*keep, parse_json(F.col(value_col).cast("string"), _VALUE_SCHEMA).alias("_d"))
    fields = {f: F.col("_d")[f] for f in EVENT_FIELDS} | {"event_time": decoded_event_time(F.col("_d.event_time"))}
    return with_columns_once(parsed, fields).select(*keep, *EVENT_FIELDS)


def malformed(records: DataFrame) -> DataFrame:
    """Records whose value decodes to no field at all, with the raw text kept."""
    decoded = decode(records, keep=["kafka_partition", "offset", "kafka_ts", "value"])
    nothing = ~F.greatest(*[F.col(c).isNotNull() for c in EVENT_FIELDS])
    return decoded.filter(nothing).select(
        "kafka_partition", "offset", "kafka_ts", F.col("value").cast("string").alias("raw"))


def with_event_date(events: DataFrame) -> DataFrame:
    """Add the bronze partition value: the UTC date of the event time."""
    return events.withColumn("date", F.to_date("event_time"))
