"""Ingestion of JSON request bodies: validation, normalisation, ids, encoding.

The ingestion contract is stricter than log decoding: required fields must be
JSON strings (numbers are refused, empty strings pass), the event time must be
a readable instant, the optional id must be a string and the optional metadata
an object of strings. Each body is parsed once with ``from_json`` into variant
fields, so the JSON type of every field is known without re-parsing, and all
checks are built-in expressions in one narrow stage (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.strict_json import parse_json, with_columns_once
from eventide.functions.timeparse import ingest_event_time, variant_type

ACK_MESSAGE = "Event ingested successfully"

# Fields checked in this order; the first failure names the rejection.
CHECK_ORDER = ["body", "user_id", "event_type", "source", "event_time", "event_id", "metadata"]

_BODY_SCHEMA = ("event_id variant, user_id variant, event_type variant, source variant, "
                "event_time variant, metadata variant")


def _required_string(v: Column, name: str) -> Column:
    kind = variant_type(v)
    return (F.when(v.isNull(), F.lit(f"{name}: missing"))
             .when(kind == "VOID", F.lit(f"{name}: null"))
             .when(kind != "STRING", F.lit(f"{name}: expected a string")))


# An object may give a key twice; its last value counts, as in the record log's decoding.
REPEATED_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def validate(payloads: DataFrame, body_col: str = "body", max_ahead: str | None = None) -> DataFrame:
    """Add ``accepted``, ``reject_field``, ``reason`` and the parsed event fields.

    ``max_ahead`` (such as "1 day") rejects events timed further than that after
    ``received_at``: one such event would make all later traffic late for the watermark.

    Parsed columns (``event_id``, ``user_id``, ``event_type``, ``source``,
    ``event_time``, ``metadata``) are the normalised event for accepted rows:
    strings unchanged, time as a UTC instant, metadata ``{}`` when absent and
    ``event_id`` null when absent, null or empty. Input columns are kept.
    """
    payloads.sparkSession.conf.set(REPEATED_KEYS_CONF, "true")
    body = F.col(body_col)
    parsed = payloads.withColumn("_p", parse_json(body, _BODY_SCHEMA))
    p = F.col("_p")
    is_object = p.isNotNull()
    event_time = ingest_event_time(p["event_time"])
    time_kind = variant_type(p["event_time"])
    too_far = F.lit(False) if max_ahead is None else event_time > F.col("received_at") + F.expr(f"INTERVAL {max_ahead}")
    id_kind = variant_type(p["event_id"])
    meta_kind = variant_type(p["metadata"])
    meta_values = F.try_variant_get(p["metadata"], "$", "map<string,variant>")
    meta_all_strings = F.forall(F.map_values(meta_values), lambda x: F.schema_of_variant(x) == "STRING")

    problems = {
        "body": F.when(body.isNull(), F.lit("body: null"))
                 .when(~is_object, F.lit("body: not a JSON object")),
        "user_id": _required_string(p["user_id"], "user_id"),
        "event_type": _required_string(p["event_type"], "event_type"),
        "source": _required_string(p["source"], "source"),
        "event_time": (F.when(p["event_time"].isNull(), F.lit("event_time: missing"))
                        .when(time_kind == "VOID", F.lit("event_time: null"))
                        .when(event_time.isNull(), F.lit("event_time: not a readable instant"))
                        .when(too_far, F.lit("event_time: too far ahead"))),
        "event_id": F.when(p["event_id"].isNotNull() & ~id_kind.isin("VOID", "STRING"),
                           F.lit("event_id: expected a string")),
        "metadata": (F.when(p["metadata"].isNull(), F.lit(None))
                      .when(meta_kind == "VOID", F.lit("metadata: null"))
                      .when(~meta_kind.startswith("OBJECT"), F.lit("metadata: not an object"))
                      .when(~meta_all_strings, F.lit("metadata: values must be strings"))),
    }
    reason = F.coalesce(*[problems[f] for f in CHECK_ORDER])
    field = F.coalesce(*[F.when(problems[f].isNotNull(), F.lit(f)) for f in CHECK_ORDER])

    def text(v: Column) -> Column:
        return F.when(variant_type(v) == "STRING", F.try_variant_get(v, "$", "string"))

    supplied_id = text(p["event_id"])
    metadata = F.when(p["metadata"].isNull(), F.create_map().cast("map<string,string>")).otherwise(
        F.try_variant_get(p["metadata"], "$", "map<string,string>"))
    return with_columns_once(parsed, {
        "reason": reason, "reject_field": field, "accepted": reason.isNull(),
        "event_id": F.when(supplied_id != "", supplied_id), "user_id": text(p["user_id"]),
        "event_type": text(p["event_type"]), "source": text(p["source"]),
        "event_time": event_time, "metadata": metadata}).drop("_p")


EVENT_COLUMNS = ["event_id", "user_id", "event_type", "source", "event_time", "metadata"]


def normalize(checked: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Accepted rows only, as the fixed six-field event (plus ``keep`` columns)."""
    keep = keep or ["request_id"]
    return checked.filter("accepted").select(*keep, *EVENT_COLUMNS)


def assign_ids(events: DataFrame) -> DataFrame:
    """Keep a supplied non-empty ``event_id``; otherwise a random version-4 UUID.

    ``generated`` marks the new ids. UUIDs are random, so persist the result
    once (see the ingestion job) before deriving records and receipts from it.
    """
    generated = F.col("event_id").isNull()
    return (events
            .withColumn("generated", generated)
            .withColumn("event_id", F.when(generated, F.expr("uuid()")).otherwise(F.col("event_id"))))


ISO_MICROS_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def event_json(prefix: str = "") -> Column:
    """JSON text of the event fields, time as UTC ISO 8601 with microseconds."""
    return F.to_json(F.struct(
        F.col(prefix + "event_id").alias("event_id"),
        F.col(prefix + "user_id").alias("user_id"),
        F.col(prefix + "event_type").alias("event_type"),
        F.col(prefix + "source").alias("source"),
        F.date_format(prefix + "event_time", ISO_MICROS_UTC).alias("event_time"),
        F.coalesce(F.col(prefix + "metadata"),
                   F.create_map().cast("map<string,string>")).alias("metadata"),
    ), {"ignoreNullFields": "false"})


def encode(events: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Keyed records: key = UTF-8 user id, value = UTF-8 JSON event."""
    keep = keep if keep is not None else ["request_id"]
    return events.select(*keep,
                         F.encode(F.col("user_id"), "UTF-8").alias("key"),
                         F.encode(event_json(), "UTF-8").alias("value"))


def receipts(events: DataFrame) -> DataFrame:
    """The acknowledgement returned for each accepted request."""
    return events.select("request_id", F.lit(ACK_MESSAGE).alias("message"), "event_id")


def reject_summary(checked: DataFrame) -> DataFrame:
    """Requests per UTC day of receipt and outcome ('accepted' or the first failing field)."""
    outcome = F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.col("reject_field"))
    return (checked
            .groupBy(F.to_date("received_at").alias("day"), outcome.alias("field"))
            .agg(F.count(F.lit(1)).alias("requests")))


def retry_duplicates(checked: DataFrame) -> DataFrame:
    """Accepted bodies posted two or more times byte for byte."""
    return (checked
            .filter(F.col("accepted") & F.col("body").isNotNull())
            .groupBy("body")
            .agg(F.min("request_id").alias("first_request_id"),
                 F.count(F.lit(1)).alias("copies"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"))
            .filter(F.col("copies") >= 2)
            .drop("body"))
