"""Fixed schemas of the event tables.

The event is six nullable fields; bronze adds the partition date; silver keeps
the window struct; index documents flatten the window and add the micro-batch.
"""

from pyspark.sql.types import (
    BinaryType, BooleanType, DateType, IntegerType, LongType, MapType,
    StringType, StructField, StructType, TimestampType,
)

EVENT_FIELDS = ["event_id", "event_type", "user_id", "source", "event_time", "metadata"]

EVENT = StructType([
    StructField("event_id", StringType()),
    StructField("event_type", StringType()),
    StructField("user_id", StringType()),
    StructField("source", StringType()),
    StructField("event_time", TimestampType()),
    StructField("metadata", MapType(StringType(), StringType())),
])

BRONZE = StructType(EVENT.fields + [StructField("date", DateType())])

BRONZE_RAW = StructType([StructField("kafka_partition", IntegerType()), StructField("offset", LongType()),
                         *BRONZE.fields, StructField("raw", BinaryType())])

WINDOW = StructType([
    StructField("start", TimestampType()),
    StructField("end", TimestampType()),
])

SILVER = StructType([
    StructField("window", WINDOW),
    StructField("event_type", StringType()),
    StructField("event_count", LongType()),
    StructField("date", DateType()),
])

INDEX = StructType([
    StructField("event_type", StringType()),
    StructField("event_count", LongType()),
    StructField("date", DateType()),
    StructField("window_start", TimestampType()),
    StructField("window_end", TimestampType()),
    StructField("batch_id", LongType()),
])

RECORD = StructType([
    StructField("kafka_partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("kafka_ts", TimestampType()),
])

PAYLOAD = StructType([
    StructField("request_id", LongType()),
    StructField("received_at", TimestampType()),
    StructField("body", StringType()),
])

USER_ACCOUNT = StructType([
    StructField("user_id", StringType()),
    StructField("country", StringType()),
    StructField("plan", StringType()),
    StructField("signup_at", TimestampType()),
    StructField("is_test", BooleanType()),
])

LISTING = StructType([
    StructField("path", StringType()),
    StructField("modification_time", TimestampType()),
    StructField("length", LongType()),
])
