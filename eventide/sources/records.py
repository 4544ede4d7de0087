"""The live keyed record log as a stream.

Reads one topic from its earliest offset with the Spark Kafka connector
(which must be on the classpath). The returned rows have the stored log's
columns, so every operator of the record log works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_TOPIC = "user_events_raw"


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str = DEFAULT_TOPIC,
                 max_offsets_per_trigger: int | None = None,
                 options: dict[str, str] | None = None) -> DataFrame:
    """``kafka_partition, offset, key, value, topic, kafka_ts`` rows of one topic, from the earliest offset.

    ``max_offsets_per_trigger`` paces the stream (records per micro-batch
    across all partitions); ``None`` reads everything available.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest")
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("partition").alias("kafka_partition"), "offset", "key", "value", "topic",
        F.col("timestamp").alias("kafka_ts"))
