"""Settings of the Kafka and search-index connectors, and the log table's offsets.

No broker or index runs here: stand-ins keep what the library hands to them. All
records are made up for the tests.
"""

from __future__ import annotations

import base64
import io
import json
from datetime import datetime
from types import SimpleNamespace
from eventide.sources.records import kafka_stream
from eventide.streaming import job


class Connector:
    """A reader or writer that only keeps its options."""

    def __init__(self, rows=None):
        self.options, self.rows, self.saved = {}, rows, 0

    def format(self, name):
        return self.option("format", name)

    def option(self, name, value):
        self.options[name] = value
        return self

    def load(self):
        return self.rows

    def save(self):
        self.saved += 1


def test_topic_stream_starts_at_the_earliest_offset_and_fits_the_job(spark):
    value = json.dumps({"event_id": "e", "event_type": "click", "user_id": "u", "source": "web",
                        "event_time": "2024-01-01T10:00:00Z", "metadata": {}}).encode()
    topic = spark.createDataFrame([(b"u", value, "events", 3, 7, datetime(2024, 1, 1, 10), 0)],
                                  "key binary, value binary, topic string, partition int, offset long, "
                                  "timestamp timestamp, timestampType int")
    reader = Connector(topic)
    rows = kafka_stream(SimpleNamespace(readStream=reader), "broker:9092", "events", 1000, {"failOnDataLoss": "false"})
    assert reader.options == {
        "format": "kafka", "kafka.bootstrap.servers": "broker:9092", "subscribe": "events",
        "startingOffsets": "earliest", "maxOffsetsPerTrigger": "1000", "failOnDataLoss": "false"}
    event = job.decoded_events(rows).first()
    assert (event["kafka_partition"], event["offset"], event["event_type"]) == (3, 7, "click")
