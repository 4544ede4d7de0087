"""Real Structured Streaming runs over a replayed log, checked against batch computations."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from eventide.operators import decode as dec
from eventide.streaming import job, schedule


def _comparable(df):
    return df.select(*[F.array_sort(F.map_entries(c)).alias(c) if c == "metadata" else F.col(c)
                       for c in df.columns])


def _same(a, b):
    a, b = _comparable(a), _comparable(b.select(*a.columns))
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _event(t, etype):
    body = {"event_id": f"{etype}-{t}", "event_type": etype, "user_id": "u", "source": "web",
            "event_time": None if t is None else f"2024-01-01T{t}Z", "metadata": {}}
    return json.dumps(body).encode()


# Four micro-batches, one per append hour (made up for the tests).
BATCHES = [
    [("10:00:10", "click"), ("10:00:50", "click"), ("10:01:00", "view")],
    [("10:00:30", "click"), ("10:03:30", "view")],
    [("10:00:40", "click"), ("10:01:10", "view"), ("10:03:40", None), (None, "click")],
    [("10:00:45", "click"), ("10:06:00", "click")],
]


@pytest.fixture(scope="module")
def small_log(spark):
    rows, offset = [], 0
    for b, events in enumerate(BATCHES):
        for t, etype in events:
            rows.append((0, offset, b"u", _event(t, etype), "events", datetime(2024, 1, 1, 10 + b, 5)))
            offset += 1
    return spark.createDataFrame(rows, "kafka_partition int, offset bigint, key binary, value binary, "
                                       "topic string, kafka_ts timestamp")


@pytest.fixture(scope="module")
def records(spark, small_dir):
    """The first 36 append hours of the small log: 36 micro-batches per hourly run."""
    log = spark.read.parquet(f"{small_dir}/topic_records.parquet")
    start = log.agg(F.min("kafka_ts")).first()[0]
    return log.filter(F.col("kafka_ts") < F.lit(start) + F.expr("INTERVAL 36 HOURS"))


def test_late_plus_kept_is_everything(spark, records):
    marked, _ = schedule.timed_events(records)
    timed = dec.decode(records).filter(F.col("event_time").isNotNull()).count()
    assert marked.count() == records.count()
    assert marked.filter(F.col("event_time").isNotNull()).count() == timed
    assert marked.filter(F.col("event_time").isNull() & F.col("late")).count() == 0
    late = schedule.late_events(records).count()
    kept = marked.filter(F.col("event_time").isNotNull() & ~F.col("late")).count()
    assert late + kept == timed


def test_failure_of_one_query_stops_the_others(spark, tmp_path):
    def fail(batch_df, batch_id):
        raise ValueError("sink rejected the batch")

    rate = spark.readStream.format("rate").option("rowsPerSecond", "5").load()
    failing = (rate.writeStream.foreachBatch(fail)
               .option("checkpointLocation", str(tmp_path / "ck1")).start())
    endless = (rate.writeStream.format("noop")
               .option("checkpointLocation", str(tmp_path / "ck2")).start())
    with pytest.raises(Exception):
        job.await_all(spark, [failing, endless])
    assert not endless.isActive and not failing.isActive


def _record(offset, hour, event_id, time, etype="click"):
    body = {"event_id": event_id, "event_type": etype, "event_time": f"2024-01-01T{time}Z"}
    return 0, offset, b"u", json.dumps(body).encode(), "events", datetime(2024, 1, 1, hour, 5)
