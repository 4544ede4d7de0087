"""The micro-batch schedule of a replayed log, computed in batch.

A replay delivers the log one UTC hour of append time per micro-batch. Under
an event-time watermark Spark drops an event of batch b when its one-minute
window ends at or before T_b = (largest event time of batches 0..b-2) minus
the delay; update mode then emits every group a batch changed with its running
count, and append mode emits each window once the final watermark passes its
end. These functions compute the same results directly from the stored log
with joins, grouping and windows over small per-batch tables. They audit a
streaming run (its missing and extra rows) and report what the watermark
dropped, which the stream itself discards silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.ordinal import number_rows
from eventide.operators.decode import decode
from eventide.operators.windows import WATERMARK_DELAY, WINDOW_SIZE

BATCH_UNIT = "hour"


# Hours are numbered in chunks of thirty days (see functions.ordinal).
CHUNK_SECONDS = 30 * 86400


def batch_hours(records: DataFrame) -> DataFrame:
    """One row per non-empty UTC hour of ``kafka_ts``, numbered 0, 1, ... in time order."""
    hours = records.select(F.date_trunc(BATCH_UNIT, "kafka_ts").alias("batch_hour")).distinct()
    numbered = number_rows(hours, [], ["batch_hour"],
                           chunk=F.floor(F.unix_seconds("batch_hour") / CHUNK_SECONDS), out="_n")
    return numbered.select("batch_hour", (F.col("_n") - 1).alias("batch_id"))


def with_batches(records: DataFrame) -> DataFrame:
    """Records with the ``batch_id`` of the replay micro-batch that delivers them."""
    hours = batch_hours(records)
    return (records.withColumn("batch_hour", F.date_trunc(BATCH_UNIT, "kafka_ts"))
            .join(hours, "batch_hour").drop("batch_hour"))


def thresholds(events: DataFrame, hours: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Per batch: the late threshold T_b (null for the first two batches)."""
    maxima = events.groupBy("batch_id").agg(F.max("event_time").alias("_mx"))
    upto = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -2)
    return (hours.select("batch_id").join(maxima, "batch_id", "left")
            .select("batch_id", (F.max("_mx").over(upto) - F.expr(f"INTERVAL {delay}")).alias("threshold")))


def timed_events(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decoded events tagged with batch, threshold and late flag; and the batch hours.

    Rows without an event time are kept (never late); consumers drop them
    after aggregating. Filtering them first would be pushed below the
    decoding and parse every value twice.
    """
    hours = batch_hours(records)
    tagged = (records.withColumn("batch_hour", F.date_trunc(BATCH_UNIT, "kafka_ts"))
              .join(hours, "batch_hour"))
    events = decode(tagged, keep=["kafka_partition", "offset", "kafka_ts", "batch_id"])
    t = thresholds(events, hours)
    window_end = F.date_trunc("minute", "event_time") + F.expr(f"INTERVAL {WINDOW_SIZE}")
    marked = (events.join(t, "batch_id", "left")
              .withColumn("late", F.coalesce(window_end <= F.col("threshold"), F.lit(False))))
    return marked, hours


def late_events(records: DataFrame) -> DataFrame:
    """Every event the watermark drops, with its batch and the threshold that dropped it."""
    marked, _ = timed_events(records)
    return marked.filter("late").select(
        "kafka_partition", "offset", "batch_id", "event_time", "event_type", "threshold")


def _kept_counts(marked: DataFrame, *keys, closed_by=None) -> DataFrame:
    """Kept events per (keys, window, type); with ``closed_by``, only windows ending by then.

    Both conditions are aggregates, so they stay above the aggregation.
    """
    window_start = F.date_trunc("minute", "event_time")
    aggs = [F.count("event_time").alias("n")]
    if closed_by is not None:
        ends_by = window_start + F.expr(f"INTERVAL {WINDOW_SIZE}") <= F.lit(closed_by)
        aggs.append(F.max(ends_by.cast("int")).alias("_closed"))
    counts = (marked.filter(~F.col("late"))
              .groupBy(*keys, window_start.alias("window_start"), "event_type").agg(*aggs)
              .filter(F.col("n") > 0))
    if closed_by is not None:
        counts = counts.filter(F.col("_closed") == 1).drop("_closed")
    return counts


def update_changelog(records: DataFrame) -> DataFrame:
    """Update-mode output: per batch, each changed (window, type) with its running kept count."""
    marked, _ = timed_events(records)
    per_batch = _kept_counts(marked, "batch_id")
    running = Window.partitionBy("window_start", "event_type").orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, 0)
    return per_batch.select(
        "event_type", F.sum("n").over(running).cast("long").alias("event_count"),
        F.to_date("window_start").alias("date"), "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {WINDOW_SIZE}")).alias("window_end"),
        "batch_id")


def final_counts(records: DataFrame) -> DataFrame:
    """Append-mode output after the last batch: kept counts of windows closed by the final watermark."""
    marked, _ = timed_events(records)
    final_mark = marked.select(F.max("event_time") - F.expr(f"INTERVAL {WATERMARK_DELAY}")).scalar()
    counts = _kept_counts(marked, closed_by=final_mark)
    window_end = F.col("window_start") + F.expr(f"INTERVAL {WINDOW_SIZE}")
    return counts.select(
        "window_start", window_end.alias("window_end"), "event_type",
        F.col("n").alias("event_count"), F.to_date("window_start").alias("date"))
