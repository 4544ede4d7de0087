"""Per-minute counts and their flattened and collapsed forms.

The same ``minute_counts`` serves batch tables and streams: a tumbling,
epoch-aligned window on the event time, grouped with the event type (null is
a group of its own). Aggregation is partial per task before the shuffle, so a
hot type or minute never gathers its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_SIZE = "1 minute"
WATERMARK_DELAY = "2 minutes"


def minute_counts(events: DataFrame, size: str = WINDOW_SIZE, time_col: str = "event_time",
                  type_col: str = "event_type") -> DataFrame:
    """Silver shape: ``window, event_type, event_count, date``; null times are skipped."""
    return (events
            .filter(F.col(time_col).isNotNull())
            .groupBy(F.window(time_col, size).alias("window"), F.col(type_col).alias("event_type"))
            .agg(F.count(F.lit(1)).alias("event_count"))
            .withColumn("date", F.to_date("window.start")))


def flatten_window(silver: DataFrame) -> DataFrame:
    """Index document shape: the window struct split into start and end columns."""
    return silver.select(
        "event_type", "event_count", "date",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"))


def window_counts(events: DataFrame, size: str = WINDOW_SIZE) -> DataFrame:
    """Flat per-minute counts: ``window_start, window_end, event_type, event_count, date``."""
    return flatten_window(minute_counts(events, size)).select(
        "window_start", "window_end", "event_type", "event_count", "date")


def latest_counts(index: DataFrame) -> DataFrame:
    """Collapse a changelog of cumulative counts to one current row per window and type.

    Counts only grow within a window, so the largest is the latest; window end
    and date come from the row with the largest (count, batch).
    """
    best = F.max_by(F.struct("window_end", "date"), F.struct("event_count", "batch_id"))
    return (index
            .groupBy("window_start", "event_type")
            .agg(F.max("event_count").alias("event_count"),
                 F.max("batch_id").alias("last_batch_id"),
                 best.alias("_best"))
            .select("event_type", "event_count", F.col("_best.date").alias("date"),
                    "window_start", F.col("_best.window_end").alias("window_end"),
                    "last_batch_id"))
