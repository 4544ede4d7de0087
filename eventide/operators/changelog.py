"""Checks over the index changelog and comparisons with the silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ["window_start", "event_type"]
# A null event type is a group of its own. Joins use these two plain columns
# instead of a null-safe comparison, so that the join keys are the grouping
# keys and the join reuses the aggregation's partitioning (no second shuffle).
TYPE_KEY = ["_type_null", "_type"]
JOIN_KEY = ["window_start", *TYPE_KEY]


def _type_key():
    return [F.col("event_type").isNull().alias("_type_null"),
            F.coalesce(F.col("event_type"), F.lit("")).alias("_type")]


def _type_from_key():
    return F.when(~F.col("_type_null"), F.col("_type")).alias("event_type")


def regressions(index: DataFrame) -> DataFrame:
    """Documents whose count is below the largest count of an earlier batch of the same key.

    The running maximum is taken over the per-(key, batch) maxima, so a key's
    window holds one row per micro-batch that touched it, not its raw rows.
    """
    keyed = index.select("window_start", *_type_key(), "batch_id", "event_count")
    docs = keyed.distinct()
    per_batch = keyed.groupBy(*JOIN_KEY, "batch_id").agg(F.max("event_count").alias("_batch_max"))
    earlier = Window.partitionBy(*JOIN_KEY).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    prev = per_batch.select(*JOIN_KEY, "batch_id", F.max("_batch_max").over(earlier).alias("prev_max"))
    return (docs.join(prev, [*JOIN_KEY, "batch_id"])
            .filter(F.col("prev_max").isNotNull() & (F.col("event_count") < F.col("prev_max")))
            .select("window_start", _type_from_key(), "batch_id", "event_count", "prev_max"))


def late_window_updates(index: DataFrame, late_span: int = 10) -> DataFrame:
    """Per UTC day of window start: windows, windows updated in several batches, late ones."""
    per_key = (index.groupBy(*KEY)
               .agg((F.max("batch_id") - F.min("batch_id")).alias("span")))
    return (per_key.groupBy(F.to_date("window_start").alias("day"))
            .agg(F.count(F.lit(1)).alias("windows"),
                 F.count(F.when(F.col("span") > 0, 1)).alias("updated_windows"),
                 F.count(F.when(F.col("span") > late_span, 1)).alias("late_windows"),
                 F.max("span").alias("max_span")))


def silver_index_compare(silver: DataFrame, index: DataFrame) -> DataFrame:
    """Silver maximum per key against the latest index count, null type matching null.

    The latest index count is the changelog's maximum per window and type.
    """
    s = (silver.filter(F.col("window").isNotNull())
         .select(F.col("window.start").alias("window_start"), *_type_key(), "event_count")
         .groupBy(*JOIN_KEY).agg(F.max("event_count").alias("silver_count")))
    i = (index.select("window_start", *_type_key(), "event_count")
         .groupBy(*JOIN_KEY).agg(F.max("event_count").alias("index_count")))
    return (s.join(i, JOIN_KEY, "full_outer")
            .select("window_start", _type_from_key(), "silver_count", "index_count",
                    F.coalesce(F.col("silver_count") == F.col("index_count"), F.lit(False)).alias("agree")))


def reconcile(bronze: DataFrame, silver: DataFrame, size: str = "1 minute") -> DataFrame:
    """Bronze recount against silver per window and type, with a status per key.

    Bronze rows with an event time are counted per window as in
    ``windows.window_counts``; silver rows are summed per key and counted, so
    repeated silver rows show up as duplicates.
    """
    b = (bronze.filter(F.col("event_time").isNotNull())
         .select(F.window("event_time", size).start.alias("window_start"), *_type_key())
         .groupBy(*JOIN_KEY).agg(F.count(F.lit(1)).alias("bronze_count")))
    s = (silver.filter(F.col("window").isNotNull())
         .select(F.col("window.start").alias("window_start"), *_type_key(), "event_count")
         .groupBy(*JOIN_KEY)
         .agg(F.sum("event_count").cast("long").alias("silver_count"),
              F.count(F.lit(1)).alias("silver_rows")))
    j = b.join(s, JOIN_KEY, "full_outer")
    bc = F.coalesce(F.col("bronze_count"), F.lit(0))
    sc = F.coalesce(F.col("silver_count"), F.lit(0))
    rows = F.coalesce(F.col("silver_rows"), F.lit(0))
    status = (F.when((bc == sc) & (rows <= 1), "match")
               .when(rows > 1, "duplicate")
               .when(sc == 0, "missing_in_silver")
               .when(bc == 0, "missing_in_bronze")
               .otherwise("mismatch"))
    return j.select("window_start", _type_from_key(),
                    bc.cast("long").alias("bronze_count"), sc.cast("long").alias("silver_count"),
                    rows.cast("long").alias("silver_rows"), (bc - sc).cast("long").alias("diff"),
                    status.alias("status"))


def expired_versions(versions: DataFrame, reads: DataFrame) -> DataFrame:
    """Versions of keyed tables that a later committed one of the same date replaced and no open read sees.

    Of each date a read sees the newest committed version up to its own number.
    """
    later = (Window.partitionBy("table_name", "date").orderBy("version_id")
             .rowsBetween(1, Window.unboundedFollowing))
    replaced = (versions.withColumn("replaced_by", F.min(F.when(F.col("committed"), F.col("version_id"))).over(later))
                .filter(F.col("replaced_by").isNotNull()).alias("v"))
    still_read = reads.filter(F.col("ended_at").isNull()).select("table_name", "version_id").distinct().alias("r")
    seen = (F.col("v.committed") & (F.col("r.table_name") == F.col("v.table_name"))
            & (F.col("r.version_id") >= F.col("v.version_id")) & (F.col("r.version_id") < F.col("v.replaced_by")))
    return replaced.join(still_read, seen, "left_anti").select("version_id", "table_name", "date", "path")
