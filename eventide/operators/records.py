"""Reports over the keyed record log: partition skew, arrival lag, late records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.decode import decode

WATERMARK_SECONDS = 120
LAG_QUANTILES = [0.5, 0.95, 0.99]
QUANTILE_ACCURACY = 10000


def partition_stats(records: DataFrame) -> DataFrame:
    """Per log partition: records, keys, offset and time range, share and the hottest key."""
    per_key = (records.groupBy("kafka_partition", "key")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.min("offset").alias("lo"), F.max("offset").alias("hi"),
                    F.min("kafka_ts").alias("first"), F.max("kafka_ts").alias("last")))
    keyed = F.col("key").isNotNull()
    stats = (per_key.groupBy("kafka_partition")
             .agg(F.sum("n").alias("records"),
                  F.coalesce(F.sum(F.when(~keyed, F.col("n"))), F.lit(0)).alias("null_keys"),
                  F.count("key").alias("keys"),
                  F.min("lo").alias("min_offset"), F.max("hi").alias("max_offset"),
                  F.min("first").alias("first_ts"), F.max("last").alias("last_ts"),
                  F.min_by("key", F.when(keyed, F.struct(-F.col("n"), F.col("key")))).alias("_top"),
                  F.max(F.when(keyed, F.col("n"))).alias("top_key_records")))
    # One row per log partition is left, so one task can add them up.
    total = F.sum("records").over(Window.partitionBy())
    return stats.select("kafka_partition", "records", "null_keys", "keys",
                        "min_offset", "max_offset", "first_ts", "last_ts",
                        (F.col("records") / total).cast("double").alias("share"),
                        F.decode("_top", "UTF-8").alias("top_key"), "top_key_records")


# Record-log reports group decoded rows without filtering them first: a filter
# on the decoded time would be pushed below the decoding and parse every value
# twice. Rows without a time fall into null groups or are left out by
# aggregate conditions, which Spark cannot push below the aggregation.


def lag_quantiles(records: DataFrame) -> DataFrame:
    """Per hour of arrival: approximate lag quantiles (seconds) and the exact late share."""
    ev = decode(records, keep=["kafka_ts"])
    lag = (F.unix_micros("kafka_ts") - F.unix_micros("event_time")) / F.lit(1e6)
    q = F.percentile_approx("lag", LAG_QUANTILES, QUANTILE_ACCURACY)
    late = F.when(F.col("lag").isNotNull(), (F.col("lag") > WATERMARK_SECONDS).cast("double"))
    return (ev.withColumn("lag", lag)
            .groupBy(F.date_trunc("hour", "kafka_ts").alias("hour_start"))
            .agg(F.count("event_time").alias("records"), q.alias("_q"), F.avg(late).alias("late_share"))
            .filter(F.col("records") > 0)
            .select("hour_start", "records",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"),
                    "late_share"))


def backfill_candidates(records: DataFrame, delay_seconds: int = WATERMARK_SECONDS) -> DataFrame:
    """Event dates with records that arrived after the watermark would have closed their one-minute window."""
    ev = decode(records, keep=["kafka_ts"])
    closes = F.date_trunc("minute", "event_time") + F.expr(f"INTERVAL {60 + int(delay_seconds)} SECONDS")
    late = closes < F.col("kafka_ts")
    return (ev.groupBy(F.to_date("event_time").alias("date"))
            .agg(F.count(F.when(late, 1)).alias("late_records"),
                 F.count("event_time").alias("records"),
                 F.min(F.when(late, F.col("kafka_ts"))).alias("first_late_arrival"),
                 F.max(F.when(late, F.col("kafka_ts"))).alias("last_late_arrival"))
            .filter(F.col("late_records") > 0))
