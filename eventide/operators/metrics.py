"""The served activity metrics and their corrected variants.

Each metric takes any DataFrame with the index document schema. The served
forms keep the original meaning (documents of a changelog, not events); the
``*_latest`` forms read the collapsed changelog instead. All work is grouped
aggregation with partial aggregation before the shuffle; top-k uses an ordered
limit, so only k rows per task travel to the final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.ordinal import number_rows
from eventide.functions.text import has_token

ACTIVE_DEFINITION = "Active windows with event_count > 0"
DEFAULT_COUNT_CAP = 10000
HOUR_KEY_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def active_users(index: DataFrame) -> DataFrame:
    """Documents with a positive count and a window start (not users). Always one row."""
    kept = F.when((F.col("event_count") > 0) & F.col("window_start").isNotNull(), F.lit(1))
    return index.agg(F.count(kept).alias("active_users")).select(
        "active_users", F.lit(ACTIVE_DEFINITION).alias("definition"))


def events_by_type(index: DataFrame) -> DataFrame:
    """Summed counts and document counts per non-null type, byte-exact."""
    return (index.filter(F.col("event_type").isNotNull())
            .groupBy("event_type")
            .agg(F.sum("event_count").cast("long").alias("events"),
                 F.count(F.lit(1)).alias("documents")))


def _ranked_top(agg: DataFrame, measure: str, size: int | None) -> DataFrame:
    order = [F.col(measure).desc(), F.col("event_type").asc()]
    if size is None:
        # Chunks are power-of-two bands of the measure, largest first, so the
        # ranking is spread over tasks however many types there are.
        band = -F.floor(F.log2(F.greatest(F.col(measure), F.lit(0)) + 1))
        return number_rows(agg, [], order, chunk=band, out="rank").withColumn("rank", F.col("rank").cast("int"))
    top = agg.orderBy(*order).limit(size)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_types(index: DataFrame, size: int = 10, order: str = "documents") -> DataFrame:
    """Ranks 1..size of types by documents (default) or events, ties by type ascending."""
    if order not in ("documents", "events"):
        raise ValueError("order must be 'documents' or 'events'")
    ranked = _ranked_top(events_by_type(index), order, size)
    return ranked.select("rank", "event_type", "events", "documents")


def events_by_type_latest(latest: DataFrame) -> DataFrame:
    """Per non-null type over collapsed counts: events and windows, ranked over all types."""
    agg = (latest.filter(F.col("event_type").isNotNull())
           .groupBy("event_type")
           .agg(F.sum("event_count").cast("long").alias("events"),
                F.count(F.lit(1)).alias("windows")))
    return _ranked_top(agg, "events", None).select("rank", "event_type", "events", "windows")


HOUR_SECONDS = 3600


def _gap_filled_hours(sums: DataFrame, bucket: str) -> DataFrame:
    """Every hour from the first to the last bucket of ``sums``, zeros where absent.

    The hours are generated by ``spark.range`` across the cluster rather than
    exploded from one row, so a long span does not land in a single task.
    """
    spark = sums.sparkSession
    lo, hi = sums.agg(F.min(F.unix_seconds(bucket)), F.max(F.unix_seconds(bucket))).first()
    if lo is None:
        return sums.select(bucket, F.col("events").cast("long")).limit(0)
    first, last = lo // HOUR_SECONDS, hi // HOUR_SECONDS
    slices = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), (last - first) // 10000 + 1))
    hours = spark.range(first, last + 1, numPartitions=slices).select(
        F.timestamp_seconds(F.col("id") * HOUR_SECONDS).alias(bucket))
    return (hours.join(sums, bucket, "left")
            .select(bucket, F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events")))


def activity_windows(index: DataFrame) -> DataFrame:
    """Histogram as served: sums per hour of the document date (midnight only), gaps zero.

    ``window`` is the bucket start as 'yyyy-MM-ddTHH:mm:ss.SSSZ'.
    """
    sums = (index.filter(F.col("date").isNotNull())
            .groupBy(F.col("date").cast("timestamp").alias("bucket"))
            .agg(F.sum("event_count").alias("events")))
    return _gap_filled_hours(sums, "bucket").select(
        F.date_format("bucket", HOUR_KEY_FORMAT).alias("window"), "events")


def activity_hourly(latest: DataFrame) -> DataFrame:
    """True hourly activity over collapsed counts, by hour of window start, gaps zero."""
    sums = (latest.filter(F.col("window_start").isNotNull())
            .groupBy(F.date_trunc("hour", "window_start").alias("hour_start"))
            .agg(F.sum("event_count").alias("events")))
    return _gap_filled_hours(sums, "hour_start")


def event_count(index: DataFrame, cap: int | None = DEFAULT_COUNT_CAP) -> DataFrame:
    """Number of documents, at most ``cap`` (None lifts the cap). Always one row."""
    events = F.count(F.lit(1))
    return index.agg((events if cap is None else F.least(events, F.lit(cap).cast("long"))).alias("events"))


def event_count_weighted(latest: DataFrame) -> DataFrame:
    """Sum of the latest count per window and type, and the number of such groups."""
    return latest.agg(F.coalesce(F.sum("event_count"), F.lit(0)).cast("long").alias("events"),
                      F.count(F.lit(1)).alias("windows"))


TREND_INTERVALS = ("1 minute", "5 minutes", "15 minutes", "1 hour", "1 day")


def event_trends(latest: DataFrame, interval: str = "1 hour") -> DataFrame:
    """Per type and epoch-aligned bucket: summed latest counts and windows, no gap filling."""
    if interval not in TREND_INTERVALS:
        raise ValueError(f"interval must be one of {TREND_INTERVALS}")
    return (latest.filter(F.col("window_start").isNotNull())
            .groupBy("event_type", F.window("window_start", interval).start.alias("bucket_start"))
            .agg(F.sum("event_count").cast("long").alias("events"),
                 F.count(F.lit(1)).alias("windows")))


def _in_range(c: Column, start, end) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (c < F.lit(end).cast("timestamp"))
    return cond


def on_dates(index: DataFrame, start=None, end=None) -> DataFrame:
    """Index rows whose date can hold windows in [start, end), so that other date partitions are not read."""
    if start is not None:
        index = index.filter(F.col("date") >= F.to_date(F.lit(start)))
    if end is not None:
        index = index.filter(F.col("date") <= F.to_date(F.lit(end)))
    return index


def search(latest: DataFrame, term: str | None, start=None, end=None) -> DataFrame:
    """Per-minute counts whose type has ``term`` as a token, within [start, end)."""
    return (latest
            .filter(_in_range(F.col("window_start"), start, end) & has_token(F.col("event_type"), term))
            .select("window_start", "window_end", "event_type", "event_count"))


def response_bodies(index: DataFrame) -> DataFrame:
    """The four served metrics as JSON response bodies, one row per endpoint."""
    au = active_users(index).select(
        F.lit("active-users").alias("endpoint"),
        F.to_json(F.struct("active_users", "definition")).alias("body"))
    types = top_types(index).agg(F.sort_array(F.collect_list(
        F.struct("rank", "event_type", "events"))).alias("r"))
    by_type = types.select(
        F.lit("events-by-type").alias("endpoint"),
        F.to_json(F.struct(F.transform("r", lambda x: F.struct(
            x["event_type"].alias("event_type"), x["events"].alias("events"))).alias("results"))).alias("body"))
    hist = activity_windows(index).agg(F.sort_array(F.collect_list(
        F.struct("window", "events"))).alias("r"))
    windows = hist.select(
        F.lit("activity-windows").alias("endpoint"),
        F.to_json(F.struct(F.coalesce(F.col("r"), F.array().cast(
            "array<struct<window:string,events:bigint>>")).alias("results"))).alias("body"))
    count = event_count(index).select(
        F.lit("event-count").alias("endpoint"), F.to_json(F.struct("events")).alias("body"))
    return au.unionByName(by_type).unionByName(windows).unionByName(count)
