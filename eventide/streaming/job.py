"""The streaming job: one decoded record stream feeding several sinks.

* bronze: every decoded record, date-partitioned Parquet, appended as is;
* silver: final per-minute counts under a two-minute watermark, appended
  once per window (append mode), date-partitioned Parquet;
* index: running per-minute counts of every group a micro-batch changed
  (update mode), written per micro-batch into the batch-keyed changelog;
* bronze_raw (on request): bronze with the log position and original bytes of
  each record, so that malformed ones can be decoded again without the log;
* current (on request): the same counts in a table with one row per window and
  type, which serves metrics without the changelog;
* counts_once (on request): silver's counts, but with each event counted once
  however often the log delivers it.

Each sink has its own checkpoint, so each restarts independently and a
restart neither loses nor repeats committed micro-batches. The file sinks
are exactly-once for readers through their sink logs; the index sink is made
idempotent by its batch commits. Silver and index keep separate state and
can disagree on what arrived late.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.decode import decode, with_event_date
from eventide.operators.windows import WATERMARK_DELAY, WINDOW_SIZE, flatten_window, minute_counts, window_counts
from eventide.plans import change_table, index_store
from eventide.schemas import BRONZE, BRONZE_RAW, EVENT_FIELDS, INDEX, SILVER

SINKS = ("bronze", "silver", "index")
# Read what is there, then stop.
AVAILABLE_NOW = {"availableNow": True}
# Look for new records again and again; see ``run_until``.
LIVE = {"processingTime": "1 second"}
# The current-count table's key. End and date follow from the start; as key columns, filters on them reach the files.
CURRENT_KEY = ["date", "window_start", "window_end", "event_type"]

STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Settings applied while the queries start (a query keeps them from then on,
# and its checkpoint pins the state store on restart). RocksDB keeps window
# state off the JVM heap; changelog checkpointing makes each commit small.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a single machine Hadoop's default file system starts a process for every file it creates, to set its mode;
# a micro-batch creates dozens of files. These settings leave that out. Other file systems are not affected.
LOCAL_SETTINGS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "spark.sql.streaming.checkpointFileManagerClass":
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
}


@dataclass(frozen=True)
class JobPaths:
    """Output tables and checkpoints of one deployment of the job."""

    root: str

    def table(self, sink: str) -> str:
        return f"{self.root}/{sink}"

    def checkpoint(self, sink: str) -> str:
        return f"{self.root}/checkpoints/{sink}"


def decoded_events(records: DataFrame) -> DataFrame:
    """Decoded events of a record stream (or table), keeping the log position, append time and original value."""
    return decode(records, keep=["kafka_partition", "offset", "kafka_ts", "value"])


def start_bronze(events: DataFrame, paths: JobPaths, trigger: Mapping = AVAILABLE_NOW) -> StreamingQuery:
    return (with_event_date(events.select(*EVENT_FIELDS))
            .writeStream.format("parquet").outputMode("append")
            .partitionBy("date")
            .option("checkpointLocation", paths.checkpoint("bronze"))
            .trigger(**trigger)
            .start(paths.table("bronze")))


def start_bronze_raw(events: DataFrame, paths: JobPaths, trigger: Mapping = AVAILABLE_NOW) -> StreamingQuery:
    kept = with_event_date(events).select("kafka_partition", "offset", *EVENT_FIELDS, "date", F.col("value").alias("raw"))
    return (kept.writeStream.format("parquet").outputMode("append")
            .partitionBy("date")
            .option("checkpointLocation", paths.checkpoint("bronze_raw"))
            .trigger(**trigger)
            .start(paths.table("bronze_raw")))


def start_silver(events: DataFrame, paths: JobPaths, trigger: Mapping = AVAILABLE_NOW,
                 delay: str = WATERMARK_DELAY) -> StreamingQuery:
    counts = minute_counts(events.withWatermark("event_time", delay))
    return (counts.writeStream.format("parquet").outputMode("append")
            .partitionBy("date")
            .option("checkpointLocation", paths.checkpoint("silver"))
            .trigger(**trigger)
            .start(paths.table("silver")))


def start_index(events: DataFrame, paths: JobPaths, trigger: Mapping = AVAILABLE_NOW,
                delay: str = WATERMARK_DELAY) -> StreamingQuery:
    counts = flatten_window(minute_counts(events.withWatermark("event_time", delay)))
    return (counts.writeStream.outputMode("update")
            .foreachBatch(index_store.batch_writer(paths.table("index")))
            .option("checkpointLocation", paths.checkpoint("index"))
            .trigger(**trigger)
            .start())


def start_current(events: DataFrame, paths: JobPaths, trigger: Mapping = AVAILABLE_NOW,
                  delay: str = WATERMARK_DELAY) -> StreamingQuery:
    counts = flatten_window(minute_counts(events.withWatermark("event_time", delay)))
    return (counts.writeStream.outputMode("update")
            .foreachBatch(change_table.writer(paths.table("current"), CURRENT_KEY))
            .option("checkpointLocation", paths.checkpoint("current"))
            .trigger(**trigger)
            .start())


def start_counts_once(events: DataFrame, paths: JobPaths, trigger: Mapping = AVAILABLE_NOW,
                      delay: str = WATERMARK_DELAY) -> StreamingQuery:
    """Final counts of distinct events: records with equal id, time and type are deliveries of one event.

    Records without an id are an event each. Deliveries are told apart within their
    window, so their ids leave the state when the watermark passes the window's end.
    """
    position = F.when(F.col("event_id").isNull(), F.struct("kafka_partition", "offset"))
    deliveries = (events.filter(F.col("event_time").isNotNull()).withWatermark("event_time", delay)
                  .select(F.window("event_time", WINDOW_SIZE).alias("window"), "event_type",
                          F.unix_micros("event_time").alias("at"), "event_id", position.alias("position")))
    counts = (deliveries.dropDuplicates(["window", "event_type", "at", "event_id", "position"])
              .groupBy("window", "event_type").agg(F.count(F.lit(1)).alias("event_count"))
              .withColumn("date", F.to_date("window.start")))
    return (counts.writeStream.format("parquet").outputMode("append")
            .partitionBy("date")
            .option("checkpointLocation", paths.checkpoint("counts_once"))
            .trigger(**trigger)
            .start(paths.table("counts_once")))


STARTERS = {"bronze": start_bronze, "bronze_raw": start_bronze_raw, "silver": start_silver, "index": start_index, "current": start_current,
            "counts_once": start_counts_once}


def _stop_all(queries: Sequence[StreamingQuery]) -> None:
    for q in queries:
        if q.isActive:
            q.stop()


def _raise_failure(queries: Sequence[StreamingQuery]) -> None:
    for q in queries:
        if not q.isActive and q.exception() is not None:
            raise q.exception()


def run_until(queries: Sequence[StreamingQuery], stopping: Callable[[], bool], poll_seconds: float = 1.0) -> None:
    """Keep live queries running until ``stopping()`` is true, then stop them without losing anything that is due.

    Before they stop, all records that have arrived are read and all windows that these
    close are written. If a query fails at any time, the others are stopped and its error
    is raised.
    """
    try:
        while not stopping():
            _raise_failure(queries)
            queries[0].awaitTermination(poll_seconds)
        with ThreadPoolExecutor(len(queries)) as pool:
            rest = {pool.submit(q.processAllAvailable) for q in queries}
            while rest:
                done, rest = wait(rest, poll_seconds, FIRST_EXCEPTION)
                try:
                    for finished in done:
                        finished.result()
                    _raise_failure(queries)
                except Exception:
                    _stop_all(queries)  # also ends the waits of the pool
                    raise
    finally:
        _stop_all(queries)
    _raise_failure(queries)


def await_all(spark: SparkSession, queries: Sequence[StreamingQuery], poll_seconds: float = 1.0) -> None:
    """Wait until every query has finished; if one fails, stop the others and raise its error."""
    try:
        while True:
            _raise_failure(queries)
            active = [q for q in queries if q.isActive]
            if not active:
                _raise_failure(queries)
                return
            active[0].awaitTermination(poll_seconds)
    except Exception:
        _stop_all(queries)
        raise


STATE_PARTITIONS = 4
"""Shuffle partitions of stateful operators unless a job sets its own number.

A streaming checkpoint fixes the number at the first start, so it must suit the
stream's later volume and never follows from the first input. A cluster job sets
about one for each of its cores.
"""


@contextmanager
def stream_settings(spark: SparkSession, partitions: int = STATE_PARTITIONS,
                    no_data_batches: bool = True) -> Iterator[None]:
    """Session settings for queries started inside the block; restored afterwards.

    A query keeps the settings it started with. ``partitions`` sets the
    stateful operators' partitions at a first start (see ``STATE_PARTITIONS``;
    a restart keeps those of its checkpoint). RocksDB state is used unless the
    session chose a state store.
    """
    settings = STREAM_SETTINGS | (LOCAL_SETTINGS if spark.sparkContext.master.startswith("local") else {})
    settings["spark.sql.streaming.noDataMicroBatches.enabled"] = "true" if no_data_batches else "false"
    if partitions:
        settings["spark.sql.shuffle.partitions"] = str(partitions)
    if spark.conf.get(STATE_PROVIDER_CONF, "").endswith("HDFSBackedStateStoreProvider"):
        settings[STATE_PROVIDER_CONF] = ROCKSDB_PROVIDER
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def start(records: DataFrame, paths: JobPaths, sinks: Sequence[str] = SINKS, trigger: Mapping = AVAILABLE_NOW,
          no_data_batches: bool = True, partitions: int = STATE_PARTITIONS) -> list[StreamingQuery]:
    """Start the chosen sinks on one stream of records, such as a Kafka topic or a staged log.

    ``no_data_batches=False`` leaves out the trailing batch that only advances
    the watermark, so a later restart continues exactly where an uninterrupted
    run would be. ``partitions`` is passed to ``stream_settings``.
    """
    events = decoded_events(records)
    queries: list[StreamingQuery] = []
    try:
        with stream_settings(records.sparkSession, partitions, no_data_batches):
            for sink in sinks:
                queries.append(STARTERS[sink](events, paths, trigger))
    except Exception:
        _stop_all(queries)
        raise
    return queries


def run(records: DataFrame, paths: JobPaths, sinks: Sequence[str] = SINKS, trigger: Mapping = AVAILABLE_NOW,
        no_data_batches: bool = True, partitions: int = STATE_PARTITIONS) -> None:
    """Start the chosen sinks (see ``start``) and wait until they end or one of them fails."""
    await_all(records.sparkSession, start(records, paths, sinks, trigger, no_data_batches, partitions))


def read_bronze(spark: SparkSession, paths: JobPaths) -> DataFrame:
    return spark.read.schema(BRONZE).parquet(paths.table("bronze")).select(*EVENT_FIELDS, "date")


def read_bronze_raw(spark: SparkSession, paths: JobPaths) -> DataFrame:
    return spark.read.schema(BRONZE_RAW).parquet(paths.table("bronze_raw")).select(*BRONZE_RAW.fieldNames())


def read_silver(spark: SparkSession, paths: JobPaths, sink: str = "silver") -> DataFrame:
    """Final counts in flat form: window_start, window_end, event_type, event_count, date."""
    return spark.read.schema(SILVER).parquet(paths.table(sink)).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "event_type", "event_count", "date")


def read_index(spark: SparkSession, paths: JobPaths) -> DataFrame:
    return index_store.read_index(spark, paths.table("index"))


def read_current(spark: SparkSession, paths: JobPaths) -> DataFrame:
    """One current count per window and type, with the last batch that changed it."""
    return change_table.read(spark, paths.table("current"), INDEX).select(
        "window_start", "event_type", "event_count", "window_end", "date", "batch_id")


READERS = {"bronze": read_bronze, "silver": read_silver, "index": read_index}


def sink_rows(spark: SparkSession, paths: JobPaths) -> DataFrame:
    """Row count held by each sink."""
    return functools.reduce(DataFrame.unionByName, (
        READERS[s](spark, paths).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(s).alias("sink"), "rows") for s in SINKS))


def compare_counts(spark: SparkSession, paths: JobPaths) -> DataFrame:
    """Per window and type: events landed in bronze, silver's final count and the index's greatest count.

    A count is null where the sink has none. Each sink is reduced before the three meet in
    one aggregation, in which null types agree.
    """
    landed = window_counts(read_bronze(spark, paths))
    counts = {"landed": landed, "final_count": read_silver(spark, paths), "index_count": read_index(spark, paths)}
    rows = functools.reduce(DataFrame.unionByName, (
        df.select("window_start", "event_type", *((F.col("event_count") if c == name else F.lit(None).cast("long")).alias(c) for c in counts))
        for name, df in counts.items()))
    return rows.groupBy("window_start", "event_type").agg(*(F.max(c).alias(c) for c in counts))
