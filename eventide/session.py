"""Session settings and scratch locations shared by all jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Dates, hour buckets and zone-less time text are all defined in UTC; time
    zone aware expressions capture the zone when a DataFrame is analysed, so
    this must run before the DataFrame is built.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


TEXT_BATCH_BYTES = 4 << 20


def use_small_batches(spark: SparkSession) -> SparkSession:
    """Hand texts to Python a few megabytes at a time, however long they are.

    Applies to queries that run later. Without it a batch has ten thousand rows, which
    for long texts take up most of a task's memory, on both sides.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", TEXT_BATCH_BYTES)
    return spark


@contextmanager
def shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Queries that run inside the block shuffle into ``count`` partitions."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, count)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    On a cluster this must be a shared file system location and must be set by
    the deployment. Only a local-mode session without the setting gets a fresh
    private folder, which is then registered as its checkpoint folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ABFS, ...) before running jobs that write tables")
        root = tempfile.mkdtemp(prefix="eventide-")
        spark.conf.set(CHECKPOINT_CONF, root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/eventide/{purpose}-{uuid.uuid4().hex[:12]}"
