"""Compaction of an index changelog that holds the documents of every write attempt.

An attempt that crashed has no commit, and a replayed micro-batch has several. Readers
want the attempt that each batch committed last; compaction rewrites the files so that
they hold nothing else. The table is a snapshot table (see ``plans.snapshots``) with one
folder for each range of batches, and only ranges with outdated rows are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.plans import snapshots
from eventide.plans.lake_jobs import HIVE_NULL_PARTITION
from eventide.sources import fs

BATCHES_PER_FOLDER = 1000
ATTEMPT = ["batch_id", "attempt_id"]


def last_commits(commits: DataFrame) -> DataFrame:
    """(batch_id, attempt_id) of the attempt that each batch committed last; of equal times the greater attempt."""
    last = F.max_by("attempt_id", F.struct("committed_at", "attempt_id"))
    return commits.groupBy("batch_id").agg(last.alias("attempt_id"))


def committed(documents: DataFrame, commits: DataFrame) -> DataFrame:
    """The documents of each batch's last committed attempt, repeated ones included."""
    return documents.join(last_commits(commits), ATTEMPT, "left_semi").select(*documents.columns)


def _range(batches: int):
    return F.floor(F.col("batch_id") / batches).cast("long")


def _write(documents: DataFrame, root: str, batches: int) -> list[dict]:
    """Write the documents to a new folder for each range of batches."""
    path = snapshots.new_folder("documents")
    documents.withColumn("range", _range(batches)).write.partitionBy("range").parquet(f"{root}/{path}")
    return [{"path": f"{path}/{name}", "range": name.partition("=")[2]}
            for name in sorted(fs.names(documents.sparkSession, f"{root}/{path}")) if name.startswith("range=")]


def store(documents: DataFrame, root: str, batches: int = BATCHES_PER_FOLDER) -> snapshots.Snapshot:
    """Add documents with their ``batch_id`` and ``attempt_id`` to the table at ``root``."""
    before = snapshots.latest(documents.sparkSession, root)
    folders = before.folders + _write(documents, root, before.properties.get("batches", batches))
    return snapshots.publish(documents.sparkSession, root, before, folders, batches=before.properties.get("batches", batches))


def compact(spark: SparkSession, root: str, schema: StructType, commits: DataFrame, own: fs.OwnFolders) -> list[str]:
    """Rewrite the table so that it holds only committed documents; returns the folders this replaced.

    Readers see the old files or the new ones. Replaced folders that this run made itself
    are removed; the others are for the deployment to delete when their last reader is
    done. A table without outdated rows and with one folder a range stays as it is.
    """
    before = snapshots.latest(spark, root)
    if not before.folders:
        return []
    batches = before.properties["batches"]
    outdated = snapshots.read(spark, root, schema, before).join(last_commits(commits), ATTEMPT, "left_anti")
    ranges = {HIVE_NULL_PARTITION if r[0] is None else str(r[0]) for r in outdated.select(_range(batches)).distinct().collect()}
    listed = [f["range"] for f in before.folders]
    old = [f for f in before.folders if f["range"] in ranges or listed.count(f["range"]) > 1]
    if not old:
        return []
    kept = committed(snapshots.read(spark, root, schema, snapshots.Snapshot(folders=old)), commits)
    new = _write(kept, root, batches)
    snapshots.publish(spark, root, before, [f for f in before.folders if f not in old] + new, batches=batches)
    replaced = [f"{root}/{f['path']}" for f in old]
    for folder in replaced:
        own.remove(folder)
    return replaced
