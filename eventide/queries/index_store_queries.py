"""Queries that write and read the index store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import changelog
from eventide.plans import index_compaction as index_compaction_job
from eventide.plans import index_store, snapshots
from eventide.session import scratch_dir, use_utc
from eventide.sources import fs
from eventide.sources.tables import read_table


def _index(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "index_changelog")


def index_roundtrip(spark, tables_dir):
    """Write every batch of the changelog, replay them all, and read the index back."""
    root = scratch_dir(spark, "index")
    changelog = _index(spark, tables_dir)
    index_store.write_batches(changelog, root)
    index_store.write_batches(changelog, root)
    return index_store.read_index(spark, root)


INDEX_ROUNDTRIP_SQL = """
SELECT event_type, event_count, date, window_start, window_end, batch_id FROM index_changelog
"""


def index_upsert_latest(spark, tables_dir):
    """Upsert the changelog into the keyed current-count table: first the earlier half of the
    batches, then every batch again (so the earlier half is replayed)."""
    changelog = _index(spark, tables_dir)
    target = scratch_dir(spark, "index-current")
    middle = changelog.select(F.percentile_approx("batch_id", 0.5)).scalar()
    index_store.upsert_current(spark, changelog.filter(F.col("batch_id") <= middle), target)
    return index_store.upsert_current(spark, changelog, target)


INDEX_UPSERT_LATEST_SQL = """
SELECT window_start, event_type, arg_max(event_count, (batch_id, event_count)) AS event_count,
       arg_max(window_end, (batch_id, event_count)) AS window_end, arg_max(date, (batch_id, event_count)) AS date,
       max(batch_id) AS batch_id
FROM index_changelog GROUP BY window_start, event_type
"""


def index_compaction(spark, tables_dir):
    """Store the documents of all write attempts, then compact the table to those of each batch's last commit."""
    use_utc(spark)
    attempts, commits = (read_table(spark, tables_dir, t) for t in ("index_attempts", "index_commits"))
    own = fs.OwnFolders(spark)
    root = own.new(scratch_dir(spark, "index-attempts"))
    index_compaction_job.store(attempts, root)
    index_compaction_job.compact(spark, root, attempts.schema, commits, own)
    return snapshots.read(spark, root, attempts.schema)


INDEX_COMPACTION_SQL = """
SELECT a.* FROM index_attempts a
JOIN (SELECT batch_id, arg_max(attempt_id, (committed_at, attempt_id)) AS attempt_id FROM index_commits GROUP BY batch_id) c
  USING (batch_id, attempt_id)
"""


def index_bulk_ndjson(spark, tables_dir):
    """Bulk-index NDJSON lines per batch: an action line and a document line per document."""
    return index_store.bulk_lines(_index(spark, tables_dir))


INDEX_BULK_NDJSON_SQL = """
WITH d AS (SELECT batch_id, row_number() OVER (PARTITION BY batch_id
                  ORDER BY window_start NULLS FIRST, event_type NULLS FIRST, event_count NULLS FIRST) AS seq,
                  json_object('event_type', event_type, 'event_count', event_count,
                              'date', strftime(date, '%Y-%m-%d'),
                              'window_start', strftime(window_start, '%Y-%m-%d %H:%M:%S'),
                              'window_end', strftime(window_end, '%Y-%m-%d %H:%M:%S'))::VARCHAR AS doc
           FROM index_changelog)
SELECT batch_id, CAST(2 * seq - 1 AS BIGINT) AS line_no, '{"index":{"_index":"user_metrics_silver"}}' AS line FROM d
UNION ALL
SELECT batch_id, CAST(2 * seq AS BIGINT), doc FROM d
"""


def index_rebuild(spark, tables_dir):
    """Bulk requests that fill a lost index from silver; sending them again adds no documents."""
    use_utc(spark)
    return index_store.rebuild_requests(read_table(spark, tables_dir, "silver_counts"))


def keyed_table_expiry(spark, tables_dir):
    """Replaced versions of keyed tables that no open read sees, for the deployment to delete."""
    use_utc(spark)
    return changelog.expired_versions(read_table(spark, tables_dir, "keyed_versions"), read_table(spark, tables_dir, "keyed_reads"))


KEYED_TABLE_EXPIRY_SQL = """
WITH v AS (SELECT *, min(version_id) FILTER (WHERE committed) OVER (
             PARTITION BY table_name, date ORDER BY version_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS replaced_by
           FROM keyed_versions)
SELECT version_id, table_name, date, path FROM v
WHERE replaced_by IS NOT NULL AND NOT (committed AND EXISTS (
  SELECT 1 FROM keyed_reads r WHERE r.ended_at IS NULL AND r.table_name = v.table_name
                              AND r.version_id >= v.version_id AND r.version_id < v.replaced_by))
"""


def index_bulk_delivery(spark, tables_dir, sender=None):
    """Deliver bulk request bodies per batch; without a sender the bodies are only checked."""
    requests = index_store.bulk_requests(index_store.bulk_lines(_index(spark, tables_dir)))
    return index_store.deliver(requests, sender or index_store.DryRunSender(), scratch_dir(spark, "bulk-outcomes"))


INDEX_BULK_DELIVERY_SQL = """
WITH d AS (SELECT batch_id, count(*) AS docs FROM index_changelog GROUP BY batch_id),
r AS (SELECT batch_id, unnest(range(0, CAST(ceil(docs / 500) AS BIGINT))) AS request_no, docs FROM d)
SELECT batch_id, CAST(request_no AS BIGINT) AS request_no, CAST(least(500, docs - 500 * request_no) AS BIGINT) AS documents,
       200 AS status, 0 AS item_errors
FROM r
"""
