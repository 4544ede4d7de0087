"""Physical plans: no Python evaluation in batch queries, pruned and filtered scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventide.operators import windows
from eventide.plans import lake_jobs
from eventide.queries import bronze_queries, index_queries, record_queries

BATCH_QUERIES = [
    (record_queries, "decode_events"), (record_queries, "backfill_candidates"),
    
    (bronze_queries, "window_counts"), (bronze_queries, "activity_by_country"),
    (bronze_queries, "dedup_events"), (bronze_queries, "audit_reconcile"),
    (index_queries, "metric_top_types"), (index_queries, "silver_index_compare"),
    (index_queries, "metric_events_by_type_latest"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("mod,name", BATCH_QUERIES, ids=[n for _, n in BATCH_QUERIES])
def test_no_python_or_cross_joins(spark, small_dir, mod, name):
    plan = _plan(getattr(mod, name)(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plan has {node}"


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(index_queries.metric_event_count_weighted(spark, small_dir))
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line)
    assert "window_end" not in scan.split("ReadSchema")[-1]


def test_backfill_reads_only_its_dates(spark, odd_dir, tmp_path):
    bronze = spark.read.parquet(f"{odd_dir}/bronze_events.parquet")
    root = str(tmp_path / "bronze")
    lake_jobs.write_partitioned(bronze, root)
    part = spark.read.parquet(root).filter(F.col("date").between("2024-03-05", "2024-03-06"))
    plan = _plan(windows.window_counts(part))
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line)
    assert "PartitionFilters: [" in scan and "PartitionFilters: []" not in scan
