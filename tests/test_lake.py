"""Lake inventory, freshness, catalog tables, compaction and backfill."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from eventide.plans import lake_jobs
from eventide.schemas import LISTING

NOW = datetime(2024, 1, 1, 12, 0, 0)
B = "s3a://bucket/"


def listing(spark, files):
    return spark.createDataFrame(files, LISTING)


def data_file(table, day, n, mtime, length=1000):
    return (f"{B}{table}/date={day}/part-{n:05d}.snappy.parquet", mtime, length)


def _bronze(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/bronze_events.parquet")


def _comparable(df):
    return df.select(*[F.array_sort(F.map_entries(c)).alias(c) if c == "metadata" else F.col(c)
                       for c in df.columns])


def test_compaction_keeps_rows_and_bounds_files(spark, odd_dir, tmp_path):
    bronze = _bronze(spark, odd_dir)
    root = str(tmp_path / "landed")
    lake_jobs.write_partitioned(bronze.repartition(16), root)
    lake_jobs.register_table(spark, "bronze_compaction_test", root)
    out = lake_jobs.compact(spark, "bronze_compaction_test", str(tmp_path / "compacted"), max_files=2)
    got, exp = _comparable(out.select(*bronze.columns)), _comparable(bronze)
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0
    files = out.withColumn("file", F.input_file_name())
    per_date = files.groupBy("date").agg(F.count_distinct("file").alias("files")).collect()
    assert max(r["files"] for r in per_date) <= 2
    assert any(r["date"] is None for r in per_date)


def test_registered_table_sees_every_partition(spark, odd_dir, tmp_path):
    bronze = _bronze(spark, odd_dir)
    root = str(tmp_path / "lake")
    lake_jobs.write_partitioned(bronze, root)
    table = lake_jobs.register_table(spark, "bronze_registered_test", root)
    assert table.count() == bronze.count()
    assert table.select("date").distinct().count() == bronze.select("date").distinct().count()


def test_backfill_replaces_only_range(spark, odd_dir, tmp_path):
    bronze = _bronze(spark, odd_dir).filter(F.col("date").isNotNull())
    src, target = str(tmp_path / "bronze"), str(tmp_path / "silver")
    lake_jobs.write_partitioned(bronze, src)
    full = lake_jobs.backfill_silver(spark, src, target)
    dates = sorted(r[0] for r in full.select("date").distinct().collect())
    assert full.count() > 0
    # Drop the last day from the source; a backfill of that day must leave it empty.
    last = dates[-1]
    src2 = str(tmp_path / "bronze2")
    lake_jobs.write_partitioned(bronze.filter(F.col("date") < F.lit(last)), src2)
    before = spark.read.parquet(target).filter(F.col("date") < F.lit(last)).count()
    lake_jobs.backfill_silver(spark, src2, target, start_date=last, end_date=last)
    after = spark.read.parquet(target)
    assert after.filter(F.col("date") == F.lit(last)).count() == 0
    assert after.filter(F.col("date") < F.lit(last)).count() == before


def test_files_of_two_schemas_read_as_one_table(spark, tmp_path):
    root = str(tmp_path / "table")
    old = spark.createDataFrame([("a", date(2024, 1, 1))], "event_id string, date date")
    new = spark.createDataFrame([("b", "web", date(2024, 1, 2))], "event_id string, source string, date date")
    lake_jobs.write_partitioned(old, root)
    lake_jobs.write_partitioned(new, root, mode="append")
    merged = lake_jobs.read_merged(spark, root)
    assert {(r.event_id, r.source, r.date) for r in merged.collect()} == {("a", None, date(2024, 1, 1)), ("b", "web", date(2024, 1, 2))}
