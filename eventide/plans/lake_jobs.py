"""Lake table upkeep: landing layout, catalog registration, compaction, backfill.

Tables are Parquet folders partitioned by ``date`` (null dates go to Hive's
default partition). Registered tables are external catalog tables whose
partitions are discovered from the folders, so SQL sees every partition.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.windows import window_counts
from eventide.sources import fs

PARTITION_COLUMN = "date"
HIVE_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_partitioned(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a table partitioned by date, one folder per date value."""
    df.write.mode(mode).partitionBy(PARTITION_COLUMN).parquet(path)


def register_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register a partitioned Parquet folder as an external catalog table and discover its partitions.

    An existing registration of the same name is replaced (the data stays).
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    spark.catalog.recoverPartitions(name)
    return spark.table(name)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Read a table whose files were written under different schemas with the union of their columns."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def _partition_specs(spark: SparkSession, table: str) -> list[str]:
    return [r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]


def _spec_literal(spec: str) -> str:
    key, value = spec.split("=", 1)
    literal = "NULL" if value == HIVE_NULL_PARTITION else "'" + value.replace("'", "''") + "'"
    return f"{key}={literal}"


def compact(spark: SparkSession, table: str, new_root: str, max_files: int = 4) -> DataFrame:
    """Rewrite a registered date-partitioned table into at most ``max_files`` files per partition.

    Rows are spread over ``max_files`` salts by their file and position in it,
    so a hot date is written by several tasks, also if its rows are equal. The new files go to
    ``new_root``; each partition is then switched to its new folder with one
    catalog update, so a reader sees either the old or the new files of a
    partition, never both. Old folders are left for the caller to expire.
    """
    if max_files < 1:
        raise ValueError("max_files must be at least 1")
    df = spark.table(table)
    salt = F.pmod(F.xxhash64("_metadata.file_path", "_metadata.row_index"), F.lit(max_files)).alias("_salt")
    specs = _partition_specs(spark, table)
    # At most one task per (partition, salt); the catalog knows the partitions.
    tasks = min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(1, len(specs) * max_files))
    write_partitioned(df.select("*", salt).repartition(tasks, PARTITION_COLUMN, "_salt").drop("_salt"), new_root)
    for spec in specs:
        _switch(spark, table, spec, f"{new_root}/{spec}")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def _switch(spark: SparkSession, table: str, spec: str, folder: str) -> None:
    """Let a partition's readers move to another folder, with one catalog update."""
    spark.sql(f"ALTER TABLE {table} PARTITION ({_spec_literal(spec)}) SET LOCATION '{folder}'")


def _location(spark: SparkSession, table: str, spec: str) -> str:
    described = spark.sql(f"DESCRIBE FORMATTED {table} PARTITION ({_spec_literal(spec)})")
    return described.filter("col_name = 'Location'").select("data_type").first()[0]


def erase_users(spark: SparkSession, table: str, users: DataFrame, new_root: str, own: fs.OwnFolders) -> list[str]:
    """Erase all events of the given ``user_id`` values from a registered date-partitioned table.

    Only the partitions that hold such events are rewritten, to ``new_root``; each is then
    switched to its new folder, so readers see it before or after the erasure. Ids compare
    exactly, and rows without one stay. Returns the folders that still hold erased events
    and must be deleted by the deployment; those that this run made are removed at once.
    """
    events, users = spark.table(table), users.select("user_id")
    days = [r[0] for r in events.join(users, "user_id", "left_semi").select(PARTITION_COLUMN).distinct().collect()]
    if not days:
        return []
    dated = F.col(PARTITION_COLUMN).isin([d for d in days if d is not None])
    touched = events.filter(dated | F.col(PARTITION_COLUMN).isNull() if None in days else dated)
    rest = touched.join(users, "user_id", "left_anti").select(*events.columns)
    write_partitioned(rest.hint("rebalance", PARTITION_COLUMN), new_root)
    left = []
    for day in days:
        spec = f"{PARTITION_COLUMN}={HIVE_NULL_PARTITION if day is None else day.isoformat()}"
        if not fs.exists(spark, f"{new_root}/{spec}"):
            spark.createDataFrame([], events.drop(PARTITION_COLUMN).schema).write.parquet(f"{new_root}/{spec}")
        old = _location(spark, table, spec)
        _switch(spark, table, spec, f"{new_root}/{spec}")
        if not own.remove(old):
            left.append(old)
    spark.catalog.refreshTable(table)
    return left


def _date_range(spark: SparkSession, bronze: DataFrame, start_date, end_date) -> tuple[date, date]:
    if start_date is None or end_date is None:
        lo, hi = bronze.agg(F.min(PARTITION_COLUMN), F.max(PARTITION_COLUMN)).first()
        start_date = start_date or lo
        end_date = end_date or hi
    if isinstance(start_date, str):
        start_date = date.fromisoformat(start_date)
    if isinstance(end_date, str):
        end_date = date.fromisoformat(end_date)
    return start_date, end_date


def backfill_silver(spark: SparkSession, bronze_path: str, target_path: str,
                    start_date=None, end_date=None) -> DataFrame:
    """Recount bronze dates [start, end] into the target's matching date partitions.

    Only the bronze partitions in range are read (partition pruning). Target
    partitions in range are replaced, including those that end up empty;
    partitions outside the range are not touched. Returns the target's rows
    in the range. The target must be its own table root, not a streaming
    sink's folder: readers of a streaming sink trust its log and would not
    see files written by a batch job.
    """
    bronze = spark.read.parquet(bronze_path)
    start, end = _date_range(spark, bronze, start_date, end_date)
    if start is None or end is None:
        return spark.createDataFrame([], window_counts(bronze).schema)
    in_range = F.col(PARTITION_COLUMN).between(F.lit(start), F.lit(end))
    counts = window_counts(bronze.filter(in_range)).filter(in_range).hint("rebalance", PARTITION_COLUMN).persist()
    (counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION_COLUMN).parquet(target_path))
    if fs.exists(spark, target_path):
        written = {r[0] for r in counts.select(PARTITION_COLUMN).distinct().collect()}
        stale = [d for d in _existing_dates(spark, target_path) if start <= d <= end and d not in written]
        empty = spark.createDataFrame([], counts.drop(PARTITION_COLUMN).schema)
        for d in stale:
            empty.write.mode("overwrite").parquet(f"{target_path}/{PARTITION_COLUMN}={d.isoformat()}")
    counts.unpersist()
    return spark.read.parquet(target_path).filter(in_range).select(
        "window_start", "window_end", "event_type", "event_count", PARTITION_COLUMN)


def _existing_dates(spark: SparkSession, path: str) -> list[date]:
    rows = spark.read.parquet(path).select(PARTITION_COLUMN).distinct().collect()
    return [r[0] for r in rows if r[0] is not None]
