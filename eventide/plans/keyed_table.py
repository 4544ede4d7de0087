"""A keyed table maintained by upserts, for update-mode streaming outputs.

Rows belong to a day derived from the key. An upsert merges its rows with the
current ones of the days they touch and adds the result as a new version of
those days, which readers see from its commit on (see ``plans.batch_table``).
An upsert that is interrupted therefore changes nothing. Per key the row with
the greatest version wins, so applying the same rows twice changes nothing
either. Files of replaced versions stay until the deployment expires them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventide.plans import batch_table

# Stands for the day of keys that have none.
NO_DAY = -(1 << 31)


def newest_per_key(df: DataFrame, keys: Sequence[str], version: Sequence[str]) -> DataFrame:
    cols = df.columns
    best = F.max_by(F.struct(*cols), F.struct(*version))
    return df.groupBy(*keys).agg(best.alias("_r")).select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def _versions(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    row = StructType([StructField(f.name, f.dataType) for f in schema])  # stored columns may all be null
    stored = StructType([StructField("batch_id", LongType()), StructField("row", row)])
    return batch_table.read_batches(spark, target, stored)


def upsert(spark: SparkSession, updates: DataFrame, target: str,
           keys: Sequence[str], version: Sequence[str], day: Column) -> DataFrame:
    """Merge ``updates`` into the table at ``target``; ``day`` must be a function of the keys."""
    number = F.coalesce(F.unix_date(day), F.lit(NO_DAY)).cast("long").alias("batch_id")
    incoming = newest_per_key(updates, keys, version).persist()
    days = [r[0] for r in incoming.select(number).distinct().collect()]
    if days:
        current = _versions(spark, target, updates.schema).filter(F.col("batch_id").isin(days)).select("row.*")
        merged = newest_per_key(current.unionByName(incoming), keys, version)
        batch_table.append_batches(merged.select(number, F.struct("*").alias("row")), target, days, ["batch_id"])
    incoming.unpersist()
    return read(spark, target, updates.schema)


def read(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The current rows, with the columns of ``schema``."""
    return _versions(spark, target, schema).select("row.*")
