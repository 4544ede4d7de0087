"""File listings of a lake folder, as a DataFrame.

Spark lists the folder recursively (in parallel on the cluster for large
folders), so there is no page limit: every non-empty file under the root
appears. File contents are never read because the ``content`` column is not
selected. Spark's file sources make no input split for a zero-length file, so
empty files are absent from this listing; they hold no data, but a listing
that must include them has to come from the storage's own inventory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """All files under ``root`` as ``path, modification_time, length``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).select(
        F.col("path"),
        F.col("modificationTime").alias("modification_time"),
        F.col("length"),
    )
