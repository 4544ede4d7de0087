"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def remainder(doc_id: str, modulus: int) -> Column:
    """crc32 of the id as text modulo ``modulus``, which splits rows into folds; 0 without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % modulus, F.lit(0))


def labelled_sample(docs: DataFrame, doc_id: str, text: str, label: str, per_label: int) -> list[tuple]:
    """(text, label) of at most ``per_label`` documents for each label, the same ones each time.

    Only ids and labels are ranked; the texts are read for the chosen rows alone.
    Rows without text, label or id are not taken.
    """
    rank = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("id"), "id"))
    rows = docs.select(F.col(doc_id).alias("id"), F.col(label).cast("string").alias("label"), F.col(text).alias("text")).dropna()
    chosen = rows.select("id", "label").withColumn("rank", rank).where(F.col("rank") <= per_label).select("id").distinct()
    return [(r[0], r[1]) for r in rows.join(F.broadcast(chosen), "id").select("text", "label").orderBy("id", "text").toLocalIterator()]
