"""Connected components of a graph of any size, by repeatedly linking nodes to smaller ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import scratch_dir


def _stored(df: DataFrame) -> DataFrame:
    path = scratch_dir(df.sparkSession, "links")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _toward_least(links: DataFrame, larger: bool) -> DataFrame:
    """Links from each node's neighbours (the larger ones, or itself and the smaller ones) to the least of them all."""
    both = links.union(links.select("b", "a")).toDF("node", "other")
    if not larger:
        both = both.where("other < node")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    if larger:
        moved = both.where("other > node").join(least, "node").select("other", F.least("least", "node").alias("to"))
    else:
        moved = both.join(least, "node").select("other", F.col("least").alias("to")).union(least.select("node", "least"))
    return moved.toDF("a", "b").where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is its least node.

    Each round writes its links, so a lost executor costs at most one round, and the
    number of rounds grows with the logarithm of the longest path.
    """
    links = _stored(links.toDF("a", "b").where("a != b").distinct())
    state = None
    while True:
        links = _stored(_toward_least(_toward_least(links, larger=True), larger=False))
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        state = now
