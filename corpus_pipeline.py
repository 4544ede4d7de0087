"""From raw documents to token ids: the steps that prepare a training corpus.

Each stage takes (spark, docs, tables_dir), where ``docs`` has the columns of the
stored documents, and returns what it keeps of them. ``run`` writes the result of each
stage to the shared checkpoint folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import contamination, jaccard_join, language_centroids, piece_encoding, substring_dedup
from eventide.session import scratch_dir, use_small_batches
from eventide.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is recognised."""
    use_small_batches(spark)
    whole = docs.select("text", F.struct("*").alias("document"))
    found = language_centroids.identify(whole, language_centroids.fit(docs))
    return found.where(~F.col("rejected")).select("document.*")


def row_key(docs: DataFrame) -> Column:
    """A fingerprint of the whole row. Ids may be missing or repeated, and only equal rows share a key."""
    return F.xxhash64(*(x for c in docs.columns for x in (F.col(c).isNull(), F.col(c))))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the least id.

    Rows without an id count as last, and of equal ids the one with the least key stays.
    Only texts make rows copies of each other, not their ids.
    """
    use_small_batches(spark)
    keyed = docs.withColumn("row_key", row_key(docs))
    groups = jaccard_join.near_duplicates(keyed, "row_key").select(F.col("doc_id").alias("row_key"), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    kept = (groups.join(keyed.select("row_key", "doc_id").distinct(), "row_key")
            .groupBy("component_id").agg(first.alias("row_key")).select("row_key"))
    return keyed.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select(*docs.columns)


def without_repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the strings of earlier ones; those of which nothing is left go."""
    use_small_batches(spark)
    emptied = F.struct("*").withField("text", F.when(F.col("text").isNotNull(), F.lit("")))
    text = F.when(F.col("document.text").isNotNull(), F.col("kept"))
    document = F.col("document").withField("text", text).withField("n_chars", F.length(text).cast("long"))
    return (substring_dedup.remove_repeated_strings(docs, more=[emptied.alias("document")])
            .where((F.length(F.trim("kept")) > 0) | (F.col("n_removed") == 0))
            .select(document.alias("document")).select("document.*"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no passage of a benchmark text."""
    use_small_batches(spark)
    keyed = docs.withColumn("row_key", row_key(docs))
    found = contamination.contamination_report(
        keyed.select(F.col("row_key").alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark"))
    found = found.where("contaminated").select(F.col("doc_id").alias("row_key")).distinct()
    return keyed.join(found, "row_key", "left_anti").select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document with its token ids."""
    use_small_batches(spark)
    return piece_encoding.encode_texts(docs, piece_encoding.read_vocabulary())


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("repeated-string removal", without_repeated_strings),
    ("benchmark decontamination", without_benchmarks),
    ("token encoding", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        path = scratch_dir(spark, "corpus")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
