"""Corpus queries over the stored documents, benchmark texts, labels and pages."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (
    contamination, fertility, jaccard_join, language_centroids, maxent_lm, page_blocks,
    passage_quality, periodic_runs, piece_encoding, substring_dedup, token_alignment, token_files, window_dedup,
)
from eventide.session import scratch_dir, use_small_batches
from eventide.sources.tables import read_table


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain ten consecutive words of a benchmark text."""
    return contamination.contamination_report(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def repeated_window_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 13-word windows of earlier documents."""
    return window_dedup.remove_repeated_windows(read_table(spark, tables_dir, "documents")).drop("kept")


def repeated_string_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings of earlier documents."""
    use_small_batches(spark)
    return substring_dedup.remove_repeated_strings(read_table(spark, tables_dir, "documents")).drop("kept", "key")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document by its nearest centroid."""
    return language_centroids.predicted_languages(read_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    use_small_batches(spark)
    return jaccard_join.near_duplicates(read_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece token ids, and whether they decode to its text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return piece_encoding.encode_texts(docs, piece_encoding.read_vocabulary()).drop("text")


def tokeniser_fertility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality rules by how well a public vocabulary fits each document."""
    return fertility.quality_rules(read_table(spark, tables_dir, "documents"), piece_encoding.read_vocabulary())


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones."""
    return passage_quality.quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_blocks.main_texts(read_table(spark, tables_dir, "pages"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a unigram and a maximum-entropy model of the corpus."""
    return maxent_lm.score_texts(read_table(spark, tables_dir, "documents"))


def token_file_index(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents written to token files in the order of their ids, and what the files hold of each.

    ``tokenizer`` is a tokenizer file; by default word_bpe_49k.json in the folder
    TOKENIZER_DIR. Id 1 ends every document.
    """
    use_small_batches(spark)
    root = scratch_dir(spark, "token-files")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.encode_words(read_table(spark, tables_dir, "documents"), tokenizer, end_id=1).write.parquet(f"{root}/encoded")
    token_files.write_token_files(spark.read.parquet(f"{root}/encoded"), root, token_files.number_type(tokenizer))
    held = token_files.read_token_files(spark, root).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    with token_files.few_blocks_at_once(spark):
        held.write.parquet(f"{root}/documents")
    return spark.read.parquet(f"{root}/documents")


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """The longest run of each (doc_id, text), and fingerprints of all its runs and of the text without their repetitions.

    Of equally long runs the first counts, then the one with the smaller period. A
    text without a run has nulls for its longest one.
    """
    found = periodic_runs.periodic_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("best"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                        F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", (-F.col("best.start")).alias("start"), "best.length", (-F.col("best.period")).alias("period"),
        F.floor(1000 * F.col("best.length") / -F.col("best.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def token_alignment_report(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How two tokenizers' tokens of each document align, and how usual their pairings are.

    ``tokenizers`` is a folder with byte_bpe_50k.json and piece_bpe_32k.model, by default TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokens(
        read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
        os.path.join(folder, "piece_bpe_32k.model"), scratch_dir(spark, "alignment"))
