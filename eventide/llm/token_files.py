"""Token ids of a corpus as compact binary files, in the order of the document ids.

Ids are replaced by their rank in the corpus, the most frequent first, so that most
fit into one byte. A rank takes one to four bytes. Their numbers stand apart, two bits
each, in control bytes; reading looks the sizes up in a table of all 256 control bytes
and gathers all ranks at once.

A file is a sequence of blocks of whole documents, each followed by ``MARK``:

    6 x int64   part, ids before the block in its part, documents, ids, data bytes of the
                lengths, data bytes of the ranks
    int64 each  document ids (the least int64: no id)
    coded       ids of each document: control bytes, then data bytes
    coded       ranks of all ids: control bytes, then data bytes

All numbers are little-endian. The parts, one for each writing task, follow one another
in the order of the documents. Beside the files stand two small tables: ``ranks`` (id,
count) and ``parts`` (part, start: the ids in all parts before it).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.arrays import SPACED_LOWER, Words, pieces, release_memory, text_bytes
from eventide.llm.chunks import tokenizer, word_encoder, word_parts

ENCODED_BYTES = 1 << 20
"""Text bytes encoded at once. More of them save little time and take much memory."""
BLOCK_IDS = 1 << 18
"""Ids after which a block ends; a longer document forms a block of its own."""
MARK = "\0end of block 0f6f7a1c-5f0e-4b3e-9d51-9f3d6a2f7c44\0"
"""Ends a block. Coded numbers contain these 51 bytes as good as never."""
NO_ID = np.iinfo(np.int64).min

SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
"""For every control byte, the bytes that each of its four numbers takes."""


def pack_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of numbers below 2**32."""
    numbers = numbers.astype("<u4")
    more = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    slots = np.zeros(-len(numbers) % 4 + len(numbers), np.uint8)
    slots[:len(numbers)] = more
    control = slots.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)
    used = np.arange(4) <= more[:, None]
    return np.bitwise_or.reduce(control, axis=1).tobytes(), numbers.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack_numbers(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The numbers that ``pack_numbers`` packed."""
    size = SIZES[control].ravel()[:count]
    begin = np.cumsum(size) - size
    numbers = np.zeros(count, np.int64)
    for k in range(4):
        at = np.flatnonzero(size > k) if k else slice(None)
        numbers[at] |= data[begin[at] + k].astype(np.int64) << 8 * k
    return numbers


def write_block(part: int, before: int, doc_ids: np.ndarray, lengths: np.ndarray, ranked: np.ndarray) -> bytes:
    sizes, codes = pack_numbers(lengths), pack_numbers(ranked)
    head = np.array([part, before, len(doc_ids), len(ranked), len(sizes[1]), len(codes[1])], "<i8")
    return b"".join((head.tobytes(), doc_ids.astype("<i8").tobytes(), *sizes, *codes))


def read_head(block) -> list[int]:
    """Part, ids before, documents, ids, data bytes of lengths and of ranks."""
    return np.frombuffer(block, "<i8", 6).tolist()


def read_block(block) -> tuple[int, int, np.ndarray, np.ndarray, np.ndarray]:
    """Part, ids before the block in its part, document ids, lengths and ranks."""
    part, before, docs, ids, sizes, codes = read_head(block)
    edges = np.cumsum([48, 8 * docs, -(-docs // 4), sizes, -(-ids // 4), codes])
    content = np.frombuffer(block, np.uint8)
    doc_ids, *coded = (content[a:b] for a, b in zip(edges, edges[1:]))
    return (part, before, np.frombuffer(doc_ids.tobytes(), "<i8"), unpack_numbers(coded[0], coded[1], docs),
            unpack_numbers(coded[2], coded[3], ids))


def number_type(tokenizer_path: str) -> str:
    """The numpy name of the smallest unsigned numbers that hold all ids of a tokenizer file."""
    return "<u2" if max(tokenizer(tokenizer_path).get_vocab().values()) < 1 << 16 else "<u4"


def encode_words(docs: DataFrame, tokenizer_path: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids) of every row: its text's token ids and ``end_id``, in numbers of ``number_type``.

    The tokenizer must be one that drops white space, ignores case and marks the ends of
    words, so that each distinct word is encoded once. Null and empty texts have only the end.
    """
    kind = number_type(tokenizer_path)

    def run(batches):
        encoder = None
        for part in pieces(batches, 1, ENCODED_BYTES):
            encoder = encoder or word_encoder(tokenizer_path)
            words = Words(part.column(1), SPACED_LOWER)
            edges, ends = word_parts(words)
            (ids, count), = encoder(words.data, edges)
            ends = np.append(0, np.cumsum(count))[ends]
            stored = np.insert(ids, ends, end_id).astype(kind)
            edges = stored.itemsize * np.append(0, ends + np.arange(1, len(ends) + 1))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.Array.from_buffers(pa.large_binary(), len(ends), [
                None, pa.py_buffer(edges), pa.py_buffer(stored)]).cast(pa.binary())], names=["doc_id", "ids"])
        encoder = None
        release_memory()

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(
        run, "doc_id long, ids binary")


def _id_counts(ids: DataFrame, kind: str) -> DataFrame:
    """(id, count) over the whole corpus; each task sends one row for each id that it met."""
    def run(batches):
        total = np.zeros(0, np.int64)
        for part in pieces(batches):
            met = np.bincount(text_bytes(part.column(0))[0].view(kind), minlength=len(total))
            met[:len(total)] += total
            total = met
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["id", "count"])

    return ids.select("ids").mapInArrow(run, "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))


def write_token_files(ids: DataFrame, root: str, kind: str = "<u4", block_ids: int = BLOCK_IDS) -> None:
    """Write (doc_id, ids) to files under ``root``, by document id; rows without one come last.

    ``kind`` is the numpy name of the numbers that ``ids`` joins.
    ``ids`` is read three times and should be a stored table. The ids must come from a
    vocabulary: its used part is sent to every task. Rows with equal ids stay, in the
    order of a fingerprint of their tokens.
    """
    spark = ids.sparkSession
    _id_counts(ids, kind).orderBy(F.desc("count"), "id").coalesce(1).write.parquet(f"{root}/ranks")
    by_rank = read_ranks(spark, root)
    rank = np.zeros(int(by_rank.max(initial=-1)) + 1, np.uint32)
    rank[by_rank] = np.arange(len(by_rank))

    def run(batches):
        held, size, before = [], 0, 0

        def block():
            columns = (np.concatenate(x) for x in zip(*held))
            written = write_block(TaskContext.get().partitionId(), before, *columns)
            return pa.RecordBatch.from_arrays([pa.array([written], pa.binary())], names=["block"])

        for part in pieces(batches, 1, block_ids):
            stored, begins = text_bytes(part.column(1))
            doc_ids = part.column(0).fill_null(int(NO_ID)).to_numpy()
            stored = stored.view(kind)
            held.append((doc_ids, np.diff(begins) // stored.itemsize, rank[stored]))
            size += len(stored)
            if size >= block_ids:
                yield block()
                held, size, before = [], 0, before + size
        if held:
            yield block()

    # The text writer puts bytes down as they are, and its commits survive lost tasks.
    (ids.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("ids")).select("doc_id", "ids")
     .mapInArrow(run, "block binary").select(F.col("block").cast("string").alias("value"))
     .write.option("lineSep", MARK).text(f"{root}/ids"))

    def ends(batches):
        for batch in batches:
            heads = [read_head(h.as_buffer()) for h in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array([h[0] for h in heads], pa.int64()),
                                              pa.array([h[1] + h[3] for h in heads], pa.int64())], names=["part", "ids"])

    parts = (_blocks(spark, root).select(F.substring("block", 1, 48)).mapInArrow(ends, "part long, ids long")
             .groupBy("part").agg(F.max("ids").alias("ids")))
    before = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts.select("part", F.coalesce(before, F.lit(0)).alias("start")).write.parquet(f"{root}/parts")


def _blocks(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.option("lineSep", MARK).text(f"{root}/ids").select(F.col("value").cast("binary").alias("block"))


def read_ranks(spark: SparkSession, root: str) -> np.ndarray:
    """The id of every rank; as many as the vocabulary has at most."""
    found = spark.read.parquet(f"{root}/ranks").toArrow().sort_by([("count", "descending"), ("id", "ascending")])
    return found.column("id").to_numpy().astype(np.int64)


@contextmanager
def few_blocks_at_once(spark: SparkSession, blocks: int = 8) -> Iterator[None]:
    """For jobs that run inside: Spark hands tasks so many rows at a time, since its usual thousands of blocks fill their memory."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(blocks))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def read_token_files(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, start, ids) of every document in the files.

    ``start`` counts the ids of all documents before it; ``ids`` holds unsigned 32-bit
    little-endian numbers. Run jobs over many files inside ``few_blocks_at_once``.
    """
    by_rank = read_ranks(spark, root).astype("<u4")
    starts = {r.part: r.start for r in spark.read.parquet(f"{root}/parts").collect()}

    def run(batches):
        for batch in batches:
            for block in batch.column(0):
                part, before, doc_ids, lengths, ranked = read_block(block.as_buffer())
                ends = np.cumsum(lengths)
                found = pa.Array.from_buffers(pa.binary(), len(ends), [
                    None, pa.py_buffer(np.append(0, 4 * ends).astype(np.int32)), pa.py_buffer(by_rank[ranked])])
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(starts[part] + before + ends - lengths), found],
                    names=["doc_id", "start", "ids"])

    return _blocks(spark, root).mapInArrow(run, "doc_id long, start long, ids binary")
