"""Removing from each document what an earlier document already says.

A unit is a string of fixed length (in words or bytes). Each operator finds, for
every document, the first positions of the units that also begin in a document with
a smaller id. This module sends those positions back to the documents' texts and
cuts out all that they cover.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from eventide.llm.arrays import expand, pack, squeeze, unpack

NO_ID = np.iinfo(np.int64).max
"""Documents without an id stand last: they lose what others say and remove nothing."""

PACKED = "bucket int, n int, order binary, key binary, begins binary, content binary"


def keyed_texts(docs: DataFrame, doc_id: str, text: str, *more) -> DataFrame:
    """(text, order, key) and ``more``: a null text is empty, and equal rows share their key."""
    text, order = F.coalesce(F.col(text).cast("string"), F.lit("")), F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID))
    return docs.select(text.alias("text"), order.alias("order"), F.xxhash64(order, text).alias("key"), *more)


def earlier(hashes: list[np.ndarray], order: np.ndarray) -> np.ndarray:
    """For each entry, whether an equal one has a smaller order."""
    by = np.lexsort((order, *hashes))
    same = np.ones(max(len(by) - 1, 0), bool)
    for h in hashes:
        same &= h[by[1:]] == h[by[:-1]]
    group = np.flatnonzero(np.append(True, ~same)) if len(by) else np.zeros(0, np.int64)
    least = np.repeat(order[by[group]], np.diff(np.append(group, len(by))))
    found = np.zeros(len(by), bool)
    found[by] = order[by] > least
    return found


def packed(which: np.ndarray, bucket: np.ndarray, order, key, begins, content=None) -> pa.RecordBatch:
    """The chosen entries as one row for each bucket; ``content`` gives the bytes to compare.

    Entries without content are known cuts, which only pass through the group.
    """
    at = np.flatnonzero(which)
    at = at[np.argsort(bucket[at], kind="stable")]
    some, first = np.unique(bucket[at], return_index=True)
    rows = [(b, len(x), pack(order[x]), pack(key[x]), pack(begins[x]),
             content(x) if content else None)
            for b, x in zip(some, np.split(at, first[1:]))]
    kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds)],
                                     names=["bucket", "n", "order", "key", "begins", "content"])


def shard(key: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket that gathers a document's cuts."""
    return key.view(np.uint64) % np.uint64(buckets)


def by_document(entries: DataFrame) -> DataFrame:
    """(order, key, begins) with one row for each document, from packed entries sharded by key."""
    def gather(table):
        columns = [[], [], []]
        for n, *packs in zip(*(table.column(c).to_pylist() for c in table.column_names[1:5])):
            for held, x in zip(columns, packs):
                held.append(unpack(x, n))
        order, key, begins = (np.concatenate(c) for c in columns)
        by = np.lexsort((key, order))
        order, key, begins = order[by], key[by], begins[by].astype(np.int32)
        new = np.ones(len(by), bool)
        new[1:] = (order[1:] != order[:-1]) | (key[1:] != key[:-1])
        first = np.flatnonzero(new)
        return pa.table({"order": order[first], "key": key[first], "begins": pa.array(
            [x.tobytes() for x in np.split(begins, first[1:])], pa.binary())})

    return entries.groupBy("bucket").applyInArrow(gather, "order long, key long, begins binary")


def covered(length: int, begins: np.ndarray, size: int) -> np.ndarray:
    """Which of ``length`` places lie in a unit of ``size`` places at one of ``begins``."""
    steps = np.zeros(length + 1, np.int32)
    np.add.at(steps, begins, 1)
    np.add.at(steps, begins + size, -1)
    return np.cumsum(steps[:-1]) > 0


def _compress(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([
            *batch.columns[1:], pa.array([squeeze(t.as_buffer()) for t in batch.column(0)], pa.binary())],
            names=[*batch.schema.names[1:], "text"])


def apply_cuts(texts: DataFrame, begins: DataFrame, digest, schema: str) -> DataFrame:
    """Each row of ``texts`` once: doc_id, ``digest(text as bytes, begins)`` of the units to cut, key and further columns.

    ``begins`` has (order, key, begins), as ``by_document`` gives it. ``digest`` returns the values for ``schema``. Texts travel to
    their positions compressed.
    """
    fields = StructType.fromDDL(schema)
    own = StructType.fromDDL("order long, key long, " + schema)
    more = StructType(texts.schema.fields[3:])
    out = to_arrow_schema(own)

    def run(batches):
        for batch in batches:
            rows = []
            for order, key, text, begins in zip(*(batch.column(c) for c in ("order", "key", "text", "begins"))):
                at = np.frombuffer(begins.as_py() or b"", np.int32)
                rows.append((order.as_py(), key.as_py(), *digest(expand(text.as_py()), at)))
            if rows:
                yield pa.RecordBatch.from_arrays([*(pa.array(c, f.type) for c, f in zip(zip(*rows), out)), *batch.columns[4:]],
                                                 names=[*out.names, *more.names])

    return (texts.mapInArrow(_compress, StructType([*texts.schema.fields[1:], StructField("text", BinaryType())]))
            .join(begins, ["order", "key"], "left").select("order", "key", "text", "begins", *more.names)
            .mapInArrow(run, StructType([*own, *more]))
            .select(F.when(F.col("order") != int(NO_ID), F.col("order")).alias("doc_id"), *fields.names, "key", *more.names))
