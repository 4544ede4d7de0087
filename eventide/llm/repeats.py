"""Count-min sketch of fingerprints: which may occur more than once in the whole corpus.

Each task counts its fingerprints in a few rows of cells; the tasks' counts are
added cell by cell. A count can only be too high, so a fingerprint that occurs
twice is always reported. A search for repeats keeps one bit of each merged cell,
"more than once"; estimates of frequencies keep counts up to 255.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.arrays import expand, pack, pieces, squeeze, unpack

PARTS = 64
MAX_BITS = 29
"""Cells in a row at most, as a power of two: 64 MB for each row when broadcast."""
HELD = 1 << 21
"""Fingerprints that a task counts at once; each takes about twenty bytes of memory."""
COUNTED_BYTES = 1 << 20
"""Text bytes whose fingerprints are computed at once."""
_ROWS = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F))


def _cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    return ((hashes * _ROWS[row]) >> np.uint64(64 - bits)).astype(np.int64)


class Repeats:
    """The merged sketch, as sent to all tasks."""

    def __init__(self, bits: int, rows: list[np.ndarray]):
        self.bits, self.rows = bits, rows

    def maybe(self, hashes: np.ndarray) -> np.ndarray:
        """True for each fingerprint that was counted more than once, and for a few others."""
        found = np.ones(len(hashes), bool)
        for row, flags in enumerate(self.rows):
            at = _cells(hashes, row, self.bits)
            found &= (flags[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0
        return found


class Counts(Repeats):
    """A sketch that kept its counts."""

    def least(self, hashes: np.ndarray) -> np.ndarray:
        """At least the count of each fingerprint, up to 255."""
        return np.minimum(*(cells[_cells(hashes, row, self.bits)] for row, cells in enumerate(self.rows)))


def count_bytes(df: DataFrame, text: str) -> int:
    """UTF-8 bytes of a column over all rows."""
    return df.agg(F.sum(F.octet_length(text))).first()[0] or 0


def find_repeats(df: DataFrame, fingerprints, expected: int, kind: type = Repeats,
                 most_bits: int = MAX_BITS):
    """Broadcast sketch of the fingerprints that ``fingerprints(batch)`` gives for pieces of ``df``.

    The first column of ``df`` must be its text. ``expected`` is about how many
    fingerprints there will be. The sketch has two cells for each of them, up to
    2 ** ``most_bits`` in a row; beyond that it reports more that are not repeated, but never loses
    a repeated one.
    """
    bits = min(most_bits, max(16, int(2 * expected).bit_length()))
    share = 2**bits // PARTS

    def count(batches):
        import pyarrow as pa
        held, size = [], 0

        def counted():
            out = {"part": [], "n": [], "cells": [], "counts": []}
            for row in range(len(_ROWS)):
                cells = np.concatenate([_cells(h, row, bits).astype(np.uint32) for h in held])
                cells.sort()
                cuts = np.searchsorted(cells, (np.arange(PARTS + 1) * share).astype(np.uint32))
                for p in range(PARTS):
                    own = cells[cuts[p]:cuts[p + 1]]
                    if len(own):
                        at = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
                        out["part"].append(row * PARTS + p)
                        out["n"].append(len(at))
                        out["cells"].append(pack(own[at].astype(np.int64) - p * share))
                        out["counts"].append(squeeze(np.minimum(np.diff(np.append(at, len(own))), 255).astype(np.uint8)))
            held.clear()
            return pa.RecordBatch.from_pydict(out, schema=pa.schema(
                [("part", pa.int32()), ("n", pa.int64()), ("cells", pa.binary()), ("counts", pa.binary())]))

        for piece in pieces(batches, size=COUNTED_BYTES):
            held.append(fingerprints(piece))
            size += len(held[-1])
            if size > HELD:
                yield counted()
                size = 0
        if size:
            yield counted()

    def merge(key, table):
        import pyarrow as pa
        total = np.zeros(share, np.uint8)
        for n, cells, counts in zip(*(table.column(c).to_pylist() for c in ("n", "cells", "counts"))):
            cells = unpack(cells, n)
            total[cells] += np.minimum(np.frombuffer(expand(counts), np.uint8), 255 - total[cells])
        flags = np.packbits(total > 1, bitorder="little") if kind is Repeats else total
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "flags": pa.array([flags.tobytes()], pa.binary())})

    merged = (df.mapInArrow(count, "part int, n long, cells binary, counts binary")
              .groupBy("part").applyInArrow(merge, "part int, flags binary"))
    size = share // 8 if kind is Repeats else share
    rows = [np.zeros(size * PARTS, np.uint8) for _ in _ROWS]
    for part, flags in merged.toLocalIterator():
        row, p = divmod(part, PARTS)
        rows[row][p * size:(p + 1) * size] = np.frombuffer(flags, np.uint8)
    return df.sparkSession.sparkContext.broadcast(kind(bits, rows))
