"""Words, fingerprints and packed numbers of whole Arrow batches, as numpy arrays.

Everything here works on one bounded piece of a task's input. Nothing loops over
single words in Python.
"""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2 << 20
"""Text bytes that are handled at once; a longer text forms a piece of its own."""


_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def release_memory() -> None:
    """Return freed memory to the system. Spark keeps Python workers for later tasks, and they would hold on to it."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def pieces(batches, text: int = 0, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches, cut between rows so that column ``text`` holds about ``size`` bytes in each."""
    for batch in batches:
        ends = text_bytes(batch.column(text))[1][1:]
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(at, to - at)
            at = to
    batch = ends = None
    release_memory()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts joined, and where each text begins, with the end; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) else b"")
    _, offsets, data = texts.buffers()
    begins = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if not len(begins):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = np.frombuffer(data, np.uint8)[begins[0]:begins[-1]] if data is not None else np.zeros(0, np.uint8)
    return values, begins - begins[0]


def byte_table(separators: bytes, lower: bool = False) -> bytes:
    """Translation that turns separators to spaces and, if asked, A-Z to a-z."""
    table = bytearray(range(256))
    if lower:
        table[65:91] = range(97, 123)
    for b in separators:
        table[b] = 32
    return bytes(table)


SPACED = byte_table(b"\t\n\v\f\r ")
SPACED_LOWER = byte_table(b"\t\n\v\f\r ", lower=True)
ALPHANUMERIC_LOWER = byte_table(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61),
                                       *range(0x7B, 0x80)]), lower=True)


class Words:
    """The words of several texts: their joined bytes, where each begins, and each text's share."""

    def __init__(self, texts: pa.Array, table: bytes = SPACED):
        raw, begins = text_bytes(texts)
        mapped = np.frombuffer(raw.tobytes().translate(table), np.uint8)
        inside = mapped != 32
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        edges = begins[:-1][begins[:-1] < len(mapped)]
        first[edges] = inside[edges]
        self.data = mapped[inside]
        self.begins = np.append(np.flatnonzero(first[inside]), len(self.data))
        self.ends = np.searchsorted(np.flatnonzero(first), begins[1:])
        """For each text, the number of words up to its end."""
        self.starts = np.append(0, self.ends)[:-1]

    def __len__(self) -> int:
        return len(self.begins) - 1

    def as_arrow(self) -> pa.Array:
        return pa.Array.from_buffers(pa.binary(), len(self), [
            None, pa.py_buffer(self.begins.astype(np.int32)), pa.py_buffer(self.data)])

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit fingerprint of each word."""
        return span_hashes(self.data, self.begins[:-1], self.begins[1:], seed)

    def windows(self, size: int, hashes: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """First words of all windows of ``size`` words within a text, and the windows' fingerprints."""
        begin = np.arange(len(self))
        owner_end = np.repeat(self.ends, self.ends - self.starts)
        begin = begin[begin + size <= owner_end]
        return begin, self.spans(hashes, begin, begin + size, seed)

    def spans(self, hashes: np.ndarray, begin: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
        """A fingerprint of the words from each begin to its end."""
        return mix(_spans(hashes, begin, end, seed + 1))


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit fingerprint of each data[begin:end]."""
    return mix(_spans(_byte_codes(seed)[data], begin, end, seed))


@functools.cache
def _byte_codes(seed: int) -> np.ndarray:
    return np.random.default_rng(seed + 1234).integers(0, 2**64, 256, dtype=np.uint64)


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(length: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    have = _powers.get(seed)
    if have is None or len(have[0]) < length:
        base = int(np.random.default_rng(seed + 99).integers(2**62, 2**63)) * 2 + 1
        tables = []
        for b in (base % 2**64, pow(base, -1, 2**64)):
            table = np.ones(1, np.uint64)
            while len(table) < length:
                table = np.concatenate([table, table * np.uint64(pow(b, len(table), 2**64))])
            tables.append(table)
        have = _powers[seed] = tuple(tables)
    return have


def _spans(values: np.ndarray, begin: np.ndarray, end: np.ndarray, seed: int) -> np.ndarray:
    """Polynomial sums of values[begin:end], equal for equal contents wherever they stand."""
    up, down = _power_tables(len(values) + 1, seed)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    return (total[end] - total[begin]) * down[begin] + (end - begin).astype(np.uint64)


def byte_windows(data: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Fingerprints of all strings of ``size`` bytes, by first byte."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    begin = np.arange(len(data) - size + 1)
    return span_hashes(data, begin, begin + size, seed)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def squeeze(data) -> bytes:
    """Compressed bytes that know their size."""
    view = memoryview(data).cast("B")
    return len(view).to_bytes(8, "little") + pa.compress(pa.py_buffer(view), "zstd", asbytes=True)


def expand(squeezed: bytes) -> bytes:
    size = int.from_bytes(squeezed[:8], "little")
    return pa.decompress(memoryview(squeezed)[8:], size, "zstd", asbytes=True)


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers as compressed differences; small for sorted or repeating ones."""
    steps = np.diff(numbers.astype(np.int64), prepend=0)
    return pa.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T), "zstd", asbytes=True)


def unpack(packed: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * count, "zstd", asbytes=True), np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(8, count).T).view(np.int64).ravel())


def ranges(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers begin[i], begin[i] + 1, ... (count[i] of them) for each i, one after another."""
    if not len(count):
        return np.zeros(0, np.int64)
    total = np.cumsum(count)
    return np.arange(total[-1]) + np.repeat(begin - total + count, count)
