"""Removing strings that an earlier document contains, with a column-wise suffix order.

Every string of ``length`` bytes has an anchor: its 16-byte substring with the least
fingerprint. Equal strings have equal anchors at equal places, so documents need to
be compared only where they share an anchor, and there already aligned. A count-min
sketch leaves out anchors that occur once, and strings with a very frequent anchor are
grouped by the whole string instead.

The texts around one group's anchors form the columns of a table that lies in a
sequential file, last column first. Each round reads one column, which inserts one
symbol of every text before its suffix. The round updates the order of the suffixes
(the symbols before them, read in this order, are the column's Burrows-Wheeler
transform) and the lengths of the common prefixes of neighbours. Suffixes with a
common prefix of ``length`` bytes are neighbours, and all but the earliest document
lose that string. A round costs time in proportion to the number of texts, and there
are at most 2 * length - 16 rounds, however long the documents are.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.arrays import (
    expand, mix, pieces, ranges, span_hashes, squeeze, text_bytes, unpack,
)
from eventide.llm.coverage import (
    PACKED, apply_cuts, by_document, covered, earlier, keyed_texts, packed, shard,
)
from eventide.llm.repeats import count_bytes, find_repeats

GRAM = 16
GROUP_BYTES = 8 << 20
"""Corpus bytes for each group; it holds only the surroundings of their repeated anchors."""
PIECE_BYTES = 1 << 20
"""Text bytes whose strings are handled at once; each takes about a hundred bytes of memory."""
BLOCK = 1 << 14
"""Strings whose anchors are looked for at once."""
HELD_BYTES = 16 << 20
"""Bytes of strings that a task gathers before it packs them by group, so that rows stay large when groups are many."""
FREQUENT = 1 << 15
"""Runs of strings with one anchor that a group compares at most, about; each takes a kilobyte of memory."""
COUNTED = 512
"""Runs to count of an anchor before it is called frequent."""
ABSENT = 255
"""Marks places before or after a text's part; it never occurs in UTF-8."""


def suffix_rounds(columns, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """After each column, from the last to the first: the texts in the order of their
    suffixes from there, and each suffix's common prefix with the one before it (up to 255)."""
    order = np.arange(count)
    common = np.zeros(count + 1, np.uint8)
    for symbols in columns:
        symbols = symbols[order]
        moved = np.argsort(symbols, kind="stable")
        least = np.minimum.reduceat(common, moved + 1)[:-1]
        order, symbols = order[moved], symbols[moved]
        common[0] = common[-1] = 0
        common[1:-1] = np.where(symbols[1:] == symbols[:-1], np.minimum(least, 254) + 1, 0)
        yield order, common[:-1]


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Fingerprints of all strings of ``GRAM`` bytes, by first byte."""
    if len(data) < GRAM:
        return np.zeros(0, np.uint64)
    half = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
    return mix(half[:-8] + mix(half[8:]))


def least_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each ``width`` neighbours, where the least is, by the upper half of its bits."""
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    done = 1
    while done < width and len(least):
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


class Anchored:
    """The runs of strings with one anchor in a piece of texts."""

    def __init__(self, texts: pa.Array, length: int):
        self.data, self.edges = text_bytes(texts)
        self.grams = np.empty(max(len(self.data) - GRAM + 1, 0), np.uint64)
        count = max(len(self.data) - length + 1, 0)
        anchor = np.empty(count, np.int64)
        for at in range(0, len(self.grams), BLOCK):  # few enough to stay in the processor's cache
            self.grams[at:at + BLOCK] = gram_hashes(self.data[at:at + BLOCK + GRAM - 1])
        for at in range(0, count, BLOCK):
            anchor[at:at + BLOCK] = least_places(self.grams[at:at + BLOCK + length - GRAM], length - GRAM + 1) + at
        own = np.maximum(np.diff(self.edges) - length + 1, 0)
        inside = ranges(self.edges[:-1], own)
        anchor = anchor[inside]
        changed = np.ones(len(inside), bool)
        changed[1:] = anchor[1:] != anchor[:-1]
        changed[(np.cumsum(own) - own)[own > 0]] = True
        new = np.flatnonzero(changed)
        self.begin, self.anchor = inside[new], anchor[new]
        self.strings = np.diff(np.append(new, len(inside)))
        self.doc = np.searchsorted(self.edges[1:], self.begin, "right")


def frequent_anchors(texts: DataFrame, length: int, repeats, least: int) -> np.ndarray:
    """Fingerprints of the anchors with about ``least`` runs of strings or more, from a share of the texts."""
    share = max(1, least // COUNTED)

    def count(batches):
        for part in pieces(batches, size=PIECE_BYTES):
            found = Anchored(part.column(0), length)
            grams = found.grams[found.anchor]
            grams, n = np.unique(grams[repeats.value.maybe(grams)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n)], names=["gram", "n"])

    rows = (texts.where(F.pmod("key", F.lit(share)) == 0).select("text").mapInArrow(count, "gram long, n long")
            .groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= least // share).select("gram"))
    return np.sort(np.array([r[0] for r in rows.toLocalIterator()], np.int64)).view(np.uint64)


def packed_runs(held: list[tuple], length: int) -> pa.RecordBatch:
    """One row for each group from several pieces' (group, order, key, begins, strings, left, text)."""
    bucket, order, key, begins, strings, left, text = (np.concatenate(c) for c in zip(*held))
    held.clear()
    sizes = strings.astype(np.int64) + length - 1
    first = np.cumsum(sizes) - sizes

    def content(x):
        return squeeze(np.concatenate([strings[x], left[x], text[ranges(first[x], sizes[x])]]))

    return packed(np.ones(len(order), bool), bucket, order, key, begins, content)


def shared_strings(texts: DataFrame, length: int, buckets: int, repeats, frequent: int = FREQUENT) -> DataFrame:
    """Packed entries: strings known to be in an earlier document, and those to compare in groups.

    A group compares whole runs of strings that share an anchor. Runs of a frequent
    anchor are split into their strings, grouped by the string, and each piece of texts
    sends a string only from its earliest document.
    """
    common = texts.sparkSession.sparkContext.broadcast(frequent_anchors(texts, length, repeats, frequent))

    def candidates(batches):
        held = []
        for part in pieces(batches, size=PIECE_BYTES):
            found = Anchored(part.column(0), length)
            order, key = (part.column(c).to_numpy() for c in (1, 2))

            def split(begin, strings, anchor, doc, group):
                end = begin + strings + length - 1
                known = earlier([span_hashes(found.data, begin, end, seed) for seed in (0, 7)], order[doc])
                at = np.flatnonzero(known)
                owner = np.repeat(doc[at], strings[at])
                cuts = packed(np.ones(len(owner), bool), shard(key[owner], buckets),
                              order[owner], key[owner], ranges(begin[at], strings[at]) - found.edges[owner])
                return cuts, [x[~known] for x in (begin, strings, anchor, doc, group)]

            def hold(begin, strings, anchor, doc, group):
                held.append((mix(group) % np.uint64(buckets), order[doc], key[doc], begin - found.edges[doc],
                             strings.astype(np.uint8), (anchor - begin).astype(np.uint8),
                             found.data[ranges(begin, strings + length - 1)]))

            gram = found.grams[found.anchor]
            maybe = repeats.value.maybe(gram)
            cuts, runs = split(*(x[maybe] for x in (found.begin, found.strings, found.anchor, found.doc, gram)))
            yield cuts
            often = np.isin(runs[-1], common.value)
            hold(*(x[~often] for x in runs))
            if often.any():
                begin, strings, anchor, doc, _ = (x[often] for x in runs)
                single = ranges(begin, strings)
                anchor, doc = np.repeat(anchor, strings), np.repeat(doc, strings)
                cuts, runs = split(single, np.ones(len(single), np.int64), anchor, doc,
                                   span_hashes(found.data, single, single + length))
                yield cuts
                hold(*runs)
            if sum(len(h[-1]) for h in held) > HELD_BYTES:
                yield packed_runs(held, length)
        if held:
            yield packed_runs(held, length)

    return texts.mapInArrow(candidates, PACKED)


def repeated_strings(texts: DataFrame, length: int, frequent: int = FREQUENT) -> DataFrame:
    """(order, key, begins): first bytes of the strings that an earlier document contains."""
    size = count_bytes(texts, "text")
    buckets = max(1, -(-size // GROUP_BYTES))
    before = length - GRAM

    def fingerprints(part):
        found = Anchored(part.column(0), length)
        return found.grams[found.anchor]

    repeats = find_repeats(texts.select("text"), fingerprints, size * 2 // (before + 2))

    def compare(group, table):
        known, new = [[], [], []], [[], [], [], [], [], []]
        for n, order, key, begins, content in zip(*(table.column(c).to_pylist() for c in table.column_names[1:])):
            columns = [unpack(x, n) for x in (order, key, begins)]
            if content is None:
                for held, column in zip(known, columns):
                    held.append(column)
                continue
            raw = np.frombuffer(expand(content), np.uint8)
            strings, left = raw[:n].astype(np.int64), raw[n:2 * n].astype(np.int64)
            for held, column in zip(new, (*columns, strings, left, raw[2 * n:])):
                held.append(column)
        known, new = ([np.concatenate(c) if c else np.zeros(0, np.int64) for c in e] for e in (known, new))
        order, key = (np.concatenate(c) for c in zip(known[:2], new[:2]))
        text, rank, first = numbered(order, key)
        place = (text << 32) + np.concatenate([known[2], new[2]])
        found, new_ones = [place[:len(known[0])]], slice(len(known[0]), None)
        if len(new[0]):
            found += _columnwise(rank[new_ones], place[new_ones], *new[3:], before, length)
        place = np.sort(np.concatenate(found))
        at = first[place >> 32]
        order, key, begins = order[at], key[at], place & 0xFFFFFFFF
        return pa.Table.from_batches([packed(np.ones(len(key), bool), shard(key, buckets), order, key, begins)])

    return by_document(shared_strings(texts, length, buckets, repeats, frequent).groupBy("bucket").applyInArrow(compare, PACKED))


def numbered(order: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each entry's document as a number, by (order, key), and the rank of its order; and an entry of each document."""
    changed = np.ones(len(order), bool)
    changed[1:] = (order[1:] != order[:-1]) | (key[1:] != key[:-1])
    head = np.flatnonzero(changed)
    head = head[by] if len(by := np.lexsort((key[head], order[head]))) else head
    later = np.diff(order[head], prepend=order[head[:1]]) != 0
    new = later | (np.diff(key[head], prepend=key[head[:1]]) != 0)
    new[:1] = True
    numbers = np.empty((2, len(head)), np.int64)
    numbers[:, by] = np.cumsum(new) - 1, np.cumsum(later)
    return *numbers[:, np.cumsum(changed) - 1], head[new]


def _columnwise(order, place, strings, left, text, before: int, length: int) -> Iterator[np.ndarray]:
    """The places of the strings that also begin in an earlier document; ``place`` has those of each run's first."""
    count, width = len(order), before + length
    table = np.full((count, width), ABSENT, np.uint8)
    table.ravel()[ranges(np.arange(count) * width + before - left, strings + length - 1)] = text
    with tempfile.TemporaryFile() as file:
        file.write(np.ascontiguousarray(table.T[::-1]))
        del table, text
        file.seek(0)
        columns = (np.frombuffer(file.read(count), np.uint8) for _ in range(width))
        for column, (by, common) in zip(range(width - 1, -1, -1), suffix_rounds(columns, count)):
            same = common >= length
            if column > before or not same.any():
                continue
            several = np.flatnonzero(same | np.append(same[1:], False))
            by, first = by[several], np.flatnonzero(~same[several])
            orders = order[by]
            least = np.repeat(np.minimum.reduceat(orders, first), np.diff(np.append(first, len(by))))
            later = by[orders > least]
            string = column - before + left[later]
            whole = (string >= 0) & (string < strings[later])
            yield place[later[whole]] + string[whole]


def remove_repeated_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                            length: int = 50, more: Sequence[Column] = ()) -> DataFrame:
    """Per row: doc_id, n_bytes, n_removed, n_spans, kept_sha256 (of the remaining
    bytes), ``kept``, their whole characters, and the row's key of ``keyed_texts``.

    A byte of the UTF-8 text goes if it lies in a string of ``length`` bytes that also
    begins in a document with a smaller id, judged on the texts as given. ``n_spans``
    counts the separate stretches removed. Null and empty texts have no bytes. Rows with
    equal ids do not remove each other's text; rows without an id count as last. ``more``
    are named columns of ``docs`` to return beside these.
    """
    def digest(text, begins):
        cut = covered(len(text), begins, length) if len(begins) else np.zeros(len(text), bool)
        kept = np.frombuffer(text, np.uint8)[~cut].tobytes() if len(begins) else text
        spans = int(cut[:1].sum() + (cut[1:] & ~cut[:-1]).sum())
        return len(text), int(cut.sum()), spans, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")

    texts = keyed_texts(docs, doc_id, text, *more)
    return apply_cuts(texts, repeated_strings(texts.select("text", "order", "key"), length), digest,
                      "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string")
