"""Removing word windows that an earlier document contains, behind a count-min prefilter.

Two passes read the corpus. The first counts the fingerprints of all windows in a
count-min sketch, whose counts are never too low. The second sends only the windows
that the sketch calls repeated to exact groups, and there compares them by 96-bit
fingerprints. Within a piece of a task's input, a window is sent only from its
earliest document, so that a passage with many copies does not fill its group.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventide.llm.arrays import SPACED, Words, pieces, unpack
from eventide.llm.coverage import (
    PACKED, apply_cuts, by_document, covered, earlier, keyed_texts, packed, shard,
)
from eventide.llm.repeats import count_bytes, find_repeats

BYTES_PER_WORD = 7
GROUP_BYTES = 8 << 20
"""Corpus bytes for each exact group; it holds only those of their windows that repeat."""

def repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """(order, key, begins): first words of the windows that an earlier document contains."""
    size = count_bytes(texts, "text")
    buckets = max(1, -(-size // GROUP_BYTES))

    def fingerprints(part):
        words = Words(part.column(0), SPACED)
        return words.windows(window, words.hashes())[1]

    repeats = find_repeats(texts.select("text"), fingerprints, size // BYTES_PER_WORD)

    def candidates(batches):
        for part in pieces(batches):
            words = Words(part.column(0), SPACED)
            order, key = (part.column(c).to_numpy() for c in (1, 2))
            begin, low = words.windows(window, words.hashes())
            maybe = np.flatnonzero(repeats.value.maybe(low))
            begin, low = begin[maybe], low[maybe]
            high = words.windows(window, words.hashes(7), 7)[1][maybe]
            doc = np.searchsorted(words.ends, begin, "right")
            begin = begin - words.starts[doc]
            known = earlier([low, high], order[doc])
            yield packed(known, shard(key[doc], buckets), order[doc], key[doc], begin)
            yield packed(~known, high % np.uint64(buckets), order[doc], key[doc], begin,
                         lambda x: low[x].tobytes() + (high[x] >> np.uint64(32)).astype(np.uint32).tobytes())

    def compare(key, table):
        entries = [[], [], []], [[], [], [], [], []]
        for n, order, key, begins, hashes in zip(*(table.column(c).to_pylist() for c in table.column_names[1:])):
            columns = [unpack(x, n) for x in (order, key, begins)]
            if hashes is not None:
                columns += [np.frombuffer(hashes, np.uint64, n), np.frombuffer(hashes, np.uint32, n, 8 * n)]
            for held, column in zip(entries[hashes is not None], columns):
                held.append(column)
        known, new = ([np.concatenate(c) if c else np.zeros(0, np.int64) for c in e] for e in entries)
        found = earlier(new[3:], new[0])
        order, key, begins = (np.concatenate([k, c[found]]) for k, c in zip(known, new))
        return pa.Table.from_batches([packed(np.ones(len(key), bool), shard(key, buckets), order, key, begins)])

    return by_document(texts.mapInArrow(candidates, PACKED).groupBy("bucket").applyInArrow(compare, PACKED))


def remove_repeated_windows(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                            window: int = 13) -> DataFrame:
    """Per row: doc_id, n_words, n_removed, kept_sha256 and ``kept``, the remaining words.

    A word goes if it lies in a window of ``window`` words that also begins in a
    document with a smaller id, judged on the texts as given. Words are runs of
    anything but ASCII white space, unchanged. Null and empty texts have none. Rows
    with equal ids do not remove each other's words; rows without an id count as last.
    """
    def digest(text, begins):
        words = text.split()
        cut = covered(len(words), begins, window)
        kept = b" ".join(words[i] for i in np.flatnonzero(~cut)) if cut.any() else b" ".join(words)
        return len(words), int(cut.sum()), hashlib.sha256(kept).hexdigest(), kept.decode()

    texts = keyed_texts(docs, doc_id, text)
    return apply_cuts(texts, repeated_windows(texts, window), digest,
                      "n_words long, n_removed long, kept_sha256 string, kept string").drop("key")
