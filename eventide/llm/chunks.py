"""Token ids of whole batches from tokenizers that meet each distinct chunk of text once."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import chain, count

import numpy as np
import pyarrow as pa

from eventide.llm.arrays import Words, ranges

REMEMBERED = 1 << 18
"""Distinct chunks a task keeps; beyond that it starts anew, which changes no result."""

WORD_END = "</w>"
WORDS_AT_ONCE = 64
TEXTS_AT_ONCE = 256


def flat(ids: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of ids as one array, and the size of each list."""
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(chain.from_iterable(ids), np.int32, int(sizes.sum())), sizes


class ChunkEncoder:
    """Encodes texts that are cut where the tokenizers never join what stands on both sides.

    Each of ``encoders`` takes a list of chunks and returns their ids as ``flat`` does.
    """

    def __init__(self, *encoders: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], remembered: int = REMEMBERED):
        self.encoders, self.remembered = encoders, remembered
        self._forget()

    def _forget(self):
        self.known: dict[bytes, int] = defaultdict(count().__next__)
        self.stored = [(np.zeros(0, np.int32), np.zeros(1, np.int64)) for _ in self.encoders]

    def __call__(self, data: np.ndarray, edges: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each encoder the ids of all chunks data[edges[i]:edges[i + 1]] and each chunk's number of them."""
        chunks = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [
            None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data)]).dictionary_encode()
        distinct = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > self.remembered:
            self._forget()
        before = len(self.known)
        at = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))  # new ones get the next numbers
        if len(self.known) > before:
            texts = [distinct[i].decode("utf-8", "replace") for i in np.flatnonzero(at >= before)]
            for k, (encode, (ids, ends)) in enumerate(zip(self.encoders, self.stored)):
                more, sizes = encode(texts)
                self.stored[k] = np.append(ids, more), np.append(ends, ends[-1] + np.cumsum(sizes))
        at = at[chunks.indices.to_numpy()]
        found = []
        for ids, ends in self.stored:
            sizes = ends[at + 1] - ends[at]
            found.append((ids[ranges(ends[at], sizes)], sizes))
        return found


KINDS = np.zeros(256, np.uint8)
"""1 to 3: ASCII letters, digits, and other visible ASCII but for the apostrophe, which can begin a word's ending."""
KINDS[0x21:0x7F] = 3
KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1
KINDS[0x30:0x3A] = 2
KINDS[0x27] = 0


def word_parts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The edges of all words and of their letters, digits and signs, and for each text the number of parts up to its end."""
    kind = KINDS[words.data]
    cut = np.zeros(len(words.data) + 1, bool)
    cut[1:-1] = (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)
    cut[words.begins] = True
    edges = np.flatnonzero(cut)
    return edges, np.searchsorted(edges, words.begins[words.ends])


def tokenizer(path: str):
    """A tokenizer of the tokenizers library; the names of its special tokens are plain text to it."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use all cores, and each thread takes memory
    from tokenizers import Tokenizer
    table = Tokenizer.from_file(path)
    table.encode_special_tokens = True
    return table


_one_word = re.compile("[" + "".join(c for c in map(chr, range(0x250)) if c.isalpha() and c.lower().isalpha()) + "]+").fullmatch
"""Matches a chunk that is surely one word to every tokenizer: Latin letters, also in lower case."""


def word_encoder(path: str) -> ChunkEncoder:
    """An encoder for a tokenizer file whose tokens mark the ends of words.

    Plain words go through the tokenizer many at a time and are told apart by those marks.
    Those of ASCII letters go straight to its model, which must take them as they are.
    """
    from tokenizers import Tokenizer, pre_tokenizers
    table = tokenizer(path)
    model = Tokenizer(table.model)
    model.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
    ends = np.zeros(max(table.get_vocab().values()) + 1, bool)
    ends[[i for t, i in table.get_vocab().items() if t.endswith(WORD_END)]] = True

    def one_by_one(chunks, encoder=table):  # in small batches, since the library keeps much more than ids of each
        return flat([e.ids for i in range(0, len(chunks), TEXTS_AT_ONCE)
                     for e in encoder.encode_batch_fast(chunks[i:i + TEXTS_AT_ONCE], add_special_tokens=False)])

    def many_at_once(words, encoder):
        ids, _ = one_by_one([" ".join(words[i:i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE)], encoder)
        last = np.flatnonzero(ends[ids])
        return (ids, np.diff(last, prepend=-1)) if len(last) == len(words) else one_by_one(words)

    def encode(chunks):
        kind = np.fromiter((0 if c.isascii() and c.isalpha() and c.islower() else 1 if _one_word(c) else 2 for c in chunks),
                           np.int8, len(chunks))
        kinds = [[chunks[i] for i in np.flatnonzero(kind == k)] for k in range(3)]
        found = [many_at_once(kinds[0], model), many_at_once(kinds[1], table), one_by_one(kinds[2])]
        sizes = np.zeros(len(chunks), np.int64)
        for k, (_, own) in enumerate(found):
            sizes[kind == k] = own
        ids, belongs = np.empty(int(sizes.sum()), np.int32), np.repeat(kind, sizes)
        for k, (own, _) in enumerate(found):
            ids[belongs == k] = own
        return ids, sizes

    return ChunkEncoder(encode)
