"""SentencePiece encoding and decoding of whole batches through a suffix array.

The distinct words of a batch form one text, whose suffixes are sorted. Each piece of
the vocabulary is found by binary search as a range of suffixes, which gives every
place where it occurs: the edges of a lattice. The edges are put in order of their
position, and the lattice is relaxed from characters to pieces: as long as two
neighbours form an edge, those with the best edge of their word are joined. Only a
vocabulary's pieces and scores are read from its model file.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventide.llm.arrays import ranges
from eventide.llm.columns import add_text_columns

SPACE = "▁"
NONE = np.iinfo(np.int32).max
REMEMBERED = 1 << 18
ENCODED_BYTES = 1 << 19
"""Text bytes encoded at once. More of them save no time, and each takes about a hundred bytes of memory while its word is new."""


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in the order of their first ``depth`` symbols or more."""
    symbols, rank = np.unique(text, return_inverse=True)
    step, order = 1, np.argsort(rank, kind="stable")
    while step < depth:
        base = len(text) + 2
        if step == 1 and len(symbols) < 1 << 15:
            base, key = 1 << 16, rank + 1
            for _ in range(3):
                key = key * base
                step += 1
                key[:1 - step] += rank[step - 1:] + 1
        else:
            key = (rank + 1) * base
            key[:-step] += rank[step:] + 1
            step *= 2
        order = np.argsort(key)
        new = np.diff(key[order], prepend=-1) != 0
        rank = np.empty_like(order)
        rank[order] = np.cumsum(new) - 1
    return order


class Vocabulary:
    """Pieces of a byte-pair SentencePiece model with byte fallback."""

    def __init__(self, model: bytes):
        import sentencepiece
        table = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = table.get_piece_size()
        usable = [i for i in range(size) if not (
            table.is_control(i) or table.is_unknown(i) or table.is_byte(i) or table.is_unused(i))]
        usable.sort(key=lambda i: (-table.get_score(i), i))
        self.ids = np.array(usable)
        pieces = [_codes(table.id_to_piece(i)) for i in usable]
        self.sizes = np.array([len(p) for p in pieces])
        self.longest = int(self.sizes.max())
        self.symbols = np.full((len(pieces), self.longest), -1)
        for row, piece in zip(self.symbols, pieces):
            row[:len(piece)] = piece
        self.byte_ids = np.array([table.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        raw = [b""] * size
        for i in usable:
            raw[i] = table.id_to_piece(i).replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            raw[i] = bytes([b])
        self.raw = np.frombuffer(b"".join(raw), np.uint8)
        self.raw_size = np.array([len(r) for r in raw])
        self.raw_begin = np.cumsum(self.raw_size) - self.raw_size
        inner = any(SPACE in table.id_to_piece(i).lstrip(SPACE) for i in usable)
        self.word = re.compile("(?s).+" if inner else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        self._forget()

    def _forget(self):
        self.numbers: dict[str, int] = defaultdict(count().__next__)
        self.found, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position, piece) of every occurrence of every piece, by position."""
        order = suffix_array(text, self.longest)
        padded = np.append(text, np.full(self.longest, -2))
        low, high = np.zeros(len(self.sizes), np.int64), np.full(len(self.sizes), len(order))
        for k in range(self.longest):
            at = np.flatnonzero((self.sizes > k) & (low < high))
            wanted, ends = self.symbols[at, k], []
            for right in (False, True):
                a, b = low[at], high[at]
                while (a < b).any():
                    middle = (a + b) // 2
                    symbol = padded[order[np.minimum(middle, len(order) - 1)] + k]
                    before = (symbol <= wanted if right else symbol < wanted) & (a < b)
                    a, b = np.where(before, middle + 1, a), np.where(before, b, np.minimum(b, middle))
                ends.append(a)
            low[at], high[at] = ends
        count = np.maximum(high - low, 0)
        position, piece = order[ranges(low, count)], np.repeat(np.arange(len(count)), count)
        by = np.argsort(position, kind="stable")
        return position[by], piece[by]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All words' token ids, one word after another, and each word's number of them."""
        text = _codes("\0".join(words) + "\0")
        position, piece = self.occurrences(text)
        edge = np.full((len(text), self.longest + 1), NONE, np.int32)
        edge[position, self.sizes[piece]] = piece
        sizes = np.array([len(w) for w in words])
        word_begin = np.cumsum(sizes + 1) - sizes - 1
        begin, word = ranges(word_begin, sizes), np.repeat(np.arange(len(words)), sizes)
        size = np.ones(len(begin), np.int64)
        done = []
        while len(begin):
            joined = size[:-1] + size[1:]
            best = np.where((word[:-1] == word[1:]) & (joined <= self.longest),
                            edge[begin[:-1], np.minimum(joined, self.longest)], NONE)
            best = np.append(best, NONE)
            first = np.flatnonzero(np.diff(word, prepend=-1))
            least = np.repeat(np.minimum.reduceat(best, first), np.diff(np.append(first, len(word))))
            rest = least < NONE
            done.append((begin[~rest], size[~rest], word[~rest]))
            join = rest & (best == least)
            run = np.arange(len(join)) - np.maximum.accumulate(np.where(join, 0, np.arange(len(join)) + 1))
            join &= run % 2 == 0
            size[np.flatnonzero(join)] += size[np.flatnonzero(join) + 1]
            keep = rest & ~np.append(False, join[:-1])
            begin, size, word = begin[keep], size[keep], word[keep]
        begin, size, word = (np.concatenate(x) for x in zip(*done))
        by = np.argsort(begin)
        begin, size, word = begin[by], size[by], word[by]
        piece = edge[begin, size]
        known = piece < NONE
        ids = np.where(known, self.ids[np.where(known, piece, 0)], -1)
        if not known.all():
            other = np.flatnonzero(~known)
            encoded = [chr(c).encode("utf-8", "surrogatepass") for c in text[begin[other]]]
            width = np.ones(len(ids), np.int64)
            width[other] = [len(e) for e in encoded]
            ids, word = np.repeat(ids, width), np.repeat(word, width)
            ids[ids < 0] = self.byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
        return ids, np.bincount(word, minlength=len(words))

    def encode(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' token ids, one text after another, and where each text begins, with the end.

        Words of earlier calls are remembered up to a number that bounds memory.
        """
        if len(self.numbers) > REMEMBERED:
            self._forget()
        numbers, before = self.numbers, len(self.numbers)
        words, ends = [], [0]
        for text in texts:
            if text:
                found = self.word.findall(SPACE + text.replace(" ", SPACE))
                words += map(numbers.__getitem__, found)  # new ones get the next numbers
            ends.append(len(words))
        if not words:
            return np.zeros(0, np.int64), np.zeros(len(ends), np.int64)
        if len(numbers) > before:
            ids, sizes = self.encode_words(list(islice(numbers, before, None)))
            self.found = np.append(self.found, ids.astype(np.int32))
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(sizes))
        words = np.array(words)
        sizes = self.ends[words + 1] - self.ends[words]
        return self.found[ranges(self.ends[words], sizes)], np.append(0, np.cumsum(sizes))[ends]

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text of token ids, without the space that encoding puts before it."""
        return self.raw[ranges(self.raw_begin[ids], self.raw_size[ids])].tobytes()[1:]


def read_vocabulary(path: str | None = None) -> bytes:
    """A model file's bytes; by default piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``docs`` with tokens (ids), n_tokens and restored.

    ``restored`` tells whether decoding the ids gives exactly the text back. Null and
    empty texts have no tokens. Characters outside the vocabulary become their bytes.
    """
    def start():
        vocabulary = Vocabulary(model)

        def encode(texts):
            ids, edges = vocabulary.encode(texts.to_pylist())
            restored = [vocabulary.decode(ids[a:b]) == (t.as_buffer().to_pybytes() if t.is_valid else b"")
                        for a, b, t in zip(edges[:-1], edges[1:], texts)]
            return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids, pa.int32())), np.diff(edges), restored
        return encode

    return add_text_columns(docs, text, "tokens array<int>, n_tokens long, restored boolean", start, ENCODED_BYTES)
