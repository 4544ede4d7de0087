"""Runs: stretches of words that repeat themselves at once, such as looping output.

A suffix automaton takes in a text word by word. Each of its states remembers where its
strings ended last. Appending a word changes that for all suffixes of the text so far,
which are the states on one path to the root. A link-cut forest keeps that path in
segments of equal memory, so that the new word recolours few of them: a segment whose
longest string has L words and ended d words ago shows that the last L + d words have
period d. With L >= d this is a square, and the segments of the following words extend
it to the whole run.

Stretches that cannot hold a run never reach the automaton: in a run of four periods or
more, every window of five words occurs again within one period.
"""

from __future__ import annotations

from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventide.llm.arrays import Words
from eventide.llm.columns import add_text_columns

EXPONENT = 4
LEAST_WORDS = 6
WINDOW = 5
NEVER = np.iinfo(np.int64).max


class SuffixAutomaton:
    """States of all strings of a growing sequence, with the last end of each state's strings.

    Most states lead on by one word only, which ``word`` and ``to`` hold; ``more`` has
    the others. ``up``, ``left`` and ``right`` form the splay trees of the path segments;
    the last end of a segment stands at its tree's root.
    """

    def __init__(self):
        self.length, self.link = array("i", [0]), array("i", [-1])
        self.word, self.to = array("i", [-1]), array("i", [-1])
        self.more: dict[int, dict[int, int]] = {}
        self.up, self.left, self.right, self.last = (array("i", [-1]) for _ in range(4))
        self.whole, self.size = 0, 0

    def _state(self, length: int) -> int:
        for column in (self.link, self.word, self.to, self.up, self.left, self.right, self.last):
            column.append(-1)
        self.length.append(length)
        return len(self.length) - 1

    def _next(self, state: int, word: int) -> int:
        if self.word[state] == word:
            return self.to[state]
        more = self.more.get(state)
        return more.get(word, -1) if more else -1

    def _lead(self, state: int, word: int, to: int) -> None:
        if self.word[state] in (-1, word):
            self.word[state], self.to[state] = word, to
        else:
            self.more.setdefault(state, {})[word] = to

    def _splay(self, x: int) -> None:
        """Make ``x`` the root of its segment's tree."""
        up, left, right = self.up, self.left, self.right
        while True:
            p = up[x]
            if p < 0 or (left[p] != x and right[p] != x):
                return
            g = up[p]
            inner = g >= 0 and (left[g] == p or right[g] == p)
            turns = (x,) if not inner else (p, x) if (left[g] == p) == (left[p] == x) else (x, x)
            for y in turns:
                p = up[y]
                g = up[p]
                if left[p] == y:
                    c = left[p] = right[y]
                    right[y] = p
                else:
                    c = right[p] = left[y]
                    left[y] = p
                if c >= 0:
                    up[c] = p
                if g >= 0:
                    if left[g] == p:
                        left[g] = y
                    elif right[g] == p:
                        right[g] = y
                up[y], up[p] = g, y
                self.last[y] = self.last[p]

    def _split(self, state: int, length: int) -> int:
        """A new state for the strings of ``state`` up to ``length``; it follows right above in the same segment."""
        new = self._state(length)
        self.word[new], self.to[new], self.link[new] = self.word[state], self.to[state], self.link[state]
        if state in self.more:
            self.more[new] = dict(self.more[state])
        self.link[state] = new
        self._splay(state)
        above = self.left[new] = self.left[state]
        if above >= 0:
            self.up[above] = new
        self.left[state], self.up[new] = new, state
        return new

    def append(self, word: int) -> list[tuple[int, int]]:
        """Take in a word; (L, d) of each recoloured segment: its longest string, and how long ago it ended."""
        new, state = self._state(self.size + 1), self.whole
        while state >= 0 and (old := self._next(state, word)) < 0:
            self._lead(state, word, new)
            state = self.link[state]
        parent = 0
        if state >= 0:
            parent = old
            if self.length[old] != self.length[state] + 1:
                parent = self._split(old, self.length[state] + 1)
                while state >= 0 and self._next(state, word) == old:
                    self._lead(state, word, parent)
                    state = self.link[state]
        self.link[new] = self.up[new] = parent
        found = []
        below, at = new, parent
        while at >= 0:
            self._splay(at)
            found.append((self.length[at], self.size - self.last[at]))
            rest = self.right[at]
            if rest >= 0:
                self.last[rest] = self.last[at]
            self.right[at] = below
            below, at = at, self.up[at]
        self.last[below] = self.size
        self._splay(new)
        self.whole, self.size = new, self.size + 1
        return found


def runs(words: list[int], exponent: int = EXPONENT, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs with ``exponent`` periods (3 at least) and ``least`` words or more."""
    automaton, ends = SuffixAutomaton(), {}
    for i, word in enumerate(words):
        for length, ago in automaton.append(word):
            if length and length + ago >= exponent * ago and length + ago >= least:
                ends[i + 1 - length - ago, ago] = i + 1
    return sorted((start, end - start, period) for (start, period), end in ends.items())


def _candidates(words: Words, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the stretches that may hold a run of ``EXPONENT`` periods and ``LEAST_WORDS`` words."""
    begin, window = words.windows(WINDOW, codes.astype(np.uint64))
    text = np.repeat(np.arange(len(words.ends)), words.ends - words.starts)[begin]
    by = np.lexsort((window, text))
    same = (window[by][1:] == window[by][:-1]) & (text[by][1:] == text[by][:-1])
    gap = np.where(same, np.diff(begin[by]), NEVER)
    near = np.full(len(words) + 1, NEVER)
    near[begin[by]] = np.minimum(np.append(gap, NEVER), np.append(NEVER, gap))[:len(by)]
    alive = near < NEVER
    while True:
        edge = np.flatnonzero(np.diff(alive, prepend=False))
        first, last = edge[::2], edge[1::2]
        size = last - first + WINDOW - 1
        inside = np.flatnonzero(alive)
        far = near[inside] * EXPONENT > np.repeat(size, last - first)
        if not far.any():
            return first, last + WINDOW - 1
        alive[inside[far]] = False


def find_runs(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """For each text its runs, and what is left without the repetitions, words joined by one space."""
    words = Words(texts)
    codes = words.as_arrow().dictionary_encode().indices.to_numpy() if len(words) else np.zeros(0, np.int32)
    found = [(a + start, length, period) for a, b in zip(*_candidates(words, codes))
             for start, length, period in runs(codes[a:b].tolist())]
    start, length, period = np.array(sorted(found), np.int64).reshape(-1, 3).T
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, start + period, 1)
    np.add.at(steps, start + length, -1)
    kept = np.cumsum(steps)[:-1] == 0

    size = np.diff(words.begins)
    spaced = np.full(len(words.data) + len(words), 32, np.uint8)
    spaced[np.arange(len(words.data)) + np.repeat(np.arange(len(words)), size)] = words.data
    spaced = spaced[np.repeat(kept, size + 1)]
    ends = np.append(0, np.cumsum(np.where(kept, size + 1, 0)))
    first, last = ends[words.starts], ends[words.ends]
    drop = last[last > first] - 1
    edges = np.append(0, last - np.searchsorted(drop, last, "left"))
    left = pa.Array.from_buffers(pa.string(), len(texts), [
        None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(np.delete(spaced, drop))])

    owner = np.searchsorted(words.ends, start, "right")
    found = pa.StructArray.from_arrays([pa.array(x) for x in (start - words.starts[owner], length, period)],
                                       names=["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.searchsorted(start, words.ends)), pa.int32()), found), left


def periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with runs and collapsed.

    ``runs`` lists (start, length, period), counted in words, of every stretch of at least
    six words and four times its smallest period that no neighbouring word continues.
    ``collapsed`` is the text without the words that a run contains after its first
    period. Words end at ASCII white space. Null and empty texts have no words, no runs
    and an empty collapsed text. Repeated rows are treated alike.
    """
    return add_text_columns(docs, text, "runs array<struct<start: long, length: long, period: long>>, collapsed string",
                            lambda: find_runs)
