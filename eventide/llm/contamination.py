"""Where benchmark texts occur in a corpus, found with a positional inverted index.

The corpus is cut into segments of a few megabytes. Each segment stores, for every
word, the sorted positions at which it occurs. A phrase is looked up from its rarest
word in the segment: that word's positions, less its place in the phrase, are the
possible beginnings, and each further word's list keeps those that it confirms.
Segments hold whole documents, so neither indexing nor searching moves documents
between tasks, however often a word occurs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.arrays import ALPHANUMERIC_LOWER, Words, pack, pieces, ranges, unpack
from eventide.session import scratch_dir

APART = 64
"""Free positions between documents of a segment; the widest slop is less."""
BLOCK_WORDS = 2_000_000
"""Words of test texts that are sent to all tasks at once; more are searched for in turns."""
_SEGMENT = ("segment long, ids array<string>, ends binary, terms array<binary>, counts binary, "
            "positions binary, n_positions long")


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Store the positional index of all documents and return it, one row for each segment.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower
    case. A null text has no words. Repeated rows and ids are kept as they come.
    """
    def index(batches):
        task = TaskContext.get().partitionId() << 32
        for n, part in enumerate(pieces(batches)):
            words = Words(part.column(0), ALPHANUMERIC_LOWER)
            terms = words.as_arrow().dictionary_encode()
            of = terms.indices.to_numpy()
            order = np.argsort(of, kind="stable")
            owner = np.repeat(np.arange(part.num_rows), words.ends - words.starts)
            yield pa.RecordBatch.from_arrays([
                pa.array([task + n]), pa.ListArray.from_arrays([0, part.num_rows], part.column(1)),
                pa.array([pack(words.ends)]), pa.ListArray.from_arrays([0, len(terms.dictionary)], terms.dictionary),
                pa.array([pack(np.bincount(of, minlength=len(terms.dictionary)))]),
                pa.array([pack((np.arange(len(of)) + APART * owner)[order])]), pa.array([len(of)])],
                names=["segment", "ids", "ends", "terms", "counts", "positions", "n_positions"])

    path = scratch_dir(docs.sparkSession, "postings")
    (docs.select(F.col(text).cast("string").alias("text"), F.col(doc_id).cast("string").alias("id"))
     .mapInArrow(index, _SEGMENT).write.parquet(path))
    return docs.sparkSession.read.schema(_SEGMENT).parquet(path)


class Phrases:
    """Windows of the test texts as term numbers, grouped by their length."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        words = Words(pa.array([t for _, t in items], pa.string()), ALPHANUMERIC_LOWER)
        terms = words.as_arrow().dictionary_encode()
        self.terms, of = terms.dictionary, terms.indices.to_numpy()
        self.items = [i for i, _ in items]
        count = words.ends - words.starts
        self.groups = []
        for size in np.unique(np.minimum(count[count > 0], window)):
            whole = np.flatnonzero(count >= window if size == window else count == size)
            begins = count[whole] - size + 1
            at = ranges(words.starts[whole], begins)
            self.groups.append((of[at[:, None] + np.arange(size)], np.repeat(whole, begins)))


class Segment:
    """One segment's positions, restricted to the terms that are asked for."""

    def __init__(self, row: dict, terms: pa.Array):
        self.count = unpack(row["counts"].as_py(), len(row["terms"]))
        begins = np.cumsum(self.count) - self.count
        at = pc.index_in(terms, value_set=row["terms"].values)
        at = at.fill_null(-1).to_numpy(zero_copy_only=False)
        self.frequency = np.where(at >= 0, self.count[at] if len(self.count) else 0, 0)
        positions = unpack(row["positions"].as_py(), row["n_positions"].as_py())
        self.begins = np.cumsum(self.frequency) - self.frequency
        self.positions = positions[ranges(begins[at[at >= 0]], self.frequency[at >= 0])]
        self.span = int(positions.max(initial=0)) + 2 * APART
        self.keys = np.repeat(np.arange(len(terms)), self.frequency) * self.span + self.positions

    def find(self, phrases: np.ndarray, slop: int, at_once: int = 1 << 21) -> Iterator[tuple]:
        """(phrase, first position, exact) where all words stand within ``slop`` of their places."""
        frequency = self.frequency[phrases]
        alive = np.flatnonzero(frequency.min(axis=1) > 0)
        rarest = np.argsort(frequency[alive], axis=1, kind="stable")
        total = np.cumsum(frequency[alive, rarest[:, 0]])
        cuts = np.unique(np.searchsorted(total, np.arange(0, (total[-1] if len(total) else 0) + at_once, at_once)))
        for a, b in itertools.pairwise([*cuts[cuts < len(alive)], len(alive)]):
            rows, order = alive[a:b], rarest[a:b]
            terms = phrases[rows[:, None], order]
            some = self.frequency[terms[:, 0]]
            of = np.repeat(np.arange(len(rows)), some)
            first = self.positions[ranges(self.begins[terms[:, 0]], some)] - order[of, 0]
            exact = np.ones(len(of), bool)
            for k in range(1, phrases.shape[1]):
                base = terms[of, k] * self.span
                place = base + first + order[of, k]
                near = np.searchsorted(self.keys, np.maximum(place - slop, base))
                keep = self.keys[np.minimum(near, len(self.keys) - 1)] <= place + slop
                keep &= near < len(self.keys)
                of, first, place, exact = of[keep], first[keep], place[keep], exact[keep]
                if slop:
                    there = np.minimum(np.searchsorted(self.keys, place), len(self.keys) - 1)
                    exact &= self.keys[there] == place
            yield rows[of], first, exact


def _search(index: DataFrame, phrases, slop: int) -> DataFrame:
    def search(batches):
        wanted = phrases.value
        for batch in batches:
            for i in range(batch.num_rows):
                yield found({c: batch.column(c)[i] for c in batch.schema.names}, wanted)

    def found(row, wanted):
        segment = Segment(row, wanted.terms)
        n = len(row["ids"])
        ends = unpack(row["ends"].as_py(), n)
        starts = np.append(0, ends)[:-1]
        shift = starts + APART * np.arange(n)
        hit = np.zeros(segment.span + 1, np.int32)
        items = [[set() for _ in range(n)] for _ in range(2)]
        for phrases_of_size, item in wanted.groups:
            for phrase, first, exact in segment.find(phrases_of_size, slop):
                doc = np.maximum(np.searchsorted(shift, first, "right") - 1, 0)
                np.add.at(hit, first[exact], 1)
                np.add.at(hit, first[exact] + phrases_of_size.shape[1], -1)
                for kind, some in enumerate((exact, slice(None))):
                    for d, i in np.unique(np.stack([doc[some], item[phrase[some]]]), axis=1).T:
                        if wanted.items[i] is not None:
                            items[kind][d].add(wanted.items[i])
        edge = np.diff(np.cumsum(hit) > 0, prepend=False)
        edges = np.flatnonzero(edge).reshape(-1, 2)
        owner = np.searchsorted(shift, edges[:, 0], "right") - 1
        cuts = np.searchsorted(owner, np.arange(n + 1))
        edges -= shift[owner][:, None]
        spans = pa.StructArray.from_arrays([pa.array(edges[:, k], pa.int64()) for k in (0, 1)], ["begin", "end"])
        return pa.RecordBatch.from_arrays([
            pa.array([row["segment"].as_py()] * n, pa.int64()), pa.array(range(n), pa.int32()), row["ids"].values,
            pa.array(ends - starts), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), spans),
            *(pa.array([sorted(x) for x in kind], pa.list_(pa.string())) for kind in items)],
            names=["segment", "row", "id", "n_words", "spans", "items", "near_items"])

    return index.mapInArrow(search, "segment long, row int, id string, n_words long, "
                            "spans array<struct<begin: long, end: long>>, items array<string>, near_items array<string>")


def find_phrases(index: DataFrame, tests: DataFrame, item_id: str = "item_id", text: str = "text",
                 window: int = 10, slop: int = 2) -> DataFrame:
    """For each indexed document, the words and test texts that occur in it.

    A test text matches with any ``window`` consecutive words of it; a shorter one
    with all its words; one without words never. ``spans`` are the word ranges
    [begin, end) of exact matches, ``items`` the ids of their test texts, and
    ``near_items`` those whose words all stand within ``slop`` words of their places.
    Documents without words or matches have empty lists. Test texts without an id
    mark words but cannot be listed.
    """
    spark, results, block, size = index.sparkSession, [], [], 0
    rows = tests.select(F.col(item_id).cast("string"), F.col(text).cast("string")).toLocalIterator()
    for item in itertools.chain(rows, [None]):
        if item is not None:
            block.append(tuple(item))
            size += len(item[1] or "") // 2
        if item is None and (block or not results) or size > BLOCK_WORDS:
            results.append(_search(index, spark.sparkContext.broadcast(Phrases(block, window)), slop))
            block, size = [], 0
    if len(results) == 1:
        return results[0].drop("segment", "row")
    union = results[0]
    for more in results[1:]:
        union = union.unionByName(more)
    merged = lambda c: F.array_distinct(F.flatten(F.collect_list(c))).alias(c)
    return (union.groupBy("segment", "row").agg(F.first("id").alias("id"), F.first("n_words").alias("n_words"),
                                                *map(merged, ("spans", "items", "near_items")))
            .drop("segment", "row"))


def covered(spans: str = "spans"):
    """How many words an array of spans covers, overlaps counted once."""
    begin = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    step = lambda a, s: F.struct(F.greatest(a["end"], s["end"]).alias("end"), (
        a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["begin"]))).alias("n"))
    return F.aggregate(F.array_sort(spans), begin, step, lambda a: a["n"])


def contamination_report(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and which texts they come from.

    ``items_sha256`` identifies the set of texts: the hash of their ids, sorted as text
    and joined by commas.
    """
    id_type = docs.schema["doc_id"].dataType
    return find_phrases(build_index(docs), tests).select(
        F.col("id").cast(id_type).alias("doc_id"), "n_words", covered().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (covered() > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))
