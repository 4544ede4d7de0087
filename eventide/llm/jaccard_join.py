"""Near-duplicate documents: a Jaccard join of shingle sets with adaptive prefixes.

All sets are sorted in one global order, by estimated frequency, rare shingles first.
Two sets that are similar enough share at least m shingles among the first of each,
if m more are looked at than a single match would need. Each document chooses its m
by estimated cost: a longer prefix brings more postings, but candidates must then
match m times before their sets are compared. The sizes of two sets tell how far into
each of them these matches can lie. Shingles that occur only once, by a
count-min sketch, take their place in a prefix but need not be sent.

Equal sets are one node. Groups of many near copies are joined in two steps: every
set is first compared with a few centers that it shares much with, and the full join
then looks only for links between sets that are not yet connected. So a group of n
near copies costs about n comparisons, not n squared, and no link is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.arrays import SPACED_LOWER, Words, mix, pieces
from eventide.llm.components import connected_components
from eventide.llm.repeats import COUNTED_BYTES, Counts, count_bytes, find_repeats
from eventide.session import scratch_dir

MOST_MATCHES = 4
BYTES_PER_WORD = 7
CENTERS = 8
"""Sets that the members of a large group are first compared with: those with the fewest
shingles of their own, from which the others may have been edited."""
COUNT_BITS = 24
"""Cells in a row of estimated frequencies at most, as a power of two."""
COMPARISON = 0.2
"""Cost of comparing two sets for each of their shingles, in postings read."""


class ShingleSets:
    """The distinct shingles of each text, ascending within the text."""

    def __init__(self, texts: pa.Array, size: int):
        words = Words(texts, SPACED_LOWER)
        hashes = words.hashes()
        begin, shingles = words.windows(size, hashes)
        doc = np.searchsorted(words.ends, begin, "right")
        short = np.flatnonzero((words.ends > words.starts) & (words.ends - words.starts < size))
        doc = np.append(doc, short)
        shingles = np.append(shingles, words.spans(hashes, words.starts[short], words.ends[short]))
        by = np.lexsort((shingles, doc))
        doc, shingles = doc[by], shingles[by]
        new = np.ones(len(by), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (shingles[1:] != shingles[:-1])
        self.doc, self.shingles = doc[new], shingles[new]
        self.edges = np.searchsorted(self.doc, np.arange(len(texts) + 1))
        self.size = np.diff(self.edges)
        total = np.append(np.uint64(0), np.cumsum(mix(self.shingles)))
        self.id = mix(total[self.edges[1:]] - total[self.edges[:-1]] + self.size.astype(np.uint64)).view(np.int64)

    def prefixes(self, repeated: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, ...]:
        """(at, rest, count, most) of the repeated shingles in the longest prefixes.

        Shingles stand in the order of ``counts``, those of ``repeated``, then of their
        fingerprints. ``rest`` is how many shingles the set has from this one on, and
        ``most`` for each text the greatest number of matches that it can ask for.
        """
        by = np.lexsort((self.shingles[repeated], counts, self.doc[repeated]))
        at, counts = repeated[by], counts[by]
        doc = self.doc[at]
        count = np.bincount(doc, minlength=len(self.size))
        rest = np.cumsum(count)[doc] - np.arange(len(at))
        overlap = -(-self.size * percent // 100)
        most = np.minimum(MOST_MATCHES, overlap)
        keep = matches_to_reach(rest, overlap[doc]) <= most[doc]
        return at[keep], rest[keep], counts[keep], most


def matches_to_reach(rest: np.ndarray, overlap: np.ndarray) -> np.ndarray:
    """The least m so that a shingle can be among the first m common ones of sets with ``overlap`` in common."""
    return np.maximum(overlap - rest, 0) + 1


def _first_of_each(ids: np.ndarray) -> np.ndarray:
    found = np.zeros(len(ids), bool)
    found[np.unique(ids, return_index=True)[1]] = True
    return found


def _read_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, set_id, n_shingles, matches, shareable, shingles, tokens, rests), stored.

    ``shareable`` is how many of the set's shingles other sets may have.

    The last three are null for sets that share too little to have a partner.
    """
    expected = count_bytes(docs, "text") // BYTES_PER_WORD

    def distinct_shingles(part):
        sets = ShingleSets(part.column(0), size)
        return sets.shingles[_first_of_each(sets.id)[sets.doc]]

    repeats = find_repeats(docs.select("text"), distinct_shingles, expected)

    def repeated_shingles(part):
        sets = ShingleSets(part.column(0), size)
        shingles = sets.shingles[_first_of_each(sets.id)[sets.doc]]
        return shingles[repeats.value.maybe(shingles)]

    counts = find_repeats(docs.select("text"), repeated_shingles, expected // 4, Counts, COUNT_BITS)

    def choose(batches):
        for part in pieces(batches, size=COUNTED_BYTES):
            sets = ShingleSets(part.column(0), size)
            repeated = np.flatnonzero(repeats.value.maybe(sets.shingles))
            frequency = counts.value.least(sets.shingles[repeated])
            at, rest, frequency, most = sets.prefixes(repeated, frequency, percent)
            doc, n = sets.doc[at], len(sets.size)
            partners = np.maximum(frequency.astype(float) - 1, 0)
            equal = matches_to_reach(rest, -(-2 * percent * sets.size // (100 + percent))[doc])  # for partners of the same size
            met = equal <= MOST_MATCHES
            postings = np.bincount((doc * MOST_MATCHES + equal - 1)[met], partners[met], n * MOST_MATCHES)
            postings = np.cumsum(postings.reshape(n, -1), axis=1)
            options = np.arange(1, MOST_MATCHES + 1)
            cost = postings * (1 + COMPARISON * sets.size[:, None] / options)
            matches = np.where(options <= np.maximum(most, 1)[:, None], cost, np.inf).argmin(axis=1) + 1
            keep = matches_to_reach(rest, -(-sets.size * percent // 100)[doc]) <= matches[doc]
            at, rest, doc = at[keep], rest[keep], doc[keep]
            edges = np.searchsorted(doc, np.arange(n + 1))
            sends = (edges[1:] > edges[:-1]) & _first_of_each(sets.id)
            tokens = sets.shingles.view(np.int64)[at]
            cut = lambda values, edges, kind: pa.array(
                [values[a:b] if s else None for a, b, s in zip(edges[:-1], edges[1:], sends)], kind)
            yield pa.RecordBatch.from_arrays([
                part.column(1), pa.array(sets.id), pa.array(sets.size, pa.int64()), pa.array(matches, pa.int32()),
                pa.array(np.bincount(sets.doc[repeated], minlength=n), pa.int64()),
                pa.array([sets.shingles[a:b].tobytes() if s else None for a, b, s in zip(
                    sets.edges[:-1], sets.edges[1:], sends)], pa.binary()),
                cut(tokens, edges, pa.list_(pa.int64())), cut(rest, edges, pa.list_(pa.int32()))],
                names=["doc_id", "set_id", "n_shingles", "matches", "shareable", "shingles", "tokens", "rests"])

    schema = ("doc_id long, set_id long, n_shingles long, matches int, shareable long, "
              "shingles binary, tokens array<long>, rests array<int>")
    path = scratch_dir(docs.sparkSession, "shingles")
    docs.select("text", "doc_id").mapInArrow(choose, schema).write.parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    def compare(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                at = np.minimum(np.searchsorted(x, y), len(x) - 1)
                common = int((x[at] == y).sum())
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    one = lambda c: sets.select(F.col("set_id").alias(c), F.col("shingles").alias(f"{c}_shingles"))
    return (pairs.join(one("a"), "a").join(one("b"), "b").select("a", "b", "a_shingles", "b_shingles")
            .mapInArrow(compare, "a long, b long"))


def _matches(postings: DataFrame, percent: int) -> DataFrame:
    """(a, b, needed) for each shingle by which two sets of different components may be found similar.

    Similar sets have at least ``needed`` such shingles. One counts only if enough
    others can follow it in both sets, given the sizes of these two. So sets that share
    no more than a passage many others have, too, do not meet by it.
    """
    x, y = postings.alias("x"), postings.alias("y")
    least = lambda c: F.least(f"x.{c}", f"y.{c}")
    overlap = F.ceil(percent * (F.col("x.n_shingles") + F.col("y.n_shingles")) / (100 + percent))
    return (x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.component") < F.col("y.component"))
                   & (least("rest") > overlap - least("matches")) & (least("shareable") >= overlap))
            .select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"), least("matches").alias("needed")))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5,
                    percent: int = 75) -> DataFrame:
    """Per row: doc_id, n_shingles and component_id, the least id of its group of near copies.

    A document's set holds its distinct ``size``-word shingles, with A-Z in lower case;
    a shorter text is one shingle. Two documents link if their sets' intersection is at
    least ``percent`` hundredths of their union, and groups are what links connect. A
    text without words has an empty set and is a group of its own, as is its id. Rows
    without an id join their group without naming it.
    """
    docs = docs.select(F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"), F.col(doc_id).cast("long").alias("doc_id"))
    rows = _read_sets(docs, size, percent)
    sets = (rows.where("tokens is not null").groupBy("set_id")
            .agg(F.first(F.struct("n_shingles", "matches", "shareable", "shingles", "tokens", "rests")).alias("s"))
            .select("set_id", "s.*"))
    path = scratch_dir(docs.sparkSession, "sets")
    sets.write.parquet(path)
    sets = docs.sparkSession.read.schema(sets.schema).parquet(path)
    kept = ["set_id", "n_shingles", "matches", "shareable"]
    postings = (sets.select(*kept, F.explode(F.arrays_zip("tokens", "rests")).alias("t"))
                .select(*kept, F.col("t.tokens").alias("token"), F.col("t.rests").alias("rest")))

    typical = F.col("shareable") / F.col("n_shingles")
    draws = [F.max_by("set_id", typical + (F.pmod("set_id", F.lit(CENTERS)) == k).cast("int")) for k in range(CENTERS)]
    several = F.when(F.count("*") > CENTERS, F.array(*draws)).otherwise(F.array(draws[0]))
    centers = (postings.groupBy("token").agg(several.alias("b"), F.count("*").alias("n")).where("n > 1")
               .select("token", F.posexplode("b").alias("draw", "b")))
    shared = (postings.join(centers, "token").where("set_id != b")
              .groupBy(F.col("set_id").alias("a"), "draw", "b").count())
    nearest = (shared.groupBy("a", "draw").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
               .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    links = _similar(nearest, sets, percent)
    path = scratch_dir(docs.sparkSession, "links")
    links.write.parquet(path)
    links = docs.sparkSession.read.schema("a long, b long").parquet(path)
    known = connected_components(links)

    grouped = (postings.join(known, postings["set_id"] == known["node"], "left").drop("node")
               .withColumn("component", F.coalesce("component", "set_id")))
    open_tokens = (grouped.groupBy("token").agg(F.min("component").alias("x"), F.max("component").alias("y"))
                   .where("x != y").select("token"))
    grouped = grouped.join(open_tokens, "token", "left_semi")
    pairs = (_matches(grouped, percent).groupBy("a", "b").agg(F.count("*").alias("n"), F.first("needed").alias("needed"))
             .where("n >= needed").select("a", "b"))
    groups = connected_components(links.union(_similar(pairs, sets, percent)))

    member = rows.select("doc_id", "n_shingles", "set_id").join(
        groups, F.col("set_id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "set_id"))
    least = member.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (member.withColumn("component", F.when(F.col("n_shingles") > 0, F.col("component")))
            .join(least, "component", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
