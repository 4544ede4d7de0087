"""Scoring texts with a hashed maximum-entropy language model.

A text is its words, with A-Z in lower case, and one end token. Two models score it:

* Unigrams with add-one smoothing, counted over all training documents. Words are
  counted in groups by fingerprint, and each group sends back only sums for documents,
  so neither the vocabulary nor the texts pass through one place.
* A maximum-entropy model with a class-factored softmax. The last word, the one before
  it (a skip feature) and both together are hashed to rows of weights, which score the
  next word's class, then the member of its class. Every word counts as context, however
  rare. Frequent words have classes by rank and are members themselves. The members of
  the last class are groups of all other words, dealt by fingerprint, and within such a
  group the words' exact counts decide. Every training document takes part in one round
  of distributed gradient updates: tasks add up gradients, and the sums update the weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.arrays import SPACED_LOWER, Words, expand, mix, pack, pieces, squeeze, unpack
from eventide.llm.coverage import NO_ID, keyed_texts
from eventide.llm.repeats import count_bytes
from eventide.llm.sampling import remainder
from eventide.session import scratch_dir

END = np.uint64(0x5851F42D4C957F2D)
GROUP_BYTES = 24 << 20
CLASSES, MEMBERS = 32, 64
FREQUENT = (CLASSES - 1) * MEMBERS
START = np.uint64(0x2545F4914F6CDD1D)
"""Stands as context for what is before a text."""
ROWS = 1 << 14
"""Rows of weights, half of them for features of frequent words only; features that share a row share its weights."""
ROUNDS = 2
AT_ONCE = 1 << 13
STEP, CAUTION = 1.5, 50.0
"""Length of an update, and how many occurrences a row needs for half of it."""


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all tokens, and where each text's begin, with the end."""
    words = Words(texts, SPACED_LOWER)
    return np.insert(words.hashes(), words.ends, END), np.append(0, words.ends + np.arange(1, len(texts) + 1))


def word_groups(hashes: np.ndarray) -> np.ndarray:
    """The group of each word, should it not be a frequent one."""
    return (mix(hashes ^ START) % np.uint64(MEMBERS)).astype(np.int64)


_COUNTED = "bucket int, piece long, n int, held binary, docs binary"


def count_words(texts: DataFrame, size: int) -> DataFrame:
    """Stored rows (piece, kind, n, a): per piece its documents and partial sums, and per
    group its totals and most frequent words.

    Documents pass through as many groups of their own as words do, a piece at a time.
    """
    buckets = max(1, -(-size // GROUP_BYTES))

    def send(batches):
        task = TaskContext.get().partitionId() << 32
        for number, part in enumerate(pieces(batches)):
            words, edges = tokens(part.column(0))
            doc = np.repeat(np.arange(part.num_rows), np.diff(edges))
            by = np.lexsort((doc, words))
            words, doc = words[by], doc[by]
            new = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (doc[1:] != doc[:-1])))
            count = np.diff(np.append(new, len(words)))
            words, doc = words[new], doc[new]
            train = ~part.column(3).to_numpy(zero_copy_only=False)
            bucket = (mix(words) % np.uint64(buckets)).astype(np.int64)
            spread = -1 - (TaskContext.get().partitionId() + number) % buckets
            rows = [(spread, task + number, part.num_rows, None, squeeze(np.stack([part.column(c).to_numpy() for c in (1, 2)])))]
            for b in range(buckets):
                at = np.flatnonzero(bucket == b)
                if len(at):
                    first = np.flatnonzero(np.append(True, np.diff(words[at].view(np.int64)) != 0))
                    packs = (words[at[first]].tobytes(), pack(np.diff(np.append(first, len(at)))), pack(doc[at]), pack(count[at]),
                             pack(count[at] * train[doc[at]]))
                    sizes = np.array([len(first), len(at), *map(len, packs)], np.int64).tobytes()
                    rows.append((b, task + number, part.num_rows, sizes, b"".join(packs)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary()))],
                names=["bucket", "piece", "n", "held", "docs"])

    def add_up(group, table):
        rows = table.to_pylist()
        if group[0].as_py() < 0:
            return pa.table({"piece": [r["piece"] for r in rows], "kind": pa.array([0] * len(rows), pa.int32()),
                             "n": pa.array([r["n"] for r in rows], pa.int32()),
                             "a": pa.array([r["docs"] for r in rows], pa.binary())})
        entries = []
        for r in rows:
            distinct, pairs, *sizes = np.frombuffer(r["held"], np.int64).tolist()
            cuts = np.append(0, np.cumsum(sizes))
            raw = [r["docs"][a:b] for a, b in zip(cuts[:-1], cuts[1:])]
            entries.append((np.repeat(np.frombuffer(raw[0], np.uint64), unpack(raw[1], distinct)),
                            *(unpack(x, pairs) for x in raw[2:])))
        words, of = np.unique(np.concatenate([e[0] for e in entries]), return_inverse=True)
        total = np.bincount(of, np.concatenate([e[3] for e in entries]), len(words))
        logs, at, out = np.log10(total + 1), 0, []
        for r, (_, doc, count, _) in zip(rows, entries):
            own = of[at:at + len(doc)]
            at += len(doc)
            sums = [np.bincount(doc, count * x, r["n"]) for x in (logs[own], total[own] > 0)]
            out.append((r["piece"], 1, r["n"], np.stack(sums).tobytes()))
        top = np.argsort(-total, kind="stable")[:FREQUENT]
        top = top[total[top] > 0]
        out.append((-1, 2, len(top), words[top].tobytes() + total[top].tobytes()))
        group = word_groups(words)
        out.append((-1, 3, 0, np.stack([np.bincount(group, x, MEMBERS) for x in (total, total > 0)]).tobytes()))
        return pa.table([pa.array(c, k) for c, k in zip(zip(*out), (pa.int64(), pa.int32(), pa.int32(), pa.binary()))],
                        names=["piece", "kind", "n", "a"])

    schema = "piece long, kind int, n int, a binary"
    path = scratch_dir(texts.sparkSession, "words")
    texts.mapInArrow(send, _COUNTED).groupBy("bucket").applyInArrow(add_up, schema).write.parquet(path)
    return texts.sparkSession.read.schema(schema).parquet(path)


def document_sums(counted: DataFrame) -> DataFrame:
    """(order, key, logs, known): each document's sum of log10(count + 1) and its known tokens."""
    def gather(table):
        docs, sums = None, 0
        for kind, n, a in zip(*(table.column(c).to_pylist() for c in ("kind", "n", "a"))):
            if kind:
                sums = sums + np.frombuffer(a).reshape(2, n)
            else:
                docs = np.frombuffer(expand(a), np.int64).reshape(2, n)
        return pa.table([*docs, sums[0], sums[1].astype(np.int64)], names=["order", "key", "logs", "known"])

    return (counted.where("kind < 2").groupBy("piece").applyInArrow(gather, "order long, key long, logs double, known long")
            .dropDuplicates(["order", "key"]))


class MaxEnt:
    """The model's words and weights."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, total: np.ndarray, distinct: np.ndarray):
        """The frequent words with their counts, and for each group its tokens and distinct words, frequent ones included."""
        by = np.argsort(words)
        self.words, self.rank = words[by], by
        self.log_count = np.append(np.log10(counts + 1), 0)
        group = word_groups(words)
        rare = total - np.bincount(group, counts, MEMBERS)
        self.group_total = np.log10(rare + distinct - np.bincount(group, minlength=MEMBERS) + 1)
        mass = np.zeros((CLASSES, MEMBERS))
        mass.flat[:len(counts)] = counts
        mass[-1] = rare
        self.classes = np.zeros((ROWS + 1, CLASSES), np.float32)
        self.members = np.zeros((ROWS + CLASSES, MEMBERS), np.float32)
        self.classes[ROWS] = np.log(mass.sum(axis=1) + 0.5)
        self.members[ROWS:] = np.log(mass + 0.01)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Rank of each frequent word; FREQUENT and the number of its group for every other."""
        group = FREQUENT + word_groups(hashes)
        if not len(self.words):
            return group
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, self.rank[at], group)

    def features(self, hashes: np.ndarray, word: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weight rows for the class and for the member of each token."""
        last, skipped = (np.full(len(word), START) for _ in range(2))
        last[1:], skipped[2:] = hashes[:-1], hashes[:-2]
        starts = edges[:-1]
        last[starts] = skipped[starts] = START
        second = starts[np.diff(edges) > 1] + 1
        skipped[second] = START
        rare = np.append(word >= FREQUENT, False)
        rare_last, rare_skipped = (rare[np.where(x == START, -1, np.arange(len(word)) - k)] for k, x in ((1, last), (2, skipped)))
        own = word // MEMBERS
        inside = own.astype(np.uint64) << np.uint64(8)

        def row(x, kind, rare):
            return (mix(x + np.uint64(kind)) % np.uint64(ROWS // 2)).astype(np.int64) + rare * (ROWS // 2)

        return (np.stack([row(last, 0, rare_last), row(skipped, 1, rare_skipped),
                          row(mix(last) + skipped, 2, rare_last | rare_skipped), np.full(len(word), ROWS)]),
                np.stack([row(last + inside, 3, rare_last), row(skipped + inside, 4, rare_skipped), ROWS + own]))

    def blocks(self, hashes: np.ndarray, edges: np.ndarray):
        """(tokens, weights, rows, softmax, answer) of both softmaxes, some tokens at a time."""
        word = self.numbers(hashes)
        by_class, by_member = self.features(hashes, word, edges)
        for weights, rows, answer in ((self.classes, by_class, word // MEMBERS), (self.members, by_member, word % MEMBERS)):
            for i in range(0, len(word), AT_ONCE):
                some = np.arange(i, min(i + AT_ONCE, len(word)))
                own = rows[:, some]
                logits = weights.take(own[0], axis=0)
                for r in own[1:]:
                    logits += weights.take(r, axis=0)
                logits -= logits.max(axis=1, keepdims=True)
                np.exp(logits, out=logits)
                logits /= logits.sum(axis=1, keepdims=True)
                yield some, weights, own, logits, answer[some]

    def score(self, hashes: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each text's log10 probability without its rare words' counts, and what its
        frequent words add to the sum of log10(count + 1)."""
        logs = np.zeros(len(hashes))
        for some, _, _, chance, answer in self.blocks(hashes, edges):
            logs[some] += np.log10(np.maximum(chance[np.arange(len(some)), answer], 1e-30))
        word = self.numbers(hashes)
        rare = word >= FREQUENT
        logs[rare] -= self.group_total[word[rare] - FREQUENT]
        return np.add.reduceat(logs, edges[:-1]), np.add.reduceat(self.log_count[np.minimum(word, len(self.log_count) - 1)], edges[:-1])

    def gradients(self, hashes: np.ndarray, edges: np.ndarray, grown: list[np.ndarray]) -> None:
        """Add to each row of both gradients; the last column counts the row's occurrences."""
        for some, weights, rows, error, answer in self.blocks(hashes, edges):
            error[np.arange(len(some)), answer] -= 1
            into = grown[0 if weights is self.classes else 1]
            for r in rows[:-1]:
                by = np.argsort(r.astype(np.uint16), kind="stable")
                first = np.flatnonzero(np.diff(r[by], prepend=-1))
                # As complex numbers, two columns are added at once, which takes half as long.
                into[r[by[first]], :-1] += np.add.reduceat(error.take(by, axis=0).view(np.complex64), first).view(np.float32)
                into[r[by[first]], -1] += np.diff(np.append(first, len(by)))


def train(texts: DataFrame, model: MaxEnt) -> MaxEnt:
    """One pass over all training documents, in rounds of summed gradients."""
    spark = texts.sparkSession
    shapes = [(ROWS, CLASSES + 1), (ROWS, MEMBERS + 1)]
    parts = 16

    def gradients(sent):
        def run(batches):
            grown = [np.zeros(s, np.float32) for s in shapes]
            for part in pieces(batches):
                sent.value.gradients(*tokens(part.column(0)), grown)
            for kind, g in enumerate(grown):
                for k, block in enumerate(np.split(g, parts)):
                    if block.any():
                        yield pa.RecordBatch.from_pydict({"part": pa.array([kind * parts + k], pa.int32()),
                                                          "sums": [squeeze(block.astype(np.float32))]})
        return run

    def add(group, table):
        total = sum(np.frombuffer(expand(x), np.float32).astype(float) for x in table.column("sums").to_pylist())
        return pa.table({"part": pa.array([group[0].as_py()], pa.int32()), "sums": pa.array([total.tobytes()], pa.binary())})

    for number in range(ROUNDS):
        sent = spark.sparkContext.broadcast(model)
        share = texts.where(~F.col("held_out") & (F.pmod("key", F.lit(ROUNDS)) == number)).select("text")
        sums = share.mapInArrow(gradients(sent), "part int, sums binary").groupBy("part").applyInArrow(add, "part int, sums binary")
        for part, total in sums.toLocalIterator():
            kind, k = divmod(part, parts)
            g = np.frombuffer(total).reshape(ROWS // parts, -1)
            at = slice(k * ROWS // parts, (k + 1) * ROWS // parts)
            (model.members if kind else model.classes)[at] -= STEP * g[:, :-1] / (g[:, -1:] + CAUTION)
    return model


def score_texts(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    Both scores are log10 probabilities of the whole text. Documents with remainder 2 of
    7 are held out of counts and training. Null and empty texts are one end token. A word
    that no training document has counts as one unseen word in either model.
    """
    spark = docs.sparkSession
    held_out = (remainder("doc_id", 7) == 2).alias("held_out")
    texts = keyed_texts(docs, "doc_id", "text", held_out)
    counted = count_words(texts, count_bytes(texts, "text"))
    groups, words, counts = np.zeros((2, MEMBERS)), [], []
    for kind, n, a in counted.where("kind > 1").select("kind", "n", "a").toLocalIterator():
        if kind == 3:
            groups = groups + np.frombuffer(a).reshape(2, MEMBERS)
        else:
            words.append(np.frombuffer(a, np.uint64, n))
            counts.append(np.frombuffer(a, float, n, 8 * n))
            if len(words) > 64:
                words, counts = _most(words, counts)
    words, counts = (x[0] for x in _most(words, counts)) if words else (np.zeros(0, np.uint64), np.zeros(0))
    model = spark.sparkContext.broadcast(train(texts, MaxEnt(words, counts, *groups)))
    total, distinct = groups.sum(axis=1)

    def score(batches):
        for part in pieces(batches):
            if part.num_rows:
                hashes, edges = tokens(part.column(0))
                logs, frequent = model.value.score(hashes, edges)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[1:], pa.array(np.diff(edges)), pa.array(logs), pa.array(frequent)],
                    names=["order", "key", "held_out", "n_tokens", "model", "frequent"])

    scored = texts.mapInArrow(score, "order long, key long, held_out boolean, n_tokens long, model double, frequent double")
    return scored.join(document_sums(counted), ["order", "key"]).select(
        F.when(F.col("order") != int(NO_ID), F.col("order")).alias("doc_id"), "held_out", "n_tokens", F.col("known").alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("model") + F.col("logs") - F.col("frequent")).alias("score"))


def _most(words: list, counts: list) -> tuple[list, list]:
    words, counts = np.concatenate(words), np.concatenate(counts)
    top = np.lexsort((words, -counts))[:FREQUENT]
    return [words[top]], [counts[top]]
