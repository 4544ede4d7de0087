"""Where the tokens of two tokenizers end together, and which of their ids go together.

Both tokenizers cut the same bytes. The ends of A's and B's tokens are merged like two
sorted lists: binary searches on the diagonals of the merge divide it into shares of
equal work, which need nothing from each other and advance side by side. A share marks
the ends it finds on both sides; the marks of all shares, numbered through, cut the
tokens into groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.arrays import expand, pieces, ranges, squeeze, text_bytes
from eventide.llm.chunks import ChunkEncoder, flat, tokenizer

SHARE = 512
PIECE_BYTES = 1 << 20
SLICE = 1 << 20
"""Tokens of A that are merged at once; a longer text is merged slice by slice."""
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""What byte-level tokenizers take as words."""
ALIEN = -1
"""Stands for a chunk whose tokens do not spell its bytes."""
END = np.iinfo(np.int64).max
FOLLOWED = np.isin(np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
"""First bytes of characters that are no white space."""


def byte_tokens(path: str) -> tuple[Callable, list[bytes]]:
    """Encoding by a byte-level tokenizer file, and the bytes of each id's token.

    Ids follow the order of the merges, so they serve as ranks. No text gives the special tokens.
    """
    import tiktoken
    table = tokenizer(path)
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    values = {chr(b): b for b in shown}
    values.update((chr(256 + i), b) for i, b in enumerate(b for b in range(256) if b not in shown))
    special = table.get_added_tokens_decoder()
    ranks = {bytes(values[c] for c in t): i for t, i in table.get_vocab().items() if i not in special}
    encode = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    tokens = {i: t for t, i in ranks.items()}
    return lambda chunks: [encode(c) for c in chunks], [tokens.get(i, b"") for i in range(max(tokens) + 1)]


def piece_tokens(path: str) -> tuple[Callable, list[bytes]]:
    """Encoding by a SentencePiece model, which itself adds a chunk's first space, and the bytes of each id's token."""
    import sentencepiece
    table = sentencepiece.SentencePieceProcessor(model_file=path)
    tokens = [bytes([int(p[3:5], 16)]) if table.is_byte(i) else p.replace("▁", " ").encode()
              for i, p in enumerate(table.id_to_piece(i) for i in range(table.get_piece_size()))]
    return lambda chunks: table.encode([c[1:] for c in chunks], num_threads=1), tokens


def spelled_only(encode: Callable, tokens: list[bytes]) -> Callable:
    """``encode``, but with the one id ``ALIEN`` for each chunk whose tokens do not spell its bytes."""
    size = np.array([len(t) for t in tokens])
    begin, raw = np.cumsum(size) - size, np.frombuffer(b"".join(tokens), np.uint8)

    def checked(chunks):
        found = encode(chunks)
        ids, count = flat(found)
        wanted = [c.encode() for c in chunks]
        spelled, ends = raw[ranges(begin[ids], size[ids])].tobytes(), np.append(0, np.cumsum(size[ids]))[np.cumsum(count)]
        if spelled == b"".join(wanted) and np.array_equal(np.diff(ends, prepend=0), [len(w) for w in wanted]):
            return ids, count
        return flat([x if spelled[a:b] == w else [ALIEN] for x, w, a, b in zip(found, wanted, np.append(0, ends), ends)])

    return checked


def spaced_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes with a space before each text, the chunks' edges, and each text's first chunk, with the end.

    A chunk begins at a single space before a visible character, where neither tokenizer
    joins what stands on both sides. Empty texts have no chunk.
    """
    raw, begins = text_bytes(texts)
    some = np.diff(begins) > 0
    data = np.insert(raw, begins[:-1][some], 32)
    first = begins + np.append(0, np.cumsum(some))
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-2] = (data[1:-1] == 32) & (data[:-2] != 32) & FOLLOWED[data[2:]]
    cut[first] = True
    edges = np.flatnonzero(cut)
    return data, edges, np.searchsorted(edges, first)


def common_ends(a: np.ndarray, b: np.ndarray, share: int = SHARE) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and in ``b`` of all values that both hold; each must grow from value to value."""
    total = len(a) + len(b)
    diagonal = np.arange(0, total, share)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    a, b = np.append(a, END), np.append(b, END)
    while (search := low < high).any():
        middle = (low + high) // 2
        before = a[middle] <= b[np.maximum(diagonal - middle - 1, 0)]
        low, high = np.where(search & before, middle + 1, low), np.where(search & ~before, middle, high)
    i, j = low, diagonal - low
    partner = np.full(len(b), -1)
    for _ in range(min(share, total)):
        x, y = a[i], b[j]
        both = np.flatnonzero(x == y)
        partner[j[both]] = i[both]
        take = x <= y
        i = np.minimum(i + take, len(a) - 1)
        j = np.minimum(j + ~take, len(b) - 1)
    at = np.flatnonzero(partner[:-1] >= 0)
    return partner[at], at


def _decimals(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every number below ``size`` in decimal digits, after a place for a separator, and the bytes that this takes."""
    text = [b"\0%d" % i for i in range(size)]
    width = max(map(len, text))
    return np.frombuffer(b"".join(t.ljust(width) for t in text), np.uint8).reshape(size, width), np.array([len(t) for t in text])


class Aligner:
    """Aligns the tokens of whole batches of texts."""

    def __init__(self, *tokenizers: tuple[Callable, list[bytes]]):
        self.encoder = ChunkEncoder(*(spelled_only(*t) for t in tokenizers))
        self.sizes = [np.array([len(t) for t in tokens]) for _, tokens in tokenizers]
        self.digits, self.widths = _decimals(max(len(size) for size in self.sizes))

    def _spell(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The groups as text, each id after its separator, and where each group begins, with the end."""
        before_b = np.append(0, last_b + 1)
        group_a, group_b = (np.repeat(np.arange(len(last)), np.diff(last, prepend=-1)) for last in (last_a, last_b))
        place_a, place_b = np.arange(len(a)) + before_b[group_a], np.arange(len(b)) + (last_a + 1)[group_b]
        ids = np.empty(len(a) + len(b), np.int64)
        ids[place_a], ids[place_b] = a, b
        separator = np.full(len(ids), ord(","), np.uint8)
        first = np.append(0, last_a + last_b + 2)
        separator[first[:-1]] = ord(";")
        separator[place_b[before_b[:-1]]] = ord("|")
        written = self.digits[ids]
        written[:, 0] = separator
        width = self.widths[ids]
        text = written[np.arange(written.shape[1]) < width[:, None]]
        return text, np.append(0, np.cumsum(width))[first]

    def __call__(self, texts: pa.Array, write: Callable = hashlib.sha256):
        """(n_a, n_b, number of groups, writers) of each text, and the linked (a, b) ids of all groups.

        ``write`` makes an object for each text whose ``update`` gets the groups' text in parts.
        """
        data, edges, first = spaced_chunks(texts)
        ids, count = zip(*self.encoder(data, edges))
        alien = np.zeros(len(edges) - 1, bool)
        for x, n in zip(ids, count):
            alien[np.searchsorted(np.cumsum(n), np.flatnonzero(x == ALIEN), "right")] = True
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        spelled = np.ones(len(texts), bool)
        spelled[text[alien]] = False
        whole = spelled[text]
        ids = [x[np.repeat(whole, n)] for x, n in zip(ids, count)]
        count, text = [n[whole] for n in count], text[whole]
        totals = [np.bincount(text, n, len(texts)).astype(np.int64) for n in count]
        groups, writers = np.zeros(len(texts), np.int64), [None] * len(texts)
        ends = [np.append(0, np.cumsum(n)) for n in count]
        links, at = [], 0
        while at < len(text):
            to = max(at + 1, int(np.searchsorted(ends[0], ends[0][at] + SLICE, "right")) - 1)
            a, b = (x[e[at]:e[to]] for x, e in zip(ids, ends))
            last_a, last_b = common_ends(*(np.cumsum(size[x]) for size, x in zip(self.sizes, (a, b))))
            links.append((a[last_a], b[last_b]))
            spelled, begins = self._spell(a, b, last_a, last_b)
            owner = text[at:to][np.searchsorted(ends[0][at + 1:to + 1] - ends[0][at], last_a, "right")]
            edge = np.append(np.flatnonzero(np.diff(owner, prepend=-1)), len(owner))
            for x, y in zip(edge, edge[1:]):
                doc, part = owner[x], spelled[begins[x]:begins[y]]
                groups[doc] += y - x
                if writers[doc] is None:
                    writers[doc], part = write(), part[1:]
                writers[doc].update(part)
            at = to
        links = [np.concatenate(x) for x in zip(*links)] if links else [np.zeros(0, np.int32)] * 2
        return *totals, groups, writers, *links


def aligner(a_path: str, b_path: str) -> Aligner:
    """An aligner of a byte-level tokenizer file and a SentencePiece model."""
    return Aligner(byte_tokens(a_path), piece_tokens(b_path))


def align_tokens(docs: DataFrame, a_path: str, b_path: str, root: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How tokenizer A (byte-level) and B (SentencePiece) cut each text, and how usual their pairings are.

    Both read the text after a space. A group is a stretch of bytes between two places
    where tokens of both end; its last two tokens are linked. The count of an id pair is
    the number of links with these ids in all texts. Returned for every row: doc_id, n_a,
    n_b, n_groups, n_links, n_best (links whose count is the highest of their B id),
    count_sum (sum of the links' counts) and groups_sha256 (of the groups written as
    ``a1,a2|b1;a3|b2``). Null and empty texts, and those that the tokens of A or B do not
    spell exactly, have no tokens: zeros and an empty groups_sha256. Repeated rows count
    each time. ``root`` is a new folder for the links between the two readings.
    """
    spark = docs.sparkSession

    def align(batches):
        tokens = None
        for part in pieces(batches, 1, PIECE_BYTES):
            tokens = tokens or aligner(a_path, b_path)
            n_a, n_b, groups, writers, a, b = tokens(part.column(1))
            pairs, link, met = np.unique(a.astype(np.int64) << 32 | b, return_inverse=True, return_counts=True)
            row = {"docs": [{"doc_id": d, "n_a": x, "n_b": y, "n_groups": n, "groups_sha256": w.hexdigest() if w else ""}
                            for d, x, y, n, w in zip(part.column(0).to_pylist(), n_a.tolist(), n_b.tolist(), groups.tolist(), writers)],
                   "pairs": pairs, "met": met, "links": squeeze(link.astype(np.int32))}
            yield pa.RecordBatch.from_pylist([row], schema=stored)

    one = pa.struct([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                     ("groups_sha256", pa.string())])
    stored = pa.schema([("docs", pa.list_(one)), ("pairs", pa.list_(pa.int64())), ("met", pa.list_(pa.int64())), ("links", pa.binary())])
    (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
     .mapInArrow(align, "docs array<struct<doc_id: long, n_a: long, n_b: long, n_groups: long, groups_sha256: string>>, "
                        "pairs array<long>, met array<long>, links binary")
     .withColumn("piece", F.monotonically_increasing_id()).write.parquet(f"{root}/pieces"))
    cut = spark.read.parquet(f"{root}/pieces")

    met = cut.select("piece", F.explode(F.arrays_zip("pairs", "met")).alias("x")).select("piece", "x.pairs", "x.met")
    counts = met.groupBy("pairs").agg(F.sum("met").alias("count"))
    counts.write.parquet(f"{root}/counts")
    counts = spark.read.parquet(f"{root}/counts").withColumn("b", F.col("pairs").bitwiseAND((1 << 32) - 1))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    rated = counts.join(highest, "b").select("pairs", F.when(F.col("count") == F.col("highest"), F.col("count")).otherwise(-F.col("count")).alias("rate"))
    answers = (met.select("piece", "pairs").join(rated, "pairs").groupBy("piece")
               .agg(F.array_sort(F.collect_list(F.struct("pairs", "rate")))["rate"].alias("rates")))

    def add_up(batches):
        for batch in batches:
            for docs, links, rates in zip(*batch.columns):
                docs = pa.RecordBatch.from_struct_array(docs.values)
                groups = docs.column("n_groups").to_numpy()
                rate = np.append(rates.values.to_numpy() if rates.is_valid else [], 0)[np.frombuffer(expand(links.as_py()), np.int32)]
                best, total = (np.append(0, np.cumsum(x)) for x in (rate > 0, np.abs(rate)))
                ends = np.append(0, np.cumsum(groups))
                yield pa.RecordBatch.from_arrays([*docs.columns, docs.column("n_groups"), *(
                    pa.array(np.diff(x[ends]).astype(np.int64)) for x in (best, total))],
                    names=[*docs.schema.names, "n_links", "n_best", "count_sum"])

    return (cut.select("piece", "docs", "links").join(answers, "piece", "left").select("docs", "links", "rates")
            .mapInArrow(add_up, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
                                "n_links long, n_best long, count_sum long"))
