"""Token files, token alignment and periodic runs against brute-force versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventide.llm import queries, token_alignment, token_files
from eventide.llm.arrays import pieces
from eventide.llm.chunks import tokenizer, word_encoder
from eventide.llm.periodic_runs import periodic_runs, runs
from eventide.session import scratch_dir

SCHEMA = "doc_id long, text string, ids string, runs string, start long"


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    draw = random.Random(11)
    signs = " \n\t a b é日🎉  's.,1<>▁_İ²"
    odd = ["", None, " ", "  ", "a  b  ", "\n\n x", "<|endoftext|> hi <s> a</s>", "▁ a▁b", "it's 's don't've", "\0 a\0",
           "a\u0085b c", "İstanbul naïve STRASSE ß", "x" * 5000, "one two " * 3000]
    made = ["".join(draw.choice(signs) for _ in range(draw.randrange(40))) for _ in range(150)]
    prose = [" ".join(draw.choice(["Token", "naïve,", "of", "日本", "running"]) + "s" * draw.randrange(3) for _ in range(80))
             for _ in range(20)]
    every = odd + made + prose + prose[:5]
    ids = [draw.choice([None, 3, 3, *range(100, 100 + len(every))]) for _ in every]
    return list(zip(ids, every))


def frame(spark, texts):
    """The texts with columns named like the operators' own."""
    return spark.createDataFrame([(i, t, "x", "y", 0) for i, t in texts], SCHEMA).repartition(3)


@pytest.mark.parametrize("numbers", [[], [0], [255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1], list(range(250, 263))])
def test_numbers_survive_packing(numbers):
    control, data = token_files.pack_numbers(np.array(numbers, np.int64))
    assert len(control) == -(-len(numbers) // 4)
    found = token_files.unpack_numbers(np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8), len(numbers))
    assert found.tolist() == numbers


@pytest.fixture
def small_splits(spark):
    """Several small parts, and splits so small that blocks lie across their edges."""
    settings = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "0",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_token_files_hold_every_document_in_order(spark, texts, small_splits):
    path, root = vocabulary("word_bpe_49k.json"), scratch_dir(spark, "token-files")
    token_files.encode_words(frame(spark, texts), path, end_id=1).write.parquet(f"{root}/encoded")
    token_files.write_token_files(spark.read.parquet(f"{root}/encoded"), root, "<u2", block_ids=100)
    assert spark.read.parquet(f"{root}/parts").count() > 1
    found = [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_token_files(spark, root).collect()]
    table = tokenizer(path)
    wanted = [(i, table.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in texts]
    assert Counter((i, tuple(x)) for i, _, x in found) == Counter((i, tuple(x)) for i, x in wanted)
    found.sort(key=lambda r: r[1])
    order = [i for i, _, _ in found]
    assert order == sorted(order, key=lambda i: (i is None, i))
    assert [s for _, s, _ in found] == [0, *np.cumsum([len(x) for _, _, x in found])[:-1].tolist()]


def test_token_files_of_an_empty_table(spark):
    root = scratch_dir(spark, "token-files")
    token_files.encode_words(spark.createDataFrame([], SCHEMA), vocabulary("word_bpe_49k.json"), end_id=1).write.parquet(f"{root}/encoded")
    token_files.write_token_files(spark.read.parquet(f"{root}/encoded"), root)
    assert token_files.read_token_files(spark, root).count() == 0


def test_forgetting_words_changes_no_ids():
    encoder = word_encoder(vocabulary("word_bpe_49k.json"))
    data = np.frombuffer(b"oneTwo,oneTwo", np.uint8)
    first = encoder(data, np.array([0, 3, 7, 10, 13]))
    encoder.remembered = 1
    again = encoder(data, np.array([0, 3, 7, 10, 13]))
    assert [x.tolist() for x in first[0]] == [x.tolist() for x in again[0]]


def test_words_of_every_kind_keep_their_places():
    """Plain words skip the tokenizer's cleaning of texts; the others do not."""
    path = vocabulary("word_bpe_49k.json")
    words = ["running", "Straße", "ÜBER", "12", "naïve", "日本", "it", "Token", ",,", "x", "running"]
    data = np.frombuffer("".join(words).encode(), np.uint8)
    (ids, count), = word_encoder(path)(data, np.cumsum([0, *(len(w.encode()) for w in words)]))
    wanted = [tokenizer(path).encode(w, add_special_tokens=False).ids for w in words]
    assert [x.tolist() for x in np.split(ids, np.cumsum(count)[:-1])] == wanted


def test_a_task_returns_its_memory_when_its_input_ends():
    resident = lambda: int(open("/proc/self/statm").read().split()[1]) * 4096
    held = [np.ones(1 << 14, np.uint8) for _ in range(1 << 13)]
    del held[:-1]
    before = resident()
    assert sum(p.num_rows for p in pieces([pa.record_batch({"text": ["a text"] * 100})])) == 100
    assert before - resident() > 64 << 20


def all_runs(words):
    """Every run by its definition, trying all periods at all places."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            end = i + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            smaller = any(all(words[k] == words[k + p] for k in range(i, end - p)) for p in range(1, period))
            if end - i >= max(6, 4 * period) and not smaller:
                found.append((i, end - i, period))
            i = max(i + 1, end - period)
    return sorted(found)


@pytest.fixture(scope="module")
def looping() -> list[str | None]:
    draw = random.Random(4)
    rows = [None, "", " \n", "a", "a a a a a", "a a a a a a", "la la la la la la x la la la la la la", "a b a b a b a"]
    for _ in range(400):
        words = [str(draw.randrange(draw.choice([2, 3, 9]))) for _ in range(draw.randrange(1, 70))]
        at, period = draw.randrange(len(words)), draw.randrange(1, 9)
        rows.append("  ".join(words[i] if i < at else words[min(at + (i - at) % period, len(words) - 1)] for i in range(len(words))))
    return rows


def test_runs_of_number_sequences(looping):
    for text in looping:
        words = [ord(w[0]) for w in (text or "").split()]
        assert runs(words) == all_runs(words)


def test_a_long_period_is_found():
    draw = random.Random(9)
    words = [draw.randrange(50) for _ in range(2000)]
    assert (7, 9003, 2000) in runs([90, 91, 92, 93, 94, 95, 96] + (words * 5)[:9003] + [99])


def test_periodic_runs_and_collapsed_texts(spark, looping):
    rows = [(i, t) for i, t in enumerate(looping)] + [(None, "b b b b b b"), (3, "b b b b b b")]
    found = periodic_runs(frame(spark, rows)).select("doc_id", "text", "ids", F.col("runs"), "collapsed").collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter(rows)
    for row in found:
        words = (row.text or "").split()
        wanted = all_runs(words)
        dropped = {k for start, length, period in wanted for k in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == wanted
        assert row.collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_run_report_takes_the_longest_run_first_on_ties(spark):
    report = {r.doc_id: r for r in queries.periodic_run_report(frame(spark, [
        (1, "x " + "a b " * 4 + "y " + "c " * 8), (2, "one two"), (3, None)])).collect()}
    assert report[1][1:6] == (2, 1, 8, 2, 4000)
    assert report[1].runs_sha256 == hashlib.sha256(b"1,8,2\n10,8,1\n").hexdigest()
    assert report[1].collapsed_sha256 == hashlib.sha256(b"x a b y c").hexdigest()
    assert report[3][1:6] == (0, None, None, None, None) == report[2][1:6]
    assert report[3].collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def aligned(text, a_table, b_table, a_bytes):
    """Groups and links of one text from the whole text's tokens."""
    if not text:
        return [], [], [], []
    a, b = a_table.encode(" " + text, add_special_tokens=False).ids, b_table.encode(text)
    spelled_a = [a_bytes[i] for i in a]
    spelled_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(b_table.id_to_piece, b)]
    if not b"".join(spelled_a) == b"".join(spelled_b) == (" " + text).encode():
        return [], [], [], []
    ends_a, ends_b = (np.cumsum([len(t) for t in x]).tolist() for x in (spelled_a, spelled_b))
    groups, links, i, j = [], [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        x, y = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append(",".join(map(str, a[i:x])) + "|" + ",".join(map(str, b[j:y])))
        links.append((a[x - 1], b[y - 1]))
        i, j = x, y
    return a, b, groups, links


@pytest.fixture(scope="module")
def alignments(texts) -> list[tuple]:
    import sentencepiece
    a = tokenizer(vocabulary("byte_bpe_50k.json"))
    b = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    from tokenizers.decoders import ByteLevel
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    codes = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in shown)}
    assert ByteLevel().decode(["ĠÃ©"]) == " é" == bytes(codes[c] for c in "ĠÃ©").decode()
    a_bytes = {i: bytes(codes[c] for c in t) for t, i in a.get_vocab().items() if i != 50256}
    return [aligned(t, a, b, a_bytes) for _, t in texts]


def test_common_ends_for_every_share():
    draw = np.random.default_rng(2)
    for size_a, size_b in ((0, 0), (0, 5), (7, 0), (1, 1), (50, 80), (300, 40)):
        a, b = (np.flatnonzero(draw.random(400) < n / 400) for n in (size_a, size_b))
        for share in (1, 2, 7, 1000):
            i, j = token_alignment.common_ends(a, b, share)
            assert a[i].tolist() == b[j].tolist() == np.intersect1d(a, b).tolist()


def test_alignment_slice_by_slice(texts, alignments, monkeypatch):
    monkeypatch.setattr(token_alignment, "SLICE", 50)
    align = token_alignment.aligner(vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    n_a, n_b, groups, written, a, b = align(pa.array([t for _, t in texts]))
    for row, wanted in zip(zip(n_a, n_b, groups, written), alignments):
        assert row[:3] == tuple(map(len, wanted[:3]))
        assert (row[3].hexdigest() if row[3] else "") == (hashlib.sha256(";".join(wanted[2]).encode()).hexdigest() if wanted[2] else "")
    assert list(zip(a.tolist(), b.tolist())) == [x for w in alignments for x in w[3]]


def test_alignment_counts(spark, texts, alignments):
    count = Counter(x for w in alignments for x in w[3])
    highest = {}
    for (_, b), n in count.items():
        highest[b] = max(n, highest.get(b, 0))
    wanted = Counter(
        (i, len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "", len(links),
         sum(count[x] == highest[x[1]] for x in links), sum(count[x] for x in links))
        for (i, _), (a, b, groups, links) in zip(texts, alignments))
    paths = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    found = token_alignment.align_tokens(frame(spark, texts), *paths, scratch_dir(spark, "alignment"))
    assert Counter(map(tuple, found.collect())) == wanted
    empty = token_alignment.align_tokens(spark.createDataFrame([], SCHEMA), *paths, scratch_dir(spark, "alignment"))
    assert empty.count() == 0
