"""The corpus operators against brute-force versions, exact round trips and held-out labels.

All texts are made up for the tests, odd rows included: nulls, empty and repeated
rows, equal ids, and columns named like the operators' own.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventide.llm import (
    contamination, fertility, jaccard_join, language_centroids, maxent_lm, page_blocks, passage_quality,
    piece_encoding, substring_dedup, window_dedup,
)
from eventide.llm.arrays import pieces
from eventide.llm.components import connected_components
from eventide.llm.coverage import keyed_texts
from eventide.llm.repeats import find_repeats
from eventide.llm.substring_dedup import suffix_rounds

LAST = 2**63
SCHEMA = "doc_id long, text string, lang string, source string, score double, bucket string"


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    draw = random.Random(5)
    words = ["Der", "und", "über", "Straße", "the", "of", "and", "naïve", "日本", "x", "running", "Token"]
    prose = lambda n: " ".join(draw.choice(words) + str(draw.randrange(40)) for _ in range(n))
    shared = prose(60)
    rows = [(i, prose(draw.randrange(1, 90))) for i in range(40)]
    rows += [(100 + i, prose(8) + " " + shared + "\n" + prose(3)) for i in range(12)]
    base = shared.split() * 2
    for i in range(12):
        edited = list(base)
        edited[draw.randrange(len(edited))] = f"edit{i}"
        rows.append((200 + i, " ".join(edited)))
    rows += [(300, None), (301, ""), (302, " \t\n"), (303, "one"), (304, "one"), (305, "a a a a " * 200), (7, rows[7][1]),
             (7, shared), (None, shared), (None, None), (306, "z" * 3000), (307, rows[3][1]), (308, shared.upper())]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "de" if i and i % 2 else None, "s", 1.0, "b") for i, t in texts], SCHEMA).repartition(3)


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def least_owner(rows, units):
    first = {}
    for i, text in rows:
        for u in units(text):
            first[u] = min(first.get(u, LAST), LAST if i is None else i)
    return first


def test_windows_of_earlier_documents_go(docs, texts):
    grams = lambda t: [tuple(spaced(t)[k:k + 13]) for k in range(len(spaced(t)) - 12)]
    first, expected = least_owner(texts, grams), []
    for i, t in texts:
        cut = {k + j for k, g in enumerate(grams(t)) if first[g] < (LAST if i is None else i) for j in range(13)}
        kept = [w for k, w in enumerate(spaced(t)) if k not in cut]
        expected.append((i, len(spaced(t)), len(cut), sha(" ".join(kept).encode())))
    found = window_dedup.remove_repeated_windows(docs)
    assert rows_of(found, "doc_id", "n_words", "n_removed", "kept_sha256") == sorted(expected, key=repr)


def test_strings_of_earlier_documents_go(docs, texts):
    raw = lambda t: (t or "").encode()
    grams = lambda t: [raw(t)[k:k + 50] for k in range(len(raw(t)) - 49)]
    first, expected = least_owner(texts, grams), []
    for i, t in texts:
        cut = bytearray(len(raw(t)))
        for k, g in enumerate(grams(t)):
            if first[g] < (LAST if i is None else i):
                cut[k:k + 50] = b"\1" * 50
        kept = bytes(b for b, c in zip(raw(t), cut) if not c)
        expected.append((i, len(raw(t)), sum(cut), len(re.findall(b"\1+", bytes(cut))), sha(kept)))
    found = substring_dedup.remove_repeated_strings(docs)
    assert rows_of(found, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == sorted(expected, key=repr)


def test_strings_around_a_frequent_line_spread_over_groups(spark):
    draw = random.Random(8)
    prose = lambda n: "".join(draw.choice("abcdefghij ") for _ in range(n))
    line = prose(60)
    rows = [(i, prose(60) + line + prose(60)) for i in range(200)]
    docs = keyed_texts(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), "doc_id", "text")
    entries = lambda frequent: (substring_dedup.shared_strings(docs, 50, 1000, find_repeats(
        docs.select("text"), lambda part: (a := substring_dedup.Anchored(part.column(0), 50)).grams[a.anchor], 10_000), frequent)
        .where("content is not null").groupBy("bucket").agg({"n": "sum"}).agg({"sum(n)": "max"}).first()[0])
    assert entries(10**6) >= 100
    assert entries(50) < 50
    cuts = lambda frequent: {(r.order, r.begins) for r in substring_dedup.repeated_strings(docs, 50, frequent).collect()}
    found = cuts(50)
    assert len(found) == 199 and found == cuts(10**6)


def test_strings_of_many_pieces_share_their_rows(spark, monkeypatch):
    """However many groups there are, a task sends about one row to each for all its pieces."""
    monkeypatch.setattr(substring_dedup, "PIECE_BYTES", 1 << 12)
    line = " ".join(f"word{i}" for i in range(200))
    docs = keyed_texts(spark.createDataFrame([(i, f"{i} {line} {i}") for i in range(60)], "doc_id long, text string").coalesce(1), "doc_id", "text")
    repeats = find_repeats(docs.select("text"), lambda part: (lambda a: a.grams[a.anchor])(substring_dedup.Anchored(part.column(0), 50)), 10_000)
    sent = substring_dedup.shared_strings(docs, 50, 10, repeats).where("content is not null")
    assert sent.count() <= 10


def test_suffix_rounds_keep_order_and_common_prefixes():
    draw = np.random.default_rng(1)
    table = draw.integers(97, 99, (9, 30)).astype(np.uint8)
    for place, (order, common) in zip(range(8, -1, -1), suffix_rounds(table[::-1], 30)):
        suffixes = [bytes(table[place:, k]) for k in order]
        assert suffixes == sorted(suffixes)
        for a, b, n in zip(suffixes, suffixes[1:], common[1:]):
            assert n == next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))


def test_anchors_of_long_texts_are_the_least_fingerprints():
    """Also where the blocks of strings that are looked at together meet."""
    draw = random.Random(3)
    rows = ["".join(draw.choice("abcdefgh ") for _ in range(n)) for n in (substring_dedup.BLOCK + 500, 20, 0, 49, 50, 3000)]
    found = substring_dedup.Anchored(pa.array(rows), 50)
    upper, at = found.grams >> np.uint64(32), 0
    strings = [(k, doc, k + int(upper[k:k + 35].argmin()))
               for doc, (a, b) in enumerate(zip(found.edges, found.edges[1:])) for k in range(a, b - 49)]
    assert strings == [(b + k, d, a) for b, n, d, a in zip(found.begin, found.strings, found.doc, found.anchor) for k in range(n)]


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = []
    for _, t in texts:
        w = spaced(lower(t))
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {}
    for (i, _), g in zip(texts, group):
        if i is not None:
            least[g] = min(i, least.get(g, i))
    expected = [(i, len(s), least.get(g)) for (i, _), s, g in zip(texts, sets, group)]
    assert rows_of(jaccard_join.near_duplicates(docs), "doc_id", "n_shingles", "component_id") == sorted(expected, key=repr)


def test_texts_that_are_not_similar_enough_do_not_all_meet(spark, monkeypatch):
    """Many versions of one text, half of them too different to link with anything."""
    met, matches = [], jaccard_join._matches
    monkeypatch.setattr(jaccard_join, "_matches", lambda *a: met.append(matches(*a)) or met[-1])
    rows = []
    for i in range(120):
        words = [f"word{k}" for k in range(150)]
        for k in range(5 if i % 2 else 1):
            words[10 + 30 * k - k * (i % 7)] = f"own{i}x{k}"
        rows.append((i, " ".join(words)))
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.component_id) for r in found.collect()} == {(i, i if i % 2 else 0) for i in range(120)}
    assert met[0].count() < 120


def test_components_of_long_paths(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (50, 50)], "a long, b long")
    found = dict(connected_components(links).collect())
    assert found == {**{i: 0 for i in range(41)}, 99: 99, 100: 99}


def test_benchmark_passages_are_found(spark, docs, texts):
    shared = next(t for i, t in texts if i == 100).split()[8:68]
    items = [(1, " ".join(shared[5:30])), (2, "One!"), (3, None), (4, "nothing of this kind"), (5, " ".join(shared[:9])), (2, "One!")]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    expected = []
    for i, t in texts:
        w, hit, found = words(t), set(), set()
        for item, text in items:
            q = words(text)
            n = min(10, len(q))
            for window in {tuple(q[k:k + n]) for k in range(len(q) - n + 1)} if n else ():
                for k in range(len(w) - n + 1):
                    if tuple(w[k:k + n]) == window:
                        hit |= set(range(k, k + n))
                        found.add(str(item))
        expected.append((i, len(w), len(hit), len(found), sha(",".join(sorted(found)).encode()), bool(hit)))
    report = contamination.contamination_report(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert rows_of(report, *report.columns[:6]) == sorted(expected, key=repr)


def test_proximity_allows_a_missing_place(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h"), (2, "a b x c d e f g h"), (3, "h g f e d c b a")], "doc_id long, text string")
    tests = spark.createDataFrame([(9, "a b c d e f g h")], "item_id long, text string")
    found = {r["id"]: (r["items"], r["near_items"]) for r in contamination.find_phrases(
        contamination.build_index(docs), tests, slop=1).collect()}
    assert found == {"1": (["9"], ["9"]), "2": ([], ["9"]), "3": ([], [])}


def test_tokens_equal_the_library_and_decode(spark, docs, texts):
    import sentencepiece
    model = piece_encoding.read_vocabulary()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    odd = ["", " ", "  two  spaces ", "a" * 500, "tab\tnew\n\nline", "😀 日本語", "<s> <0x0A> </s>"]
    all_texts = [t or "" for _, t in texts] + odd
    vocabulary = piece_encoding.Vocabulary(model)
    ids, edges = vocabulary.encode(all_texts)
    for t, a, b in zip(all_texts, edges[:-1], edges[1:]):
        assert ids[a:b].tolist() == library.encode(t)
        assert vocabulary.decode(ids[a:b]) == t.encode()
    assert all(r.restored for r in piece_encoding.encode_texts(docs, model).collect())


def test_encoding_new_words_takes_bounded_memory():
    draw = random.Random(4)
    rows = [" ".join("".join(draw.choices("abcdefghij", k=8)) for _ in range(300)) for _ in range(1000)]
    vocabulary = piece_encoding.Vocabulary(piece_encoding.read_vocabulary())
    tracemalloc.start()
    for part in pieces([pa.record_batch({"text": rows})], size=piece_encoding.ENCODED_BYTES):
        vocabulary.encode(part.column(0).to_pylist())
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 150 << 20


def test_unigram_scores_are_exact_and_training_helps(docs, texts):
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    tokens = lambda t: [*spaced(lower(t)), ""]
    count = Counter(w for i, t in texts if not held(i) for w in tokens(t))
    total, distinct = sum(count.values()), len(count)
    expected = sorted(((i, held(i), len(tokens(t)), sum(count[w] > 0 for w in tokens(t)), total,
                        round(sum(math.log10((count[w] + 1) / (total + distinct + 1)) for w in tokens(t)), 6)) for i, t in texts), key=repr)
    found = maxent_lm.score_texts(docs).collect()
    assert sorted((*tuple(r)[:5], round(r.base_score, 6)) for r in found if r.doc_id is not None) == sorted(
        e for e in expected if e[0] is not None)
    assert sum(r.score for r in found) > sum(r.base_score for r in found)


def test_rare_words_matter_as_context_and_as_answer():
    texts = pa.array(["seldom apple", "unusual pear", "apple seldom", "pear unusual"] * 400)
    hashes, edges = maxent_lm.tokens(texts)
    of = lambda text: maxent_lm.tokens(pa.array([text]))
    frequent = np.array([of(w)[0][0] for w in ("apple", "pear")])
    words, counts = np.unique(hashes, return_counts=True)
    group = maxent_lm.word_groups(words)
    model = maxent_lm.MaxEnt(frequent, np.full(2, 800.0), np.bincount(group, counts, maxent_lm.MEMBERS),
                             np.bincount(group, minlength=maxent_lm.MEMBERS))
    grown = [np.zeros((maxent_lm.ROWS, n + 1), np.float32) for n in (maxent_lm.CLASSES, maxent_lm.MEMBERS)]
    model.gradients(hashes, edges, grown)
    for weights, g in zip((model.classes, model.members), grown):
        weights[:maxent_lm.ROWS] -= g[:, :-1] / (g[:, -1:] + 1)
    score = lambda text: model.score(*of(text))[0][0]
    assert score("seldom apple") > score("seldom pear") + 0.1
    assert score("unusual pear") > score("unusual apple") + 0.1
    assert score("apple seldom") > score("pear seldom") + 0.1


def test_documents_pass_through_many_groups(spark):
    texts = keyed_texts(spark.range(400).selectExpr("id as doc_id", "concat('text ', id) as text").repartition(16),
                        "doc_id", "text", F.lit(False).alias("held_out"))
    merged = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merged, "false")
    try:
        counted = maxent_lm.count_words(texts, 16 * maxent_lm.GROUP_BYTES)
        files = counted.where("kind = 0").groupBy(F.input_file_name()).agg(F.sum("n").alias("n")).collect()
    finally:
        spark.conf.unset(merged)
    assert sum(r.n for r in files) == 400
    assert max(r.n for r in files) < 400


def test_base_counts_of_quality_rules(docs, texts):
    expected = []
    for i, t in texts:
        w = spaced(t)
        grams = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        repeated = {k + j for k in range(len(w) - 4) if grams[tuple(w[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in (t or "").split("\n") if spaced(x)]
        expected.append((i, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)),
                         len(repeated), len(w) < 10 or 100 * len(repeated) > 20 * len(w)))
    found = fertility.quality_rules(docs, piece_encoding.read_vocabulary())
    assert rows_of(found, *found.columns[:7]) == sorted(expected, key=repr)
    assert not any(r.kept and r.base_failed for r in found.collect())


def test_held_out_languages_and_quality(spark, mid_dir):
    docs, labels = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "labels"))
    truth = {r.doc_id: r.lang for r in docs.collect()}
    found = [r for r in language_centroids.predicted_languages(docs).collect() if r.held_out]
    assert np.mean([truth[r.doc_id] == r.lang_pred for r in found]) > 0.97
    truth = {r.doc_id: r.quality for r in labels.collect()}
    found = [r for r in passage_quality.quality_scores(docs, labels).collect() if r.held_out and r.doc_id in truth]
    assert np.mean([truth[r.doc_id] == r.predicted for r in found]) > 0.93


def test_languages_without_a_centroid_are_rejected(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("text", "lang").dropna().collect()
    for absent in ("de", "en", "es", "fr"):
        model = language_centroids.Centroids([(r.text, r.lang) for r in docs[::2] if r.lang != absent])
        _, cosine, least = model.predict([r.text for r in docs[1::2]])
        foreign = np.array([r.lang == absent for r in docs[1::2]])
        assert (cosine < least)[foreign].mean() > 0.9
        assert (cosine < least)[~foreign].mean() < 0.01


def test_main_text_leaves_out_what_surrounds_it(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    model = page_blocks.fit(pages)
    page = ('<html><body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>First\n  <b>bold</b> line.<p>Second line of the text.'
            '<script>var a = "<p>no</p>"</script></article><footer>Imprint</footer></body></html>')
    assert model.main_texts([page, None, ""]) == ["A & B First bold line. Second line of the text.", "", ""]


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    tests = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    model = piece_encoding.read_vocabulary()
    for found in (window_dedup.remove_repeated_windows(none), substring_dedup.remove_repeated_strings(none),
                  jaccard_join.near_duplicates(none), contamination.contamination_report(none, tests),
                  language_centroids.predicted_languages(none), passage_quality.quality_scores(none, labels),
                  piece_encoding.encode_texts(none, model), fertility.quality_rules(none, model),
                  maxent_lm.score_texts(none), page_blocks.main_texts(pages)):
        assert found.collect() == []


def test_every_word_of_a_block_counts():
    words = [f"w{i}" for i in range(60)]
    usual = page_blocks.describe([(" ".join(words), ["p"], 0.0)])
    for at in range(60):
        other = page_blocks.describe([(" ".join([*words[:at], *["another"] * 5, *words[at + 5:]][:60]), ["p"], 0.0)])
        assert (usual != other).any()


def test_blocks_of_pages_with_optional_tags_left_out():
    page = "<html><head><title>Site</title><meta charset=utf-8><div><p>First <ruby>ka<rt>n</rt></ruby>ji</p><p>Se<button>con</button>d</p></div>"
    assert [text for text, _, _ in page_blocks.blocks(page)] == ["First kanji", "Second"]
    assert page_blocks.blocks(page) == page_blocks.blocks(page.replace("<div>", "</head><div>"))


def test_signs_and_numbers_are_no_letters():
    model = language_centroids.Centroids([("the cat and the dog", "en"), ("der Hund und die Katze", "de")])
    found, score, _ = model.predict(["\u00bd \u00b2 \u2460 12 _", "", None, "1 the"])
    assert found == ["und", "und", "und", "en"] and score[:3].tolist() == [0, 0, 0]
