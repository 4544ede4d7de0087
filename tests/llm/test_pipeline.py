"""The stages of the corpus pipeline on rows without an id or with equal ids; all texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(10**6)}" for _ in range(words))


def _table(spark, rows):
    return spark.createDataFrame([(i, t, None, source, len(t)) for i, t, source in rows], SCHEMA).repartition(3)


def _found(df):
    return sorted(((r.doc_id, r.text, r.source) for r in df.collect()), key=repr)


def test_only_near_copies_go(spark):
    copied = _prose(1)
    rows = [(None, _prose(2), "a"), (None, _prose(3), None), (7, _prose(4), "a"), (7, _prose(5), "a"),
            (9, copied, "a"), (8, copied + " end", "a"), (None, copied, "a"), (None, _prose(6), "b"), (None, _prose(6), "b")]
    kept = corpus_pipeline.one_of_each_group(spark, _table(spark, rows), "")
    assert _found(kept) == sorted([*rows[:4], rows[5], rows[7]], key=repr)


def test_later_stages_judge_each_row_by_its_own_text(spark, tmp_path):
    shared, passage = _prose(10, 20), _prose(11, 20)
    rows = [(1, _prose(12) + " " + shared, "a"), (None, shared + " " + _prose(13), "a"), (None, _prose(14), "a"),
            (5, _prose(15), "a"), (5, _prose(16) + " " + passage, "a"), (None, passage + " " + _prose(17), "a")]
    docs = _table(spark, rows)
    found = _found(corpus_pipeline.without_repeated_strings(spark, docs, ""))
    assert len(found) == len(rows)
    assert [t for _, t, _ in found if shared in t] == [rows[0][1]]
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert _found(corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path))) == sorted(rows[:4], key=repr)
