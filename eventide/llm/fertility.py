"""Quality rules from how well public vocabularies fit a text.

Well-formed prose of a language takes few tokens for its length, hardly any single
bytes, and spreads its tokens evenly. The corpus itself tells what is usual for each
language: a text outside wide bands around the quartiles of its language is rejected.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.arrays import SPACED, Words, text_bytes
from eventide.llm.columns import add_text_columns
from eventide.session import scratch_dir

SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
MEASURES = ("chars_per_token", "byte_share", "entropy")
LEAST_TOKENS = 50
"""Shorter texts have no steady measures; only the base rules apply to them."""


def base_counts(texts) -> list[np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text."""
    data, edges = text_bytes(texts)
    words = Words(texts, SPACED)
    per_text = lambda flags: np.diff(np.append(0, np.cumsum(flags))[edges])
    separators = np.isin(data, np.frombuffer(b"\t\n\v\f\r ", np.uint8))
    begin, windows = words.windows(5, words.hashes())
    doc = np.searchsorted(words.ends, begin, "right")
    by = np.lexsort((windows, doc))
    same = np.append(False, (windows[by][1:] == windows[by][:-1]) & (doc[by][1:] == doc[by][:-1]))
    twice = np.sort(begin[by][same | np.append(same[1:], False)])
    steps = np.zeros(len(words) + 6, np.int32)
    np.add.at(steps, twice, 1)
    np.add.at(steps, twice + 5, -1)
    repeated = np.append(0, np.cumsum(np.cumsum(steps)[:len(words)] > 0))
    dup_lines = []
    for text in texts.to_pylist():
        lines = [x for x in (text or "").encode().split(b"\n") if x.strip(b" \t\n\r\v\f")]
        dup_lines.append(len(lines) - len(set(lines)))
    return [words.ends - words.starts, per_text((data & 0xC0 != 0x80) & ~separators), per_text(np.isin(data, SYMBOLS)),
            np.array(dup_lines, np.int64), repeated[words.ends] - repeated[words.starts]]


def measure(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``docs`` with base counts, n_tokens, characters per token, share of single-byte
    tokens and token entropy (0 to 1: all tokens equal, all different)."""
    def start():
        import sentencepiece
        encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        single = np.array([encoder.is_byte(i) for i in range(encoder.get_piece_size())])
        single[encoder.piece_to_id("<0x0A>")] = False
        known: dict[str, list[int]] = {}

        def tokens(words):
            new = list({w for w in words if w not in known})
            if len(known) + len(new) > 200_000:
                known.clear()
                new = list(set(words))
            known.update(zip(new, encoder.encode(new, num_threads=1)))
            return np.array([i for w in words for i in known[w]])

        def score(texts):
            found = np.zeros((4, len(texts)))
            for k, t in enumerate(texts.to_pylist()):
                words = (t or "").split()
                if words:
                    ids = tokens(words)
                    count = np.unique(ids, return_counts=True)[1] / len(ids)
                    found[:, k] = (len(ids), sum(map(len, words)) / len(ids), single[ids].mean(),
                                   -(count * np.log(count)).sum() / np.log(max(len(ids), 2)))
            return [*base_counts(texts), found[0].astype(np.int64), *found[1:]]
        return score

    return add_text_columns(docs, text, "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                            "n_tokens long, chars_per_token double, byte_share double, entropy double", start)


def quality_rules(docs: DataFrame, model: bytes, width: float = 4.0) -> DataFrame:
    """Per row: doc_id, the base counts, base_failed, kept and the tokeniser's measures.

    A text fails the base rules with fewer than 10 words or with more than a fifth of
    its words in repeated 5-word windows. Of the others, it is rejected if a measure
    lies more than ``width`` quartile ranges outside its language's quartiles. Quartiles
    come from all documents that pass the base rules; a missing language counts as one.
    Null texts have no words and fail.
    """
    path = scratch_dir(docs.sparkSession, "fertility")
    scored = (measure(docs.select("doc_id", "lang", "text"), model).drop("text")
              .withColumn("lang", F.coalesce("lang", F.lit("")))
              .withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")))
    scored.write.parquet(path)
    scored = docs.sparkSession.read.schema(scored.schema).parquet(path)
    steady = ~F.col("base_failed") & (F.col("n_tokens") >= LEAST_TOKENS)
    bands = scored.where(steady).groupBy("lang").agg(*(
        F.percentile_approx(m, [0.25, 0.75], 1000).alias(f"{m}_band") for m in MEASURES))
    outside = F.lit(False)
    for m in MEASURES:
        low, high = F.col(f"{m}_band")[0], F.col(f"{m}_band")[1]
        room = width * F.greatest(high - low, F.lit(0.01))
        outside |= (F.col(m) < low - room) | (F.col(m) > high + room)
    return scored.join(bands, "lang", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~(steady & F.coalesce(outside, F.lit(False)))).alias("kept"), "n_tokens", *MEASURES)
