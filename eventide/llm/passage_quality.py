"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages with one label. Every passage is encoded from its
hashed byte pairs; gated attention weighs the passages, and the weighted sum of their
codes is scored. The weights are learned from the documents' labels alone, so a few
bad passages can decide about a long document.
"""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.arrays import ranges, text_bytes
from eventide.llm.columns import add_text_columns
from eventide.llm.sampling import remainder

PASSAGE = 512
PLACES = 512
_KINDS = np.arange(256, dtype=np.uint32)
_KINDS[48:58], _KINDS[128:] = 48, 128
"""Digits count as one character, and so do non-ASCII bytes."""


def passages(texts) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of all passages of PASSAGE bytes, and where each text's begin, with the end."""
    data, edges = text_bytes(texts)
    size = np.diff(edges)
    count = np.maximum(1, -(-size // PASSAGE))
    begins = np.append(0, np.cumsum(count))
    number = np.repeat(begins[:-1], size) + ranges(np.zeros(len(size), int), size) // PASSAGE
    kinds = _KINDS[data]
    pairs = (((kinds[:-1] << np.uint32(8) | kinds[1:]) * np.uint32(2654435761)) >> np.uint32(23)).astype(np.int64)
    found = np.bincount(number[:-1] * PLACES + pairs, minlength=begins[-1] * PLACES).reshape(-1, PLACES)
    found = np.sqrt(found.astype(np.float32))
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9), begins


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Passage encoder, gated attention and document score, with numpy gradients."""

    def __init__(self, width: int = 32, gates: int = 16):
        draw = np.random.default_rng(1)
        shapes = {"encode": (PLACES, width), "shift": (width,), "tanh": (width, gates), "gate": (width, gates),
                  "weigh": (gates,), "score": (width,), "bias": (1,)}
        self.w = {k: (draw.normal(size=s) * (0 if k in ("shift", "bias") else 1 / np.sqrt(s[0]))).astype(np.float32)
                  for k, s in shapes.items()}
        self.w["encode"] *= 4

    def forward(self, x: np.ndarray, begins: np.ndarray) -> dict:
        w, doc = self.w, np.repeat(np.arange(len(begins) - 1), np.diff(begins))
        code = np.tanh(x @ w["encode"] + w["shift"])
        t, g = np.tanh(code @ w["tanh"]), _sigmoid(code @ w["gate"])
        weight = (t * g) @ w["weigh"]
        weight = np.exp(weight - np.maximum.reduceat(weight, begins[:-1])[doc])
        weight /= np.add.reduceat(weight, begins[:-1])[doc]
        bag = np.add.reduceat(code * weight[:, None], begins[:-1])
        return {"x": x, "doc": doc, "code": code, "t": t, "g": g, "a": weight, "bag": bag,
                "score": _sigmoid(bag @ w["score"] + w["bias"])}

    def gradients(self, f: dict, labels: np.ndarray, begins: np.ndarray) -> dict:
        w, doc = self.w, f["doc"]
        error = ((f["score"] - labels) / len(labels)).astype(np.float32)
        d_bag = error[:, None] * w["score"]
        d_a = (f["code"] * d_bag[doc]).sum(axis=1)
        d_e = f["a"] * (d_a - np.add.reduceat(f["a"] * d_a, begins[:-1])[doc])
        d_t = d_e[:, None] * w["weigh"] * f["g"] * (1 - f["t"] ** 2)
        d_g = d_e[:, None] * w["weigh"] * f["t"] * f["g"] * (1 - f["g"])
        d_code = (f["a"][:, None] * d_bag[doc] + d_t @ w["tanh"].T + d_g @ w["gate"].T) * (1 - f["code"] ** 2)
        return {"encode": f["x"].T @ d_code, "shift": d_code.sum(axis=0), "tanh": f["code"].T @ d_t,
                "gate": f["code"].T @ d_g, "weigh": d_e @ (f["t"] * f["g"]), "score": error @ f["bag"], "bias": error.sum(keepdims=True)}

    def fit(self, x: np.ndarray, begins: np.ndarray, labels: np.ndarray, epochs: int = 30, batch: int = 64) -> AttentionModel:
        draw, step = np.random.default_rng(2), 0
        first, second = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        for _ in range(epochs):
            order = draw.permutation(len(labels))
            for i in range(0, len(order), batch):
                docs = order[i:i + batch]
                size = begins[docs + 1] - begins[docs]
                own = np.append(0, np.cumsum(size))
                grown = self.gradients(self.forward(x[ranges(begins[docs], size)], own), labels[docs], own)
                step += 1
                for k, g in grown.items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g * g - second[k])
                    self.w[k] -= 0.003 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        return self


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 1500) -> AttentionModel:
    """A model from the texts of at most ``per_label`` ids of each quality label.

    The ids are chosen from ``labels`` (doc_id, quality) alone, the same ones each time;
    only their texts are then read from ``docs``, and nothing else of it moves.
    """
    import pyarrow as pa
    known = labels.select("doc_id", "quality").dropna().distinct()
    chosen = functools.reduce(DataFrame.unionAll, (
        known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for q in (0, 1)))
    sample = [(r.text, r.quality) for r in docs.join(F.broadcast(chosen), "doc_id").select("text", "quality").dropna()
              .orderBy("text", "quality").toLocalIterator()]
    model = AttentionModel()
    if sample:
        x, begins = passages(pa.array([t for t, _ in sample], pa.string()))
        model.fit(x, begins, np.array([float(q) for _, q in sample], np.float32))
    return model


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row: doc_id, held_out, score (0 to 1, likelier good) and predicted (1 from 0.5).

    Documents with remainder 1 of 3 are held out of the fit. A null or empty text is one
    empty passage and gets that passage's score.
    """
    held_out = remainder("doc_id", 3) == 1
    docs = docs.select("doc_id", "text")
    model = fit(docs, labels.where(~held_out))

    def start():
        def score(texts):
            parts = []
            for i in range(0, len(texts), 1000):
                x, begins = passages(texts.slice(i, 1000))
                parts.append(model.forward(x, begins)["score"].astype(float))
            scores = np.concatenate(parts)
            return scores, (scores >= 0.5).astype(np.int32)
        return score

    return (add_text_columns(docs, "text", "score double, predicted int", start)
            .select("doc_id", held_out.alias("held_out"), "score", "predicted"))
