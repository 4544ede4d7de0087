"""Language identification by the nearest of several centroids for each language.

A text becomes a TF-IDF vector of its letters' byte pairs and triples, hashed to a
fixed number of places and scaled to length 1. Each language has a few centroids,
found by clustering its training vectors by cosine. A text takes the language of the
centroid with the greatest cosine, and is rejected if it lies much farther from it than
the centroid's own training texts of such a length do.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.columns import add_text_columns
from eventide.llm.sampling import labelled_sample, remainder

PLACES = 4096
UNKNOWN = "und"
FARTHEST, ROOM = 0.01, 0.7
"""Share of the training texts that count as far off, and what part of their cosine is still enough."""
_LETTERS = bytes(b if chr(b).isalpha() and b < 128 or b > 127 else 32 for b in range(256))


def _hashed(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint32(2654435761)) >> np.uint32(20)


def ngram_counts(texts: list[str | None]) -> np.ndarray:
    """Hashed counts of byte pairs and triples in lower-case text, one row for each text."""
    lowered = [b"  " + (t or "").lower().encode().translate(_LETTERS) + b"  " for t in texts]
    data = np.frombuffer(b"".join(lowered), np.uint8).astype(np.uint32)
    row = np.repeat(np.arange(len(texts)) * PLACES, [len(t) for t in lowered])[:-2]
    pairs = data[:-1] << np.uint32(8) | data[1:]
    triples = pairs[:-1] << np.uint32(8) | data[2:]
    blank = pairs[:-1] == 0x2020
    counts = np.bincount((row + _hashed(triples))[~blank], minlength=len(texts) * PLACES)
    counts += np.bincount((row + _hashed(pairs[:-1] | np.uint32(1 << 24)))[~blank], minlength=len(texts) * PLACES)
    return counts.reshape(len(texts), PLACES).astype(np.float32)


class Centroids:
    """A fitted classifier."""

    def __init__(self, sample: list[tuple[str, str]], clusters: int = 3, rounds: int = 10):
        counts = np.concatenate([ngram_counts([t for t, _ in sample[i:i + 256]]) for i in range(0, len(sample), 256)]
                                or [np.zeros((0, PLACES), np.float32)])
        self.rarity = np.log((1 + len(sample)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        vectors, labels = self.vectors(counts), np.array([lang for _, lang in sample])
        self.languages, self.centroids, sums = [], [], []
        for lang in sorted(set(labels.tolist())):
            own = vectors[labels == lang]
            centers = own[np.linspace(0, len(own) - 1, min(clusters, len(own))).astype(int)]
            for _ in range(rounds):
                nearest = (own @ centers.T).argmax(axis=1)
                centers = np.stack([own[nearest == k].sum(axis=0) if (nearest == k).any() else centers[k]
                                    for k in range(len(centers))])
                norms = np.linalg.norm(centers, axis=1)
                centers /= np.maximum(norms[:, None], 1e-9)
            sums.append(norms)
            self.languages += [lang] * len(centers)
            self.centroids.append(centers)
        self.centroids = np.concatenate(self.centroids) if self.centroids else np.zeros((0, PLACES), np.float32)
        if self.languages:
            self._learn_distances(counts, vectors, labels, np.concatenate(sums))

    def _learn_distances(self, counts: np.ndarray, vectors: np.ndarray, labels: np.ndarray, sums: np.ndarray) -> None:
        """The usual cosine by length, and the least part of it for each centroid.

        Each text is compared with its centroid as it would be without that text; ``sums``
        has the length of each centroid's sum of vectors. Texts that are a centroid alone
        tell nothing.
        A centroid with few texts may have seen none that lie far off, so none asks for
        more than the texts of all centroids do.
        """
        cosine = np.where(np.array(self.languages) == labels[:, None], vectors @ self.centroids.T, -1)
        nearest, cosine = cosine.argmax(axis=1), cosine.max(axis=1)
        total = sums[nearest]
        rest = np.sqrt(np.maximum(total * total - 2 * total * cosine + 1, 0))
        judged = rest > 0.1
        cosine = np.where(judged, (total * cosine - 1) / np.maximum(rest, 0.1), 0)
        if judged.any():
            counts, nearest, cosine = counts[judged], nearest[judged], cosine[judged]
        length = self._length(counts)
        steps = np.unique(length.astype(int))
        self.lengths = np.array([np.median(length[length.astype(int) == k]) for k in steps])
        self.usual = np.array([np.median(cosine[length.astype(int) == k]) for k in steps])
        part = cosine / np.maximum(self._usual(counts), 1e-9)
        low = np.quantile(part, FARTHEST)
        self.least = ROOM * np.array([min(low, np.quantile(part[nearest == k], FARTHEST)) if (nearest == k).any() else low
                                      for k in range(len(self.centroids))])

    @staticmethod
    def _length(counts: np.ndarray) -> np.ndarray:
        return np.log2(counts.sum(axis=1) + 1)

    def _usual(self, counts: np.ndarray) -> np.ndarray:
        return np.interp(self._length(counts), self.lengths, self.usual)

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.log1p(counts) * self.rarity
        return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language and cosine of each text, and the least cosine that its centroid asks for.

        Without letters or training data these are "und", 0 and 1.
        """
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts))
        counts = ngram_counts(texts)
        cosine = self.vectors(counts) @ self.centroids.T
        best = cosine.argmax(axis=1)
        known = [any(map(str.isalpha, t or "")) for t in texts]
        return ([self.languages[b] if k else UNKNOWN for b, k in zip(best, known)],
                np.where(known, np.clip(cosine.max(axis=1), 0, 1), 0).astype(float),
                np.where(known, self.least[best] * self._usual(counts), 1))


def fit(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
        per_language: int = 1000) -> Centroids:
    """Centroids from at most ``per_language`` labelled documents of each language."""
    return Centroids(labelled_sample(docs, doc_id, text, lang, per_language))


def identify(docs: DataFrame, model: Centroids, text: str = "text", least_cosine: float = 0.05) -> DataFrame:
    """``docs`` with lang_pred, score (the cosine) and rejected.

    Null texts and texts without a letter get "und", score 0, and are rejected; so are
    texts whose best cosine is below ``least_cosine`` or below what the centroid asks of a
    text of that length, though these keep their nearest language. Ties go to the language that sorts first.
    """
    def start():
        def score(texts):
            texts = texts.to_pylist()
            found = [model.predict(texts[i:i + 256]) for i in range(0, len(texts), 256)]
            cosine, least = (np.concatenate([f[k] for f in found]) for k in (1, 2))
            return pa.array([x for langs, *_ in found for x in langs]), cosine, cosine < np.maximum(least, least_cosine)
        return score

    return add_text_columns(docs, text, "lang_pred string, score double, rejected boolean", start)


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Language of every document; those with remainder 2 of 4 are held out of the fit."""
    held_out = remainder("doc_id", 4) == 2
    return (identify(docs.select("doc_id", "text"), fit(docs.where(~held_out)))
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"))
