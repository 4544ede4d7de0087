"""Main text of web pages: a recurrent network labels each block of a page.

A page becomes the sequence of its text blocks. Each block is described by the tags
and names above it and by its hashed words. A bidirectional LSTM reads the sequence
both ways, so that every block is judged with the whole page around it.

No page comes with labels. The network learns from a sample of the pages themselves:
blocks inside an article are text, those inside menus, footers and the like are not.
Copies of the sample with further notices, forms, comments and sidebars, put together
from the pages' own words, teach it what these pages lack.
"""

from __future__ import annotations

import functools
import html as entities
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.columns import add_text_columns

TOKEN = re.compile(r"(?is)<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|svg|title)\b.*?(?:</\1\s*>|$)|<[/!?a-z][^>]*(?:>|$)|[^<]+|<")
TAG = re.compile(r"(?s)<(/?)([a-zA-Z][\w:-]*)(.*)")
NAME = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
INLINE = frozenset("a abbr b bdi bdo big button cite code data del dfn em font i ins kbd label mark q rb rp rt rtc ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed head hr img input link meta param source track wbr".split())
TEXT = frozenset(("article", "main"))
OTHER = frozenset("""nav footer header aside form ad ads advert banner menu sidebar cookie notice comment comments
related share social promo newsletter subscribe breadcrumb copyright login popup""".split())
PATHS, WORDS = 96, 32
STATE = 24


def blocks(page: str | None) -> list[tuple[str, list[str], float]]:
    """(text, tags and names above it, share of it in links) of each block with text."""
    found, parts, stack, linked, links = [], [], [], 0, 0

    def close():
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            found.append((text, [name for _, names in stack for name in names], min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    for match in TOKEN.finditer(page or ""):
        piece = match[0]
        tag = TAG.match(piece) if piece[0] == "<" and len(piece) > 1 else None
        if piece.startswith(("<!", "<?")) or match[1]:
            continue
        if tag is None:
            text = entities.unescape(piece)
            parts.append(text)
            linked += len(text) if links else 0
            continue
        end, name = tag[1], tag[2].lower()
        if name == "a":
            links = 0 if end else 1
        if name == "br":
            parts.append(" ")
        if name in INLINE or name in VOID:
            continue
        close()
        if end:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            del stack[at if at is not None else len(stack):]
        else:
            if name in ("p", "li") and stack and stack[-1][0] == name:
                stack.pop()
            given = " ".join("".join(x) for x in NAME.findall(tag[3])).lower()
            stack.append((name, [name, *re.findall(r"[a-z]+", given)]))
    close()
    return found


@functools.lru_cache(1 << 16)
def _place(text: str, places: int) -> int:
    return zlib.crc32(text.encode("utf-8", "surrogatepass")) % places


def describe(page: list) -> np.ndarray:
    """One row for each block: its path, the shares of all its words, its length and its share of links."""
    x = np.zeros((len(page), PATHS + WORDS + 3), np.float32)
    for row, (text, path, linked) in zip(x, page):
        for k, name in enumerate(path):
            row[_place(name, PATHS)] = 1
        words = text.split()
        places = np.fromiter((_place(w, WORDS) for w in words), np.int64, len(words))
        row[PATHS:PATHS + WORDS] = np.bincount(places, minlength=WORDS) * min(0.1, 0.8 / len(words))
        row[-3:] = np.log1p(len(words)) / 5, linked, 1
    return x


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Reader:
    """One direction of the LSTM over padded sequences (time, page, feature)."""

    def __init__(self, inputs: int, seed: int):
        draw = np.random.default_rng(seed)
        self.w = (draw.normal(size=(inputs + STATE, 4 * STATE)) / np.sqrt(inputs / 4 + STATE)).astype(np.float32)

    def forward(self, x: np.ndarray, keep: bool = False) -> np.ndarray:
        h = c = np.zeros((x.shape[1], STATE), np.float32)
        out, self.steps = np.empty((*x.shape[:2], STATE), np.float32), []
        given = x @ self.w[:-STATE]
        for t in range(len(x)):
            z = given[t] + h @ self.w[-STATE:]
            gates, new = _sigmoid(z[:, :3 * STATE]), np.tanh(z[:, 3 * STATE:])
            i, f, o = gates[:, :STATE], gates[:, STATE:2 * STATE], gates[:, 2 * STATE:]
            before, c = c, f * c + i * new
            if keep:
                self.steps.append((h, before, i, f, o, new, np.tanh(c)))
            h = out[t] = o * np.tanh(c)
        return out

    def backward(self, x: np.ndarray, d_out: np.ndarray) -> np.ndarray:
        grown, d_h, d_c = np.zeros_like(self.w), 0, 0
        for t in range(len(x) - 1, -1, -1):
            h, before, i, f, o, new, c = self.steps[t]
            d_h = d_out[t] + d_h
            d_c = d_h * o * (1 - c * c) + d_c
            d_z = np.concatenate([d_c * new * i * (1 - i), d_c * before * f * (1 - f), d_h * c * o * (1 - o),
                                  d_c * i * (1 - new * new)], axis=1)
            grown += np.concatenate([x[t], h], axis=1).T @ d_z
            d_h, d_c = d_z @ self.w[-STATE:].T, d_c * f
        return grown


class Labeller:
    """The trained network: which blocks of each page are its main text."""

    def __init__(self):
        inputs = PATHS + WORDS + 3
        self.ahead, self.back = Reader(inputs, 1), Reader(inputs, 2)
        self.out = np.zeros(2 * STATE + 1, np.float32)

    @staticmethod
    def padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sequences, reversed sequences, and where each block stands in the reversed ones."""
        size = np.array([len(r) for r in rows])
        x = np.zeros((size.max(), len(rows), rows[0].shape[1]), np.float32)
        for k, r in enumerate(rows):
            x[:len(r), k] = r
        turned = np.where(np.arange(len(x))[:, None] < size, size - 1 - np.arange(len(x))[:, None], np.arange(len(x))[:, None])
        return x, x[turned, np.arange(len(rows))], turned

    def forward(self, rows: list[np.ndarray], keep: bool = False):
        x, y, turned = self.padded(rows)
        both = np.concatenate([self.ahead.forward(x, keep), self.back.forward(y, keep)[turned, np.arange(len(rows))]], axis=2)
        return x, y, turned, both, _sigmoid(both @ self.out[:-1] + self.out[-1])

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 8, batch: int = 32) -> Labeller:
        weights = [self.ahead.w, self.back.w, self.out]
        first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
        order, step = sorted(range(len(pages)), key=lambda i: len(pages[i])), 0
        groups = [order[i:i + batch] for i in range(0, len(order), batch)]
        draw = np.random.default_rng(3)
        for _ in range(epochs):
            for g in draw.permutation(len(groups)):
                rows = [pages[i] for i in groups[g]]
                x, y, turned, both, score = self.forward(rows, keep=True)
                error = np.zeros_like(score)
                for k, i in enumerate(groups[g]):
                    error[:len(pages[i]), k] = score[:len(pages[i]), k] - labels[i]
                error /= sum(map(len, rows))
                d = error[:, :, None] * self.out[:-1]
                d_back = d[:, :, STATE:][turned, np.arange(len(rows))]
                grown = [self.ahead.backward(x, d[:, :, :STATE]), self.back.backward(y, d_back),
                         np.append(np.tensordot(error, both, 2), error.sum())]
                step += 1
                for w, a, b, d in zip(weights, first, second, grown):
                    a += 0.1 * (d - a)
                    b += 0.001 * (d * d - b)
                    w -= 0.01 * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
        return self

    def main_texts(self, pages: list[str | None]) -> list[str]:
        found = [blocks(p) for p in pages]
        texts = [""] * len(pages)
        order = sorted((i for i in range(len(found)) if found[i]), key=lambda i: len(found[i]))
        for a in range(0, len(order), 64):
            group = order[a:a + 64]
            score = self.forward([describe(found[i]) for i in group])[-1]
            for k, i in enumerate(group):
                texts[i] = " ".join(b[0] for b, s in zip(found[i], score[:, k]) if s >= 0.5)
        return texts


def taught(path: list[str]) -> float:
    """What the names above a block say: the innermost one that tells decides."""
    for name in reversed(path):
        if name in OTHER or name in TEXT:
            return float(name in TEXT)
    return 0.0


def with_additions(page: list, draw: np.random.Generator) -> list:
    """The page with menus, notices, comments and the like among its blocks, in its own words."""
    page, names = list(page), sorted(OTHER)
    words = " ".join(text for text, _, _ in page).split()
    for _ in range(int(draw.integers(1, 6))):
        at, name = int(draw.integers(0, len(page) + 1)), names[draw.integers(len(names))]
        around = page[min(at, len(page) - 1)][1]
        above = [n for n in around if n not in OTHER and n not in ("p", "ul", "li")]
        tags = [name] if name in ("nav", "footer", "header", "aside", "form") else [("div", "section", "p")[draw.integers(3)], name]
        for _ in range(int(draw.integers(1, 4))):
            begin = int(draw.integers(0, len(words)))
            text = " ".join(words[begin:begin + int(draw.integers(1, 40))])
            page.insert(at, (text, [*above, *tags, *(["p"] if draw.random() < 0.5 else [])], float(draw.random() < 0.3)))
    return page


def fit(pages: DataFrame, html: str = "html", sample: int = 400) -> Labeller:
    """A labeller from at most ``sample`` pages, the same ones each time."""
    rows = pages.where(F.col(html).isNotNull()).orderBy(F.xxhash64(html)).limit(sample).select(html).toLocalIterator()
    found = [b for b in (blocks(r[0]) for r in rows) if b]
    draw = np.random.default_rng(4)
    found += [with_additions(b, draw) for b in found for _ in range(2)]
    return Labeller().fit([describe(b) for b in found], [np.array([taught(path) for _, path, _ in b]) for b in found])


def main_texts(pages: DataFrame) -> DataFrame:
    """Per row: page_id, url, text (the page's main text) and n_chars.

    White space inside a block becomes one space, and blocks are joined by one. Null and
    empty pages, and pages without main text, have the empty text.
    """
    model = fit(pages)

    def start():
        def extract(texts):
            return (pa.array([t.encode("utf-8", "replace").decode() for t in model.main_texts(texts.to_pylist())], pa.string()),)
        return extract

    return (add_text_columns(pages.select("page_id", "url", F.col("html").alias("page")), "page", "text string", start)
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
