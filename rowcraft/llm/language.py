"""Language identification by a small convolutional network over bytes.

A text is cut into windows of fixed length.  Each byte of a window becomes a
learned vector; filters of several widths slide over them, the strongest answer
of each filter is kept, and a softmax over these answers gives the languages'
probabilities.  A text's probabilities are the mean of its windows', weighted by
their bytes.  The network is trained here, in numpy, on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS = (2, 3, 4)
UNKNOWN = "und"


def windows(texts: Sequence[bytes], length: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """All texts' windows as rows of bytes, padded with spaces, and each window's text number."""
    counts = [-(-len(t) // length) for t in texts]
    flat = b"".join(t.ljust(n * length) for t, n in zip(texts, counts))
    return np.frombuffer(flat, np.uint8).reshape(-1, length), np.repeat(np.arange(len(texts)), counts)


@dataclass
class Network:
    """Byte vectors, filters (narrow ones padded with zeros to the widest), and the output layer."""

    langs: list[str]
    vectors: np.ndarray
    filters: np.ndarray
    shift: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    def patches(self, rows: np.ndarray) -> np.ndarray:
        """The byte vectors under the widest filter at each of its positions."""
        x, most = self.vectors[rows], max(WIDTHS)
        n = rows.shape[1] - most + 1
        return np.concatenate([x[:, i : i + n] for i in range(most)], axis=2)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        parts = [np.empty((0, len(self.langs)), np.float32)]
        for at in range(0, len(rows), 64):
            best = (self.patches(rows[at : at + 64]) @ self.filters).max(axis=1) + self.shift
            parts.append(softmax(np.maximum(best, 0) @ self.out + self.bias))
        return np.concatenate(parts)

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and its probability for each text; without a letter the language is ``und`` and the score 0."""
        known = [t is not None and any(map(str.isalpha, t)) for t in texts]
        data = [t.encode() if k else b"" for t, k in zip(texts, known)]
        rows, doc = windows(data)
        size = np.minimum(WINDOW, np.array([len(t) for t in data])[doc] - (np.arange(len(doc)) - np.searchsorted(doc, doc)) * WINDOW)
        total = np.zeros((len(texts), len(self.langs)))
        np.add.at(total, doc, self.probabilities(rows) * size[:, None])
        share = total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
        names = [self.langs[i] if k else UNKNOWN for i, k in zip(share.argmax(axis=1), known)]
        return names, np.clip(share.max(axis=1), 0, 1)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(
    rows: np.ndarray, labels: Sequence[str], dims: int = 8, per_width: int = 16, epochs: int = 12, rate: float = 0.01, seed: int = 3
) -> Network:
    """Fit the network to windows and their languages with Adam on batches of 64."""
    rng = np.random.default_rng(seed)
    langs = sorted(set(labels))
    target = np.searchsorted(langs, labels)
    most, n_filters = max(WIDTHS), per_width * len(WIDTHS)
    covered = np.repeat(np.concatenate([np.arange(most)[:, None] < w for w in WIDTHS], axis=1), dims, axis=0)
    covered = np.repeat(covered, per_width, axis=1).astype(np.float32)
    draw = lambda *shape, by: rng.normal(0, by, shape).astype(np.float32)
    net = Network(
        langs,
        draw(256, dims, by=0.5),
        draw(most * dims, n_filters, by=(most * dims) ** -0.5) * covered,
        np.zeros(n_filters, np.float32),
        draw(n_filters, len(langs), by=n_filters**-0.5),
        np.zeros(len(langs), np.float32),
    )
    weights = [net.vectors, net.filters, net.shift, net.out, net.bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(rows), 64):
            pick = order[at : at + 64]
            x = rows[pick]
            patches = net.patches(x)
            answers = patches @ net.filters
            where = answers.argmax(axis=1)
            best = np.take_along_axis(answers, where[:, None], axis=1)[:, 0] + net.shift
            hidden = np.maximum(best, 0)
            error = softmax(hidden @ net.out + net.bias)
            error[np.arange(len(pick)), target[pick]] -= 1
            error /= len(pick)
            back = (error @ net.out.T) * (best > 0)
            under = patches[np.arange(len(pick))[:, None], where]
            to_vectors = np.zeros_like(net.vectors)
            for i in range(most):
                part = net.filters[i * dims : (i + 1) * dims]
                np.add.at(to_vectors, np.take_along_axis(x, where + i, axis=1), back[:, :, None] * part.T)
            slopes = [to_vectors, np.einsum("bfk,bf->kf", under, back) * covered, back.sum(0), hidden.T @ error, error.sum(0)]
            step += 1
            for w, g, m, v in zip(weights, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def train_on(docs: DataFrame, sample: int = 4_000, **options) -> Network | None:
    """Train on at most ``sample`` documents with a ``lang``, chosen by a hash of their id.

    Each gives one window from its middle and a short piece of it, so that short
    texts are known too.  Rows with a null lang or text are not used; if no others are
    left, there is no network.
    """
    known = docs.where("lang is not null and text is not null")
    # Only a piece of each text is sorted and sent to the driver.
    middle = F.expr(f"substring(text, greatest(1, cast((length(text) - {WINDOW}) / 2 as int)), {WINDOW})")
    rows = known.select(F.xxhash64("doc_id").alias("h"), "lang", middle.alias("text"))
    # Every partition sends its first rows to the driver, so high hashes are left out before.
    share = 4 * sample / max(docs.where("lang is not null").count(), 1)
    if share < 1:
        rows = rows.where(F.col("h") < int(2**64 * share) - 2**63)
    rows = rows.orderBy("h", "lang", "text").limit(sample).collect()
    rng = np.random.default_rng(1)
    texts, labels = [], []
    for r in rows:
        data = r.text.encode()
        cut = int(rng.integers(8, 80))
        start = int(rng.integers(0, max(1, len(data) - cut)))
        for piece in (data[:WINDOW], data[start : start + cut]):
            if piece.strip():
                texts.append(piece)
                labels.append(r.lang)
    return train(windows(texts)[0], labels, **options) if texts else None


def language(text: Column, net: Network | None) -> Column:
    """struct<lang, score>: the likeliest language of a whole text and its probability.

    Without a network every text is ``und`` with score 0.
    """
    if net is None:
        return F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for at in range(0, len(texts), 256):
            names, share = net.predict(texts.slice(at, 256).to_pylist())
            langs += names
            scores.append(share)
        score = np.concatenate(scores) if scores else np.empty(0)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(score)], ["lang", "score"])

    return predict(text)
