"""Toxicity scores by FTRL-proximal logistic regression over hashed word n-grams.

A text's features are its words, their stems (the first few bytes, which inflected
and compound forms share), pairs of neighbouring words and pairs with one word
between them, hashed into 2**bits slots; each counts once.  The model is
fitted on a bounded sample of labelled texts.  FTRL-proximal gives every slot
its own learning rate and leaves most weights at exactly zero, so what is sent
to the executors is a short list of slots and weights.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcraft.llm.words import WordHashes, mix

# ASCII letters in lower case, digits and all bytes of non-ASCII characters stay; the rest separates words.
LETTERS = bytes(b if chr(b).isalnum() or b >= 128 else 32 for b in bytes(range(256)).lower())
BITS = 20
STEM = 5


def hashed_features(texts: Sequence[bytes | None], words: WordHashes, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """(text number, slot) of every word, stem, pair and skip pair; a slot may repeat within a text."""
    split = [(t or b"").translate(LETTERS).split() for t in texts]
    flat, starts = words.flat(split)
    stems, _ = words.flat([[w[:STEM] for w in own] for own in split])
    doc = np.repeat(np.arange(len(texts)), np.diff(starts))
    docs, slots = [doc, doc], [mix(flat), mix(stems ^ np.uint64(STEM))]
    for gap in (1, 2):
        same = doc[gap:] == doc[:-gap]
        pair = flat[:-gap] * np.uint64(2 * gap + 1) + (flat[gap:] ^ np.uint64(gap))
        docs.append(doc[gap:][same])
        slots.append(mix(pair[same]))
    return np.concatenate(docs), (np.concatenate(slots) >> np.uint64(64 - bits)).astype(np.int64)


@dataclass(frozen=True)
class Weights:
    """Non-zero weights by slot, and the bias."""

    slots: np.ndarray
    values: np.ndarray
    bias: float
    bits: int = BITS

    def scores(self, texts: Sequence[bytes | None], words: WordHashes) -> np.ndarray:
        table = np.zeros(1 << self.bits, np.float32)
        table[self.slots] = self.values
        sums = np.zeros(len(texts))
        for at in range(0, len(texts), 100):
            part = texts[at : at + 100]
            doc, slot = hashed_features(part, words, self.bits)
            told = table[slot] != 0
            once = np.unique((doc[told] << self.bits) | slot[told])
            sums[at : at + 100] = np.bincount(once >> self.bits, table[once & ((1 << self.bits) - 1)], len(part))
        return 1 / (1 + np.exp(-np.clip(sums + self.bias, -35, 35)))


def fit(
    texts: Sequence[bytes | None],
    labels: Sequence[int],
    bits: int = BITS,
    epochs: int = 5,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 8.0,
    l2: float = 1.0,
    seed: int = 7,
) -> Weights:
    """FTRL-proximal over the texts in a random order, ``epochs`` times; without texts all scores are 0.5."""
    words, own = WordHashes(), []
    for at in range(0, len(texts), 100):
        doc, slot = hashed_features(texts[at : at + 100], words, bits)
        once = np.unique((doc << bits) | slot)
        cuts = np.searchsorted(once, np.arange(1, len(texts[at : at + 100])) << bits)
        own += [x.astype(np.int32) for x in np.split(once & ((1 << bits) - 1), cuts)]
    z, n = np.zeros(1 << bits), np.zeros(1 << bits)
    zb = nb = 0.0
    rng = np.random.default_rng(seed)

    def weights(z, n):
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(epochs):
        for i in rng.permutation(len(texts)):
            x = own[i]
            w, bias = weights(z[x], n[x]), -zb / ((beta + nb**0.5) / alpha + l2)
            g = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -35, 35))) - labels[i]
            z[x] += g - (np.sqrt(n[x] + g * g) - np.sqrt(n[x])) / alpha * w
            n[x] += g * g
            zb += g - ((nb + g * g) ** 0.5 - nb**0.5) / alpha * bias
            nb += g * g
    w = weights(z, n)
    slots = np.flatnonzero(w)
    return Weights(slots.astype(np.int32), w[slots].astype(np.float32), float(-zb / ((beta + nb**0.5) / alpha + l2)), bits)


def fit_on(docs: DataFrame, labels: DataFrame, sample: int = 12_000, **options) -> Weights:
    """Fit on the texts of at most ``sample`` rows of ``labels`` [doc_id, toxic], chosen by a hash of the id.

    Rows with a null id or label, and ids without a document, are not used.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample)
    # At most ``sample`` ids and labels, so sending them to every task is safe.
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(known), "doc_id")
    rows = sorted(texts.collect(), key=lambda r: (r.doc_id, r.toxic, r.text or b""))
    return fit([r.text for r in rows], [int(r.toxic != 0) for r in rows], **options)


def has_words(text: Column) -> Column:
    """Whether a text has anything that the model can judge; false for null."""
    return F.coalesce(text.rlike(r"[0-9A-Za-z]|[^\x00-\x7F]"), F.lit(False))


def toxicity_score(text: Column, weights: Weights) -> Column:
    """Probability (0 to 1) that a text is toxic; null and empty texts get the model's bias."""
    words = None

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        nonlocal words
        words = words if words is not None else WordHashes()
        return pa.array(weights.scores(texts.to_pylist(), words))

    return score(text.cast("binary"))
