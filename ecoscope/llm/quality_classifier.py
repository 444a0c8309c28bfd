"""Supervised text quality: averaged vectors of words, word pairs and character n-grams.

Every feature is hashed to one row of an embedding table. A text is the mean of its features'
vectors, and a softmax layer turns that into class probabilities. Table and layer are trained
together by stochastic gradient descent in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecoscope.llm.words import blocks, buffers, hash_spans, mix, spans

BITS, SIZE, GRAM = 16, 8, 3
EPOCHS, RATE = 8, 2.0


class Model(NamedTuple):
    """An embedding row per hashed feature, and the output layer (vector size x 2)."""

    embeddings: np.ndarray
    output: np.ndarray


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a block of texts, text by text, and the text each belongs to.

    Words and characters keep their case. A pair of neighbouring words is hashed by their difference,
    so that all words that repeat at once share one feature.
    """
    data, offsets = buffers(texts)
    starts, ends = spans(data, offsets)
    words = hash_spans(data, starts, ends, fold_case=False)
    owner = np.searchsorted(offsets, starts, "right") - 1
    together = owner[1:] == owner[:-1]
    pairs = mix((words[1:] - words[:-1])[together] ^ np.uint64(0x51ED270B))
    length = max(0, len(data) - GRAM + 1)
    grams = np.zeros(length, np.uint32)
    for k in range(GRAM):
        grams = (grams << np.uint32(8)) | data[k : k + length]
    grams = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
    sizes = np.maximum(0, np.diff(offsets) - GRAM + 1)
    inside = np.ones(length, bool)
    for k in range(1, GRAM):
        edge = offsets[1:-1] - k
        inside[edge[(edge >= 0) & (edge < length)]] = False
    places = np.flatnonzero(inside)
    kept = np.concatenate([words >> np.uint64(64 - BITS), pairs >> np.uint64(64 - BITS), grams[places]]).astype(np.int32)
    whose = np.concatenate([owner, owner[1:][together], np.searchsorted(offsets, places, "right") - 1])
    assert len(sizes) == len(texts)
    return kept, whose.astype(np.int32)


def train(texts: list[str], labels: list[int], seed: int = 7) -> Model:
    """Train on whole texts and their 0/1 labels; each step shows one text and moves its features' vectors."""
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.05, (1 << BITS, SIZE))
    output = rng.normal(0, 0.3, (SIZE, 2))
    seen = []
    for first, block in blocks(pa.array(texts, pa.string())):
        ids, owner = features(block)
        order = np.argsort(owner, kind="stable")
        cuts = np.searchsorted(owner[order], np.arange(1, len(block)))
        for i, own in enumerate(np.split(ids[order], cuts)):
            rows, counts = np.unique(own, return_counts=True)
            seen.append((rows, counts / max(1, counts.sum()), labels[first + i]))
    steps, step = EPOCHS * len(seen), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(seen)):
            rows, share, label = seen[i]
            if len(rows):
                rate = RATE * (1 - step / steps)
                mean = share @ embeddings[rows]
                error = _softmax(mean @ output)
                error[label] -= 1
                pull = output @ error
                output -= 0.1 * rate * np.outer(mean, error)
                # The mean makes each vector's own gradient tiny; its share of the text's norm restores the step.
                embeddings[rows] -= rate * np.outer(share / np.sqrt(share @ share), pull)
            step += 1
    return Model(embeddings, output)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def probabilities(texts: pa.Array, pull: np.ndarray) -> np.ndarray:
    """Probability of class 1 for a block of texts.

    With two classes the softmax needs only the difference of the outputs, which is linear in the mean:
    ``pull`` holds it for every feature, so a text's is the mean of single numbers.
    """
    ids, owner = features(texts)
    total = np.bincount(owner, pull[ids], len(texts))
    mean = total / np.maximum(1, np.bincount(owner, minlength=len(texts)))
    return 1 / (1 + np.exp(-np.clip(mean, -30, 30)))


def quality(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``quality`` to ``docs``, replacing a column of that name: the probability of class 1, from 0 to 1.

    The whole text counts. A null or empty text has no features and scores 0.5.
    """
    pull = model.embeddings @ (model.output[:, 1] - model.output[:, 0])

    def scored(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = [probabilities(block, pull) for _, block in blocks(batch)]
            yield pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return docs.withColumn("quality", F.arrow_udf(scored, "double")(F.col(text).cast("string")))
