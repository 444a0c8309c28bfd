"""Hard negatives for contrastive training, found exactly by segment summaries.

Every vector is cut into segments, and each segment is summed up by its mean and its deviation. Over
a segment, two vectors' inner product lies within the product of their deviations of the product of
their means (both times the segment's length). Pairs of an anchor and a row whose bounds can't
matter are dropped with long segments first, then with short ones, and only the rest is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ecoscope.llm.storage import stored_parts

#: Components per segment, from the first filter to the last. Each length divides the one before.
SEGMENTS = (16, 4)
#: Anchors searched for in one pass over the rows, and pairs of anchor and row that a task looks at together.
ANCHORS_PER_PASS, PAIRS = 8192, 1 << 20


class Anchors(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


class Slots(NamedTuple):
    """Lists to fill, in order of their anchor: each takes rows that score between ``low`` and ``high``."""

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray


def summaries(vectors: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Means and deviations of all segments, scaled so that products of rows add up to bounds.

    The first result times another vector's first result is the upper bound of their inner product;
    times the other's second result, it is the lower one.
    """
    parts = vectors.reshape(len(vectors), -1, length)
    mean, spread = parts.mean(axis=2) * length**0.5, parts.std(axis=2) * length**0.5
    return np.hstack([mean, spread]), np.hstack([mean, -spread])


def _matrix(lists: pa.Array, width: int, scale: int) -> np.ndarray:
    """Whole-numbered components; vectors are cut at ``width`` and end in zeros if shorter."""
    size = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    row, first = np.repeat(np.arange(len(size)), size), np.cumsum(size) - size
    column = np.arange(len(row)) - np.repeat(first, size)
    out, inside = np.zeros((len(size), width)), column < width
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out[row[inside], column[inside]] = np.floor(scale * values[inside])
    return out


def _products(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Inner products of the chosen rows, a bounded number at a time."""
    parts = [slice(k, k + PAIRS // 16) for k in range(0, len(i), PAIRS // 16)]
    return np.concatenate([np.einsum("ij,ij->i", a[i[p]], b[j[p]]) for p in parts] or [np.empty(0)])


class _Search:
    """Fills every slot with its first ``most`` rows: higher scores first, then smaller ids."""

    def __init__(self, anchors: Anchors, slots: Slots, same: bool, most: int):
        self.anchors, self.slots, self.same, self.most = anchors, slots, same, most
        self.levels = [summaries(anchors.vectors, length) for length in SEGMENTS]
        self.scores = np.full((len(slots.anchor), most), -np.inf)
        self.ids = np.zeros((len(slots.anchor), most), np.int64)
        self.first = np.searchsorted(slots.anchor, np.arange(len(anchors.ids) + 1))

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        a, r = self._candidates(ids, labels, vectors)
        score = _products(self.anchors.vectors, vectors, a, r)
        count = np.diff(self.first)[a]
        pair = np.repeat(np.arange(len(a)), count)
        slot = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count) + self.first[a][pair]
        score, id = score[pair], ids[r[pair]]
        good = (score >= np.maximum(self.slots.low, self.scores[:, -1])[slot]) & (score <= self.slots.high[slot])
        self._merge(slot[good], score[good], id[good])

    def _candidates(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (anchor, row) that can still enter a slot, by the bounds of longer and then shorter segments."""
        least = np.full(len(self.anchors.ids), np.inf)
        greatest = -least
        np.minimum.at(least, self.slots.anchor, np.maximum(self.slots.low, self.scores[:, -1]))
        np.maximum.at(greatest, self.slots.anchor, self.slots.high)
        # Scores are whole numbers, so half a point covers the rounding of the bounds.
        least, greatest = least - 0.5, greatest + 0.5
        fits = (self.anchors.labels[:, None] == labels) == self.same
        fits &= self.anchors.ids[:, None] != ids
        upper, lower = self.levels[0]
        own = summaries(vectors, SEGMENTS[0])[0]
        fits &= (upper @ own.T >= least[:, None]) & (lower @ own.T <= greatest[:, None])
        a, r = np.nonzero(fits)
        for (upper, lower), length in zip(self.levels[1:], SEGMENTS[1:]):
            own = summaries(vectors, length)[0]
            near = (_products(upper, own, a, r) >= least[a]) & (_products(lower, own, a, r) <= greatest[a])
            a, r = a[near], r[near]
        return a, r

    def _merge(self, slot: np.ndarray, score: np.ndarray, id: np.ndarray) -> None:
        changed = np.unique(slot)
        slot = np.concatenate([np.repeat(changed, self.most), slot])
        score = np.concatenate([self.scores[changed].ravel(), score])
        id = np.concatenate([self.ids[changed].ravel(), id])
        order = np.lexsort((id, -score, slot))
        slot, score, id = slot[order], score[order], id[order]
        new = np.ones(len(slot), bool)
        new[1:] = (slot[1:] != slot[:-1]) | (score[1:] != score[:-1]) | (id[1:] != id[:-1])
        slot, score, id = slot[new], score[new], id[new]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        kept = place < self.most
        self.scores[changed] = -np.inf
        self.scores[slot[kept], place[kept]], self.ids[slot[kept], place[kept]] = score[kept], id[kept]

    def found(self) -> pa.RecordBatch:
        slot, place = np.nonzero(self.scores > -np.inf)
        columns = [slot, self.ids[slot, place], self.scores[slot, place].astype(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["slot", "id", "score"])


def _best(rows: DataFrame, anchors: Anchors, slots: Slots, same: bool, most: int, scale: int) -> DataFrame:
    """(slot, id, score, rank): the first ``most`` rows of each slot, over all of ``rows``."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, width = _Search(anchors, slots, same, most), anchors.vectors.shape[1]
        step = max(1, PAIRS // len(anchors.ids))
        for batch in batches:
            for part in (batch.slice(i, step) for i in range(0, len(batch), step)):
                search.add(part["id"].to_numpy(), part["label"].to_numpy(), _matrix(part["vector"], width, scale))
        yield search.found()

    found = rows.mapInArrow(searched, "slot bigint, id bigint, score bigint").distinct()
    place = F.row_number().over(Window.partitionBy("slot").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= most)


def _blocks(rows: DataFrame, scale: int) -> Iterator[Anchors]:
    """The anchors, about ``ANCHORS_PER_PASS`` at a time."""
    one = rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    count = -(-one.count() // ANCHORS_PER_PASS)
    for i in range(count):
        block = one.where(F.pmod(F.xxhash64("id"), F.lit(count)) == i).toArrow().combine_chunks().sort_by("id")
        if len(block):
            vectors = block["vector"].combine_chunks()
            width = -(-max(1, max(vectors.value_lengths().to_pylist())) // SEGMENTS[0]) * SEGMENTS[0]
            yield Anchors(block["id"].to_numpy(), block["label"].to_numpy(), _matrix(vectors, width, scale))


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its best positives, the best-scoring rows of other labels that score just below.

    Components become whole numbers, floor(``scale`` * x), and a row's score is its inner product with the
    anchor. An anchor's positives are its first ``positives`` other rows of the same label; the negatives
    of one are the first ``negatives`` rows of other labels whose score is at least ``percent`` % of the
    positive's and not above it. Higher scores come first, then smaller ids; with fewer rows, all are taken.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Ids and labels are integers. Rows without id or label, and vectors that are null or hold a null or
    non-finite component take no part. Equal rows count once, and so does an anchor's id that repeats, with
    its smallest label and vector. A vector shorter than its anchor is filled up with zeros. Scores are
    exact below 2^53.
    """
    rows = rows.select(F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"), is_anchor.alias("asks"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"

    def mined() -> Iterator[DataFrame]:
        yield rows.sparkSession.createDataFrame([], schema)
        for anchors in _blocks(rows.where("asks").drop("asks"), scale):
            n = len(anchors.ids)
            every = Slots(np.arange(n), np.full(n, -np.inf), np.full(n, np.inf))
            # A few positives for each anchor of the block, so their number is bounded.
            near = _best(rows, anchors, every, True, positives, scale).toArrow().sort_by([("slot", "ascending"), ("rank", "ascending")])
            whose, score = near["slot"].to_numpy(), near["score"].to_numpy()
            slots = Slots(whose, -(-percent * score // 100).astype(np.float64), score.astype(np.float64))
            if len(whose):
                pairs = rows.sparkSession.createDataFrame(
                    pa.table({"slot": np.arange(len(whose)), "anchor_id": anchors.ids[whose], "positive_id": near["id"], "positive_score": score})
                )
                best = _best(rows, anchors, slots, False, negatives, scale).join(F.broadcast(pairs), "slot")
                yield best.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

    return stored_parts(mined())
