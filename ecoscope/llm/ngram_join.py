"""Exact join of documents on the Jaccard similarity of their word n-grams, by several global orders.

If two sets are similar enough, then in any order of all shingles they share one of their first few. So
groups are formed by the first shingles of one order, rare ones first, and two documents of a group are
compared in full only if they also share first shingles in the other orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from zlib import compress, decompress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecoscope.llm.cells import BLOCK, cells, dealt
from ecoscope.llm.components import components
from ecoscope.llm.storage import stored
from ecoscope.llm.words import blocks, mix, shingle_sets, words

ORDERS = 3
#: Shingles are counted in a table of this many bits of their hash, one byte each: a fixed size for any corpus.
#: Where far more distinct shingles share it, common ones stand out less and more documents are compared.
COUNT_BITS, _CHUNK_BITS = 26, 18
#: Shingles of one side that meet in one cell, about.
SHINGLES = 200_000


def frequency_classes(docs: DataFrame, width: int) -> np.ndarray:
    """How common shingles are in the whole corpus: the rounded logarithm of their count, by leading bits of their hash.

    The classes only order shingles, so those that share a place with a common one can't change a result.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.uint8)
        for batch in batches:
            for _, texts in blocks(batch["text"]):
                found = np.concatenate([np.empty(0, np.uint64), *shingle_sets(words(texts), width)])
                place, n = np.unique(found >> np.uint64(64 - COUNT_BITS), return_counts=True)
                place = place.astype(np.int64)
                total[place] = np.minimum(total[place] + n, 255)
        for chunk, counts in enumerate(total.reshape(-1, 1 << _CHUNK_BITS)):
            if counts.any():
                yield pa.RecordBatch.from_pylist([{"chunk": chunk, "counts": compress(counts.tobytes(), 1)}])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for chunk, parts in groupby(rows, lambda r: r["chunk"]):
            total = np.zeros(1 << _CHUNK_BITS)
            for part in parts:
                total += np.frombuffer(decompress(part["counts"]), np.uint8)
            yield pa.RecordBatch.from_pylist([{"chunk": chunk, "classes": np.log2(1 + total).round().astype(np.uint8).tobytes()}])

    parts = docs.select("text").mapInArrow(counted, "chunk bigint, counts binary").repartition("chunk").sortWithinPartitions("chunk")
    classes = np.zeros((1 << COUNT_BITS - _CHUNK_BITS, 1 << _CHUNK_BITS), np.uint8)
    for row in parts.mapInArrow(added, "chunk bigint, classes binary").collect():
        classes[row["chunk"]] = np.frombuffer(row["classes"], np.uint8)
    return classes.ravel()


def first_shingles(own: np.ndarray, classes: np.ndarray, order: int, percent: int) -> np.ndarray:
    """The first shingles of a set in one of the orders, as sorted keys; a similar set shares at least one."""
    rarity = classes[(own >> np.uint64(64 - COUNT_BITS)).astype(np.int64)].astype(np.uint64)
    keys = rarity << np.uint64(58) | mix(own + np.uint64(order)) >> np.uint64(6)
    count = len(own) - -(-percent * len(own) // 100) + 1
    return np.sort(np.partition(keys, count - 1)[:count])


def _described(docs: DataFrame, classes: Broadcast, width: int, percent: int) -> DataFrame:
    """Per document: id, number of shingles, a 128-bit digest of their set, and its first ones in the first order."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch["text"]):
                sets = list(shingle_sets(words(texts), width))
                sums = [[mix(s ^ np.uint64(salt)).sum(dtype=np.uint64).view(np.int64) for s in sets] for salt in (0, 0xA5A5A5A5)]
                keys = [first_shingles(s, classes.value, 0, percent) if len(s) else s for s in sets]
                lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, keys)]).astype(np.int32), np.concatenate(keys).view(np.int64))
                columns = [batch["id"].slice(first, len(texts)), pa.array(map(len, sets), pa.int64()), *(pa.array(s, pa.int64()) for s in sums), lists]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "set_a", "set_b", "first_shingles"])

    return docs.mapInArrow(described, "id bigint, n_shingles bigint, set_a bigint, set_b bigint, first_shingles array<bigint>")


class _Holders:
    """Which of several sets hold how many of some values."""

    def __init__(self, sets: list[np.ndarray]):
        values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        order = np.argsort(values, kind="stable")
        self.values, self.owner, self.n = values[order], owner[order], len(sets)

    def count(self, values: np.ndarray) -> np.ndarray:
        low, high = np.searchsorted(self.values, values, "left"), np.searchsorted(self.values, values, "right")
        size = high - low
        at = np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)
        return np.bincount(self.owner[at], minlength=self.n)


def matches(sets: list[np.ndarray], split: int, classes: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each of the first ``split`` sets, which of the others are similar enough."""
    sizes, others, every = np.array([len(s) for s in sets]), sets[split:], None
    orders = [_Holders([first_shingles(s, classes, k, percent) for s in others]) for k in range(ORDERS)]
    for q in range(split):
        near = 100 * np.minimum(sizes[q], sizes[split:]) >= percent * np.maximum(sizes[q], sizes[split:])
        for k, holders in enumerate(orders):
            if near.any():
                near &= holders.count(first_shingles(sets[q], classes, k, percent)) > 0
        if near.any():
            every = every or _Holders(others)
            common = every.count(sets[q])
            near &= 100 * common >= percent * (sizes[q] + sizes[split:] - common)
        yield q, np.flatnonzero(near) + split


def _groups(postings: DataFrame, percent: int) -> DataFrame:
    """Rows (shingle, size, id) -> (leader, id): any two ids with a common shingle and near enough sizes have a common leader.

    Sizes fall into classes so wide that near enough ones are at most one class apart. Among the ids of a
    shingle, each class is led by its own first id and by that of the class below. Rows are read in order
    and never held, however many there are.
    """
    width = np.log(100.001 / percent)

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, below, own = None, (-2, 0), (-2, 0)
        for shingle, size, id in _shared(batches):
            found = []
            for row in zip(shingle.tolist(), np.floor(np.log(size) / width).astype(np.int64).tolist(), id.tolist()):
                if row[0] != last:
                    last, below, own = row[0], (-2, 0), row[1:]
                elif row[1] != own[0]:
                    below, own = own, row[1:]
                if below[0] == row[1] - 1:
                    found.append((below[1], row[2]))
                if own[1] != row[2]:
                    found.append((own[1], row[2]))
            leader, member = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(leader, pa.int64()), pa.array(member, pa.int64())], ["leader", "id"])

    ordered = postings.repartition("shingle").sortWithinPartitions("shingle", "size", "id")
    pairs = ordered.mapInArrow(grouped, "leader bigint, id bigint").distinct()
    return pairs.union(pairs.select("leader", F.col("leader").alias("id")).distinct())


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of sorted batches without rows whose first value is unlike both of its neighbours'."""
    held, known = [np.empty(0, np.int64)] * 3, False
    for batch in batches:
        now = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns)]
        if len(now[0]):
            same = now[0][1:] == now[0][:-1]
            several = np.append(same, False)
            several[1:] |= same
            several[0] |= known
            yield [c[:-1][several[:-1]] for c in now]
            held, known = [c[-1:] for c in now], bool(several[-1])
    if known:
        yield held


def _links(members: DataFrame, texts: DataFrame, classes: Broadcast, width: int, percent: int) -> DataFrame:
    """Compare the texts that meet in a cell: as many linked ids (a, b) as it takes to join their parts."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell, split in cells(batches):
            ids, part = cell["id"].to_numpy(), cell["part"].to_numpy()
            sets = [s for _, block in blocks(cell["text"]) for s in shingle_sets(words(block), width)]
            a, b, part = [], [], part.copy()
            for q, hit in matches(sets, split, classes.value, percent):
                for h in hit[np.unique(part[hit], return_index=True)[1]]:
                    if part[h] != part[q]:
                        a.append(int(ids[q])), b.append(int(ids[h]))
                        part[part == part[h]] = part[q]
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return stored(dealt(members, texts).mapInArrow(linked, "a bigint, b bigint"))


def similar_documents(docs: DataFrame, text: str = "text", id: str = "doc_id", width: int = 5, percent: int = 80) -> DataFrame:
    """Join documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` % or more.

    Returns per row of ``docs``: the id, ``n_shingles`` (the size of its set) and ``component_id`` (the
    smallest id reachable over links, its own included). No link between different sets is missed, but
    groups that are joined already are not compared in full. Words are compared with A-Z lower-cased. A
    text of fewer words is one shingle; a null text or one without words has none and is linked with
    nothing. Ids are integers; a row without id has no component. Rows that repeat an id belong together,
    whatever their texts. Other columns are not read.
    """
    source = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    classes = docs.sparkSession.sparkContext.broadcast(frequency_classes(source, width))
    known = stored(_described(source, classes, width, percent))
    full = known.where("n_shingles > 0 and id is not null")
    equal = full.groupBy("set_a", "set_b").agg(F.min("id").alias("first"))
    classed = stored(full.select("id", "n_shingles", "set_a", "set_b").join(equal, ["set_a", "set_b"]))

    share = F.greatest(F.lit(1 / BLOCK), F.col("n_shingles") / SHINGLES).alias("share")
    firsts = classed.where("id = first").groupBy("id").agg(F.max("n_shingles").alias("n_shingles")).select("id", share)
    postings = full.join(firsts.select("id"), "id", "left_semi")
    postings = postings.select(F.explode("first_shingles").alias("shingle"), F.col("n_shingles").alias("size"), "id")
    members = stored(_groups(postings, percent).join(firsts, "id"))
    # Ids to look up grow with the corpus, so they are shuffled to the texts at every size, never broadcast.
    texts = stored(source.where("text <> ''").join(members.select("id").distinct().hint("merge"), "id"))

    # All members of a group meet its leader first. Where that leaves several parts, those that are not the leader's meet all.
    led = members.select("leader", "id", "share", F.col("id").alias("part"), F.expr("id = leader").alias("asks"))
    found = components(_links(led, texts, classes, width, percent))
    parts = members.join(found, "id", "left").select("leader", "id", "share", F.coalesce("component", "id").alias("part"))
    own = parts.where("id = leader").select("leader", F.col("part").alias("_own"))
    parts = parts.join(own, "leader").withColumn("asks", F.expr("part <> _own")).drop("_own")
    # With a single other member, that one has been compared with the leader already.
    still_open = parts.groupBy("leader").agg(F.count("*").alias("_n"), F.max("asks").alias("_open")).where("_open and _n > 2")
    more = _links(parts.join(still_open.select("leader"), "leader", "left_semi"), texts, classes, width, percent)

    # An id with several texts joins their groups.
    several = classed.groupBy("id").agg(F.min("first").alias("a"), F.max("first").alias("b")).where("a < b").select("id", "a")
    several = classed.join(several, "id").select("a", F.col("first").alias("b"))
    joined = components(found.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more).union(several))
    groups = classed.join(joined.withColumnRenamed("id", "first"), "first", "left")
    groups = groups.groupBy("id").agg(F.min(F.coalesce("component", "first")).alias("component_id"))
    rows = known.select("id", "n_shingles").join(groups, "id", "left")
    return rows.select(F.col("id").alias(id), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
