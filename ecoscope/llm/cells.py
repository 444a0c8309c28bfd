"""Comparison of the texts of large groups in small cells, so that no task holds a whole group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts of one side that meet in one cell.
BLOCK = 256


def dealt(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Rows (leader, id, part, asks) -> (cell, leader, role, id, part and the columns of ``texts``), ready for :func:`cells`.

    Members and askers of a leader are each cut into blocks by a hash of the id, and every pair of blocks
    is a cell: all askers (role 0) meet all members (role 1), and only the askers' texts are copied. A block
    has ``BLOCK`` texts, or fewer if ``members`` has a column ``share``: the part of a block that a text fills.
    """
    share = F.col("share") if "share" in members.columns else F.lit(1 / BLOCK)
    counts = members.groupBy("leader").agg(
        F.ceil(F.sum(share)).alias("_m"), F.ceil(F.sum(F.when(F.col("asks"), share).otherwise(0.0))).alias("_q")
    )
    rows = members.join(counts.where("_q > 0"), "leader").withColumn("_h", F.xxhash64("id"))
    as_member = F.transform(_upto("_q"), lambda j: _place(1, F.pmod("_h", "_m"), j))
    as_asker = F.transform(_upto("_m"), lambda i: _place(0, i, F.pmod("_h", "_q")))
    places = F.when(F.col("asks"), F.concat(as_member, as_asker)).otherwise(as_member)
    placed = rows.select("leader", "id", "part", F.inline(places))
    placed = placed.select(F.xxhash64("leader", "_i", "_j").alias("cell"), "leader", "role", "id", "part")
    placed = placed.join(texts.hint("merge"), "id")
    return placed.repartition("cell").sortWithinPartitions("cell", "role", "id")


def _place(role: int, i: Column, j: Column) -> Column:
    return F.struct(F.lit(role).alias("role"), i.alias("_i"), j.alias("_j"))


def _upto(count: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)


def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, int]]:
    """Cut sorted batches into cells: (rows, number of askers, which come first). A cell may span batches."""
    rest: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = batch["cell"].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)] if len(keys) else []
        for begin, end in zip(cuts, cuts[1:]):
            if rest and keys[begin] != last:
                yield from _whole(rest)
                rest = []
            rest.append(batch.slice(begin, end - begin))
            last = keys[begin]
    yield from _whole(rest)


def _whole(batches: list[pa.RecordBatch]) -> Iterator[tuple[pa.Table, int]]:
    if batches:
        table = pa.Table.from_batches(batches)
        if 0 < (split := int(np.searchsorted(table["role"].to_numpy(), 1))) < len(table):
            yield table, split


def similar(sets: list[np.ndarray], split: int, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each of the first ``split`` sets, which of the others have a Jaccard similarity of ``percent`` % or more."""
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets[split:])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], np.repeat(np.arange(len(sets) - split), sizes[split:])[order]
    for q in range(split):
        low, high = np.searchsorted(values, sets[q], "left"), np.searchsorted(values, sets[q], "right")
        found = high > low
        low, count = low[found], (high - low)[found]
        at = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
        common = np.bincount(owner[at], minlength=len(sets) - split)
        union = sizes[q] + sizes[split:] - common
        yield q, np.flatnonzero((100 * common >= percent * union) & (union > 0)) + split
