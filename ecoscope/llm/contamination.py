"""Benchmark items found in documents, up to a share of edits.

A match with at most k edits leaves at least one of any k + 1 pieces of the item untouched. So each
item is cut into its error budget plus one pieces, an automaton finds all pieces in one pass over a
text, and Myers' bit-parallel algorithm measures the edit distance around each hit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, chain
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecoscope.llm.storage import stored_parts

#: Edits allowed per hundred characters of an item.
PERCENT = 8
#: Items searched for in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 20_000


class Item(NamedTuple):
    id: int
    text: str
    budget: int


def plain(text: str) -> str:
    """Lower-case text with single spaces; items and documents are compared in this form."""
    return " ".join(text.lower().split())


def pieces(item: Item) -> Iterator[tuple[int, str]]:
    """(offset, piece): the item cut into ``budget`` + 1 pieces of nearly equal length."""
    count = item.budget + 1
    cuts = [len(item.text) * i // count for i in range(count + 1)]
    for first, last in zip(cuts, cuts[1:]):
        yield first, item.text[first:last]


def distance(pattern: str, text: str, most: int) -> tuple[int, int] | None:
    """Least edit distance between ``pattern`` and any part of ``text``, and where that part ends; None above ``most``.

    Each character of ``text`` updates a whole column of the distance table, held as bits of two numbers
    that say where it rises and falls by one.
    """
    where: dict[str, int] = {}
    for i, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    rises, falls, now = full, 0, len(pattern)
    best, end = most + 1, 0
    for place, c in enumerate(text, 1):
        same = where.get(c, 0)
        across = (((same & rises) + rises) ^ rises) | same | falls
        up, down = falls | (full & ~(across | rises)), rises & across
        now += bool(up & top) - bool(down & top)
        if now < best:
            best, end = now, place
        up, down = up << 1, down << 1
        rises, falls = full & (down | ~(same | falls | up)), up & (same | falls) & full
    return (best, end) if best <= most else None


class Finder:
    """Searches texts for all items at once."""

    def __init__(self, items: list[Item]):
        self.items, self.automaton = items, ahocorasick.Automaton()
        owners: dict[str, list[tuple[int, int]]] = {}
        for number, item in enumerate(items):
            for offset, piece in pieces(item):
                owners.setdefault(piece, []).append((number, offset))
        for piece, found in owners.items():
            self.automaton.add_word(piece, (len(piece), found))
        self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """Edit distance by item id, for the items that ``text`` (in plain form) holds."""
        found: dict[int, int] = {}
        tried: dict[int, int] = {}
        for last, (size, owners) in self.automaton.iter(text) if self.automaton else ():
            for number, offset in owners:
                item = self.items[number]
                start = last - size + 1 - offset
                # Hits in order: one whose match would start where the last tried window began adds nothing.
                if found.get(item.id) == 0 or tried.get(number) == start:
                    continue
                tried[number] = start
                window = text[max(0, start - item.budget) : start + len(item.text) + item.budget]
                if hit := distance(item.text, window, item.budget):
                    found[item.id] = min(hit[0], found.get(item.id, item.budget))
        return found


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    id: str = "doc_id",
    item_text: str = "text",
    item_id: str = "item_id",
    percent: int = PERCENT,
) -> DataFrame:
    """One row (id, item_id, distance) for each document and benchmark item it holds.

    A document holds an item if some part of its text becomes the item by at most ``percent`` edits per
    hundred characters, after lower-casing and with white space as single spaces. ``distance`` is the
    number of edits. Items without id or text match nothing; so do null and empty documents. The items
    are read in blocks of ``ITEMS_PER_PASS``, each searched for in all documents; its finds are written to
    the shared folder before the next block is read. Repeated documents repeat their rows.
    """
    items = benchmark.select(F.col(item_id).cast("long"), F.col(item_text).cast("string")).dropna().distinct()
    known = (Item(i, t, len(t) * percent // 100) for i, t in map(lambda r: (r[0], plain(r[1])), items.toLocalIterator()) if t)
    rows = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text")).where("text <> ''")
    kind = rows.schema["id"].dataType.simpleString()
    blocks = batched(known, ITEMS_PER_PASS)
    blocks = chain([next(blocks, ())], blocks)
    found = stored_parts(rows.mapInArrow(_search(list(b)), f"id {kind}, item_id bigint, distance int") for b in blocks)
    return found.withColumnRenamed("id", id)


def _search(items: list[Item]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(items)
        for batch in batches:
            at, item, edits = [], [], []
            for row, text in enumerate(batch["text"]):
                for number, distance in finder.find(plain(text.as_py())).items():
                    at.append(row), item.append(number), edits.append(distance)
            ids = batch["id"].take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, pa.array(item, pa.int64()), pa.array(edits, pa.int32())], ["id", "item_id", "distance"])

    return search
