"""Near-duplicate documents by circulant MinHash.

Two permutations make a whole signature: the first scatters a text's shingles over 2^32
positions, the second is shifted on by one position for each further coordinate. Texts that
agree on a band of coordinates are candidates, and only a comparison of their full shingle
sets links them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecoscope.llm.cells import cells, dealt, similar
from ecoscope.llm.components import components
from ecoscope.llm.storage import stored
from ecoscope.llm.words import blocks, mix, shingle_sets, words

BANDS, ROWS = 20, 4


def _permuted(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit integers."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x7FEB352D)
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x846CA68B)
    return x ^ (x >> np.uint32(16))


def signature(shingles: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """Circulant MinHash: coordinate k is the least value of the second permutation shifted by k."""
    places = _permuted((shingles >> np.uint64(32)).astype(np.uint32) ^ np.uint32(0x5BD1E995))
    shifts = np.arange(size, dtype=np.uint32)[:, None]
    least = np.full(size, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(places), 2048):
        np.minimum(least, _permuted(places[i : i + 2048] - shifts).min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of a signature; the same coordinates in another band give another key."""
    rows = least.reshape(-1, ROWS).astype(np.uint64)
    key = np.arange(len(rows), dtype=np.uint64)
    for k in range(ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return key.view(np.int64)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """Per document: id, number of distinct shingles, a 128-bit digest of their set, and band keys."""
    out = "id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch["text"]):
                rows = []
                for own in shingle_sets(words(texts), width):
                    a, b = mix(own).sum(dtype=np.uint64), mix(own ^ np.uint64(0xA5A5A5A5)).sum(dtype=np.uint64)
                    keys = band_keys(signature(own)) if len(own) else np.empty(0, np.int64)
                    rows.append((len(own), int(a.view(np.int64)), int(b.view(np.int64)), keys))
                n, a, b, keys = zip(*rows, strict=True)
                ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys)))
                columns = [batch["id"].slice(first, len(texts)), *map(pa.array, (n, a, b)), lists]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.mapInArrow(signed, out)


def _links(rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Compare the texts that meet in a cell: linked ids (a, b).

    Askers are compared with members of another ``part``. Each asker gives one link for each part it is
    linked with, which joins the same documents as all links.
    """

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell, split in cells(batches):
            ids, part = cell["id"].to_numpy(), cell["part"].to_numpy()
            sets = [s for _, texts in blocks(cell["text"]) for s in shingle_sets(words(texts), width)]
            a, b = [], []
            for q, hit in similar(sets, split, percent):
                hit = hit[part[hit] != part[q]]
                _, first = np.unique(part[hit], return_index=True)
                a += [int(ids[q])] * len(first)
                b += ids[hit[first]].tolist()
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return rows.mapInArrow(linked, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, text: str = "text", id: str = "doc_id", width: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` % or more.

    Returns per row of ``docs``: the id, ``n_shingles``, ``component_id`` (the smallest id reachable
    over links, its own included) and ``kept`` (true for that smallest id). Words are compared with
    A-Z lower-cased. A text of fewer words is one shingle; a null text or one without words has none
    and is linked with nothing. Ids are integers; a row without id forms no group and is kept. Rows
    that repeat an id stay rows of their own in the same group. Other columns are not read.

    Texts with equal sets are joined by a digest first. Of the rest, each text is compared with the
    first text of every band bucket it falls into; where that leaves a bucket in several groups, the
    members outside the first text's group are compared with all of its members, in blocks. So any
    two texts that share a bucket are compared unless they are joined already.
    """
    source = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    signed = stored(signatures(source, width))
    full = signed.where("n_shingles > 0 and id is not null")
    same = full.groupBy("set_a", "set_b").agg(F.min("id").alias("first"))
    classed = stored(full.select("id", "set_a", "set_b").join(same, ["set_a", "set_b"]).select("id", "first"))
    firsts = classed.where("id = first").select("id").distinct()

    buckets = full.join(firsts, "id", "left_semi").select("id", F.explode("bands").alias("band"))
    leaders = buckets.groupBy("band").agg(F.min("id").alias("leader"), F.max("id").alias("_last")).where("leader < _last")
    members = stored(buckets.join(leaders, "band").select("leader", "id").distinct())
    # Ids to look up grow with the corpus, so they are shuffled to the texts at every size, never broadcast.
    texts = stored(source.join(members.select("id").distinct().hint("merge"), "id").dropDuplicates(["id"]))

    first_pass = members.select("leader", "id", F.col("id").alias("part"), F.expr("id = leader").alias("asks"))
    links = stored(_links(dealt(first_pass, texts), width, percent))
    found = components(links)

    parts = members.join(found, "id", "left").select("leader", "id", F.coalesce("component", "id").alias("part"))
    led = parts.where("id = leader").select("leader", F.col("part").alias("_led"))
    parts = parts.join(led, "leader").withColumn("asks", F.expr("part <> _led")).drop("_led")
    # With a single other member, that one has been compared with the leader already.
    open_groups = parts.groupBy("leader").agg(F.count("*").alias("_n"), F.max("asks").alias("_open"))
    parts = parts.join(open_groups.where("_open and _n > 2").select("leader"), "leader", "left_semi")
    more = stored(_links(dealt(parts, texts), width, percent))
    joined = components(found.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))

    groups = classed.distinct().join(joined.withColumnRenamed("id", "first"), "first", "left")
    groups = groups.select("id", F.coalesce("component", "first").alias("component_id"))
    return (
        signed.select("id", "n_shingles")
        .join(groups, "id", "left")
        .select(
            F.col("id").alias(id),
            "n_shingles",
            F.coalesce("component_id", "id").alias("component_id"),
            F.expr("id is null or coalesce(component_id, id) = id").alias("kept"),
        )
    )
