"""The trie of shared conversation beginnings, built as a burst trie.

Every conversation is a path of node ids. Paths are held in containers, each under the node that all
its paths pass. A container with too many paths is burst: its paths move into containers one turn
deeper, and its node becomes a head of the trie. What remains is small enough for one task to sort and
sweep into nodes; the heads are then summed up from the containers below them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from hashlib import blake2b, sha256
from itertools import groupby, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecoscope.llm.storage import stored
from ecoscope.llm.words import blocks, buffers, spans

#: Distinct conversations that a container holds at most.
CONTAINER = 1000

_SUMS = "conv bigint, depth int, parent_conv bigint, n bigint, children bigint, leaves bigint, saved bigint, ends string"


def gathered(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, role, text) -> (conv_id, turns): each conversation's (role, text) in order of ``turn``.

    A null turn comes first, equal ones stand in order of role and text, and null roles and texts become
    empty. Repeated rows are turns of their own. Rows without conv_id are left out.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.transform(F.sort_array(F.collect_list(said)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return turns.where("conv_id is not null").groupBy("conv_id").agg(ordered.alias("turns"))


def _paths(conversations: DataFrame) -> DataFrame:
    """(conv, path, words): the node ids that a conversation passes, and the number of words in each one's text.

    A node's id is a digest of its parent's id and its turn, so equal ids mean equal beginnings.
    """

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum([0, *batch["turns"].value_lengths().to_pylist()]).astype(np.int32)
            role, text = (pc.fill_null(pc.struct_field(batch["turns"].flatten(), [i]), "") for i in (0, 1))
            counts = [np.empty(0, np.int64)]
            for _, part in blocks(text):
                data, offsets = buffers(part)
                counts.append(np.diff(np.searchsorted(spans(data, offsets)[0], offsets)))
            ids, firsts, last = [], set(ends.tolist()), b""
            for i, (who, what) in enumerate(zip(role, text)):
                who = who.as_py().encode()
                digest = blake2b(b"" if i in firsts else last, digest_size=16)
                digest.update(len(who).to_bytes(8) + who + what.as_py().encode())
                ids.append(last := digest.digest())
            columns = [pa.array(ids, pa.binary()), pa.array(np.concatenate(counts))]
            lists = [pa.ListArray.from_arrays(pa.array(ends), c) for c in columns]
            yield pa.RecordBatch.from_arrays([batch["conv"], *lists], ["conv", "path", "words"])

    return conversations.mapInArrow(identified, "conv bigint, path array<binary>, words array<bigint>")


def _ends(paths: DataFrame) -> DataFrame:
    """(end, ends): the digest of the ids of all conversations that end at a node, in ascending order.

    The ids of a node with very many are sorted and written by several tasks, and only their joined
    texts meet.
    """

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = groupby(zip(batch["end"].to_pylist(), batch["conv"].to_pylist()), lambda r: r[0])
            parts = [(end, [conv for _, conv in group]) for end, group in rows]
            columns = [[end for end, _ in parts], [c[0] for _, c in parts], [",".join(map(str, c)) for _, c in parts]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.string()))], ["end", "first", "ids"])

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for end, parts in groupby(_rows(batches), lambda r: r["end"]):
            digest = sha256(next(parts)["ids"].encode())
            for part in parts:
                digest.update(b"," + part["ids"].encode())
            yield pa.RecordBatch.from_pylist([{"end": end, "ends": digest.hexdigest()}])

    rows = paths.select("end", "conv").repartitionByRange("end", "conv").sortWithinPartitions("end", "conv")
    parts = rows.mapInArrow(written, "end binary, first bigint, ids string")
    return parts.repartition("end").sortWithinPartitions("end", "first").mapInArrow(digested, "end binary, ends string")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _burst(paths: DataFrame, most: int) -> DataFrame:
    """(end, burst): for each path that passes oversized containers, how many of its nodes become heads.

    Each round counts the paths of the next containers, first two turns deep, then twice as many as the
    round before, and goes on with the paths whose last counted container is oversized too.
    """
    rounds, depth, step = [], 0, 2
    while not rounds or not rounds[-1].where(F.col("burst") == step // 2).isEmpty():
        if rounds:
            paths = paths.join(rounds[-1].where(F.col("burst") == step // 2), "end", "left_semi")
        nodes = paths.select("end", F.explode(F.slice("path", depth + 1, step)).alias("node"))
        large = stored(nodes.groupBy("node").agg(F.count("*").alias("n")).where(F.col("n") > most))
        rounds.append(stored(nodes.join(large, "node").groupBy("end").agg(F.count("*").alias("burst"))))
        depth, step = depth + step, step * 2
    return reduce(DataFrame.union, rounds).groupBy("end").agg(F.sum("burst").cast("int").alias("burst"))


def _sweep(rows: Iterable[dict]) -> Iterator[dict]:
    """The nodes of one container from its sorted paths, parents first."""
    nodes: list[dict] = []
    open_nodes: list[dict] = []
    last: list[bytes] = []
    for row in rows:
        path, words = row["path"][row["burst"] :], row["words"][row["burst"] :]
        shared = sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(path, last)))
        del open_nodes[shared:]
        for i in range(shared, len(path)):
            parent = open_nodes[-1] if open_nodes else None
            node = {"conv": row["conv"], "depth": row["burst"] + i + 1, "n": 0, "words": words[i], "children": 0, "leaves": 0, "saved": 0, "ends": None}
            nodes.append(node | {"parent": parent})
            open_nodes.append(nodes[-1])
        for node in open_nodes:
            node["n"] += row["n"]
            node["conv"] = min(node["conv"], row["conv"])
        open_nodes[-1]["ends"], last = row["ends"], path
    nodes[0] |= {"top": row["top"], "heads": row["heads"], "head_words": row["head_words"]}
    for node in reversed(nodes):
        node["leaves"] = node["leaves"] or 1
        node["saved"] += (node["n"] - 1) * node["words"]
        if parent := node["parent"]:
            parent["children"] += 1
            parent["leaves"] += node["leaves"]
            parent["saved"] += node["saved"]
            node["parent_conv"] = parent["conv"]
    return iter(nodes)


def _swept(containers: DataFrame) -> DataFrame:
    """All nodes of all containers; the top one of each names the heads above it."""
    names = ["conv", "depth", "parent_conv", "n", "children", "leaves", "saved", "ends", "top", "heads", "head_words"]
    whole, text = pa.int64(), pa.string()
    types = [whole, pa.int32(), *[whole] * 5, text, pa.binary(), pa.list_(pa.binary()), pa.list_(whole)]
    schema = pa.schema(list(zip(names, types)))

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for _, rows in groupby(_rows(batches), lambda r: r["top"]):
            held += [{name: node.get(name) for name in names} for node in _sweep(rows)]
            if len(held) >= 5000:
                yield pa.RecordBatch.from_pylist(held, schema)
                held = []
        yield pa.RecordBatch.from_pylist(held, schema)

    ordered = containers.repartition("top").sortWithinPartitions("top", "path")
    return ordered.mapInArrow(sweep, f"{_SUMS}, top binary, heads array<binary>, head_words array<bigint>")


def _heads(tops: DataFrame) -> DataFrame:
    """The heads' rows, with their node id and their parent's, summed up from what hangs below them.

    ``tops`` has a row for each container's top node, and one for each path that ends at a head.
    """
    each = F.posexplode(F.arrays_zip(F.col("heads").alias("node"), F.col("head_words").alias("words"))).alias("depth", "head")
    above = tops.select("top", "conv", "n", "leaves", "saved", "ends", "ended", F.size("heads").alias("last"), each)
    above = above.select("*", "head.*", (F.col("depth") == F.col("last") - 1).alias("own"))
    sums = above.groupBy("node", "depth", "words").agg(
        F.min("conv").alias("conv"),
        F.sum("n").alias("n"),
        F.sum("leaves").alias("leaves"),
        F.sum("saved").alias("saved"),
        F.sum((F.col("own") & ~F.col("ended")).cast("long")).alias("children"),
        F.max(F.when(F.col("own") & F.col("ended"), F.col("ends"))).alias("ends"),
        F.min("top").alias("top"),
    )
    sums = stored(sums)
    lines = sums.select("node", "depth", "n", "words", "top").join(tops.select("top", "heads"), "top")
    lines = lines.select("depth", ((F.col("n") - 1) * F.col("words")).alias("saved"), F.posexplode(F.slice("heads", 1, F.col("depth") + 1)).alias("at", "node"), F.expr("get(heads, depth - 1)").alias("parent"))
    more = lines.groupBy("node").agg(
        F.sum("saved").alias("more_saved"),
        F.sum((F.col("at") == F.col("depth") - 1).cast("long")).alias("more_children"),
        F.max(F.when(F.col("at") == F.col("depth"), F.col("parent"))).alias("parent"),
    )
    return sums.join(more, "node").select(
        "node", "parent", "conv", "depth", "n", (F.col("children") + F.col("more_children")).alias("children"),
        F.greatest("leaves", F.lit(1)).alias("leaves"), (F.col("saved") + F.col("more_saved")).alias("saved"), "ends",
    )


def prefix_trie(conversations: DataFrame, id: str = "conv_id", turns: str = "turns", container: int = CONTAINER) -> DataFrame:
    """One row for each distinct beginning of conversations, from the empty one (depth 0) down.

    ``turns`` is an array of (role, text). Two conversations share a node if their first ``depth`` turns
    are equal; a node's members are the conversations that pass it or end there. Returns ``conv_id`` (the
    smallest member), ``depth``, ``parent_conv_id`` (null at depth 0), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (nodes without children in the node's subtree, itself included), ``saved_tokens`` (words
    that sharing the subtree's turns saves: for each of its nodes, members less one times the words of its
    last text) and ``ends_sha256``, the digest of the comma-joined ids of the members that end there.

    Ids are integers; rows without one are left out, and rows that repeat one are conversations of their
    own. Null turns, roles and texts count as empty. Other columns are not read. No rows give no nodes.
    """
    empty = F.array().cast("array<struct<role:string,text:string>>")
    rows = conversations.select(F.col(id).cast("long").alias("conv"), F.coalesce(turns, empty).alias("turns"))
    paths = _paths(rows.where("conv is not null"))
    paths = stored(paths.withColumn("end", F.coalesce(F.expr("get(path, size(path) - 1)"), F.lit(b""))))
    distinct = paths.groupBy("end").agg(F.min("conv").alias("conv"), F.count("*").alias("n"), F.first("path").alias("path"), F.first("words").alias("words"))
    distinct = stored(distinct.join(_ends(paths), "end"))

    placed = distinct.join(_burst(distinct.select("end", "path"), container), "end", "left").fillna(0, ["burst"])
    placed = stored(
        placed.withColumn("top", F.expr("get(path, burst)"))
        .withColumn("heads", F.concat(F.array(F.lit(b"")), F.expr("slice(path, 1, burst)")))
        .withColumn("head_words", F.concat(F.array(F.lit(0).cast("long")), F.expr("slice(words, 1, burst)")))
    )
    nodes = stored(_swept(placed.where("top is not null")))

    columns = ["top", "conv", "n", "leaves", "saved", "ends", "heads", "head_words", "ended"]
    below = nodes.where("top is not null").withColumn("ended", F.lit(False)).select(columns)
    at = placed.where("top is null").withColumn("top", F.col("end")).withColumn("ended", F.lit(True))
    at = at.withColumn("leaves", F.lit(0).cast("long")).withColumn("saved", F.lit(0).cast("long")).select(columns)
    heads = stored(_heads(below.union(at)))

    sums = ["conv", "depth", "n", "children", "leaves", "saved", "ends"]
    tops = nodes.where("top is not null").select(F.element_at("heads", -1).alias("parent"), *sums).union(heads.select("parent", *sums))
    tops = tops.join(heads.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv")), "parent", "left")
    return nodes.where("top is null").select(*sums, "parent_conv").union(tops.select(*sums, "parent_conv")).select(
        F.col("conv").alias("conv_id"),
        F.col("depth").cast("long").alias("depth"),
        F.col("parent_conv").alias("parent_conv_id"),
        F.col("n").alias("n_convs"),
        F.col("children").alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
