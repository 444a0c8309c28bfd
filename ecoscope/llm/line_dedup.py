"""Lines that repeat an earlier line, by an exact set-similarity join.

A line's tokens are its runs of five words. They are ordered by how rare they are in the corpus, and
two lines that are similar enough must share one of their first, rarest tokens. Only lines that do,
and whose lengths and token places allow the similarity, are compared on their full token sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecoscope.llm.storage import stored
from ecoscope.llm.words import BLOCK_BYTES, Words, blocks, buffers, hash_spans, mix, runs, spans, words

WIDTH = 5
#: Token counts are kept in a table of this many bits of the token's hash: a fixed size for any corpus.
COUNT_BITS = 16
#: Lines, or tokens of long lines, of one part of a group; two parts are compared at a time.
BLOCK, BLOCK_TOKENS = 256, 100_000
#: Shared tokens of two lines that are held at once.
PAIRS = 1 << 21


def _line_words(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Hashed words by line, with each line's text and its number in the text, from 0."""
    data, offsets = buffers(texts)
    breaks = np.flatnonzero(data == 10)
    owner = np.concatenate([np.arange(len(texts)), np.searchsorted(offsets, breaks, "right") - 1])
    first = np.concatenate([offsets[:-1], breaks + 1])
    order = np.lexsort((first, owner))
    owner, first = owner[order], first[order]
    number = np.arange(len(owner)) - np.searchsorted(owner, owner)
    starts, ends = spans(data, offsets)
    return Words(hash_spans(data, starts, ends), np.searchsorted(starts, [*first, len(data)])), owner, number


def _tokens(block: Words) -> tuple[np.ndarray, np.ndarray]:
    """Every token and its line: runs of five words, or the whole of a shorter line."""
    size = np.diff(block.bounds)
    line = np.repeat(np.arange(len(size)), size)
    left = np.repeat(block.bounds[1:], size) - np.arange(len(line))
    full = np.flatnonzero(left >= WIDTH)
    found, whose = [runs(block.hashes, WIDTH)[full]], [line[full]]
    for width in range(1, WIDTH):
        short = np.flatnonzero(size == width)
        at = block.bounds[short][:, None] + np.arange(width)
        found.append(runs(block.hashes[at.ravel()], width)[::width])
        whose.append(short)
    return np.concatenate(found), np.concatenate(whose)


def token_ranks(docs: DataFrame) -> np.ndarray:
    """By the leading bits of a token's hash: its place when they are ordered by their tokens' number in the whole corpus."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for _, texts in blocks(batch["text"]):
                tokens, _ = _tokens(_line_words(texts)[0])
                total += np.bincount((tokens >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["place", "n"])

    sums = docs.select("text").mapInArrow(counted, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n"))
    total = np.zeros(1 << COUNT_BITS, np.int64)
    for row in sums.collect():
        total[row["place"]] = row["n"]
    ranks = np.empty(len(total), np.uint64)
    ranks[np.argsort(total, kind="stable")] = np.arange(len(total))
    return ranks


def _rarest_first(tokens: np.ndarray, line: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The order of tokens by line, then by rank, then by the rest of their hash, packed into one number to sort."""
    bits = max(1, int(line.max(initial=0)).bit_length())
    rest = tokens << np.uint64(COUNT_BITS) >> np.uint64(COUNT_BITS + bits)
    rank = ranks[(tokens >> np.uint64(64 - COUNT_BITS)).astype(np.int64)] << np.uint64(64 - COUNT_BITS - bits)
    return np.argsort(line.astype(np.uint64) << np.uint64(64 - bits) | rank | rest)


def _line_prefixes(docs: DataFrame, ranks: np.ndarray, percent: int) -> DataFrame:
    """Per line with a word: its document, number, a digest of its token set, size, and its rarest tokens or none."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def prefixed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch["text"]):
                block, owner, number = _line_words(texts)
                tokens, line = _tokens(block)
                order = _rarest_first(tokens, line, shared.value)
                tokens, line = tokens[order], line[order]
                new = np.ones(len(line), bool)
                new[1:] = (tokens[1:] != tokens[:-1]) | (line[1:] != line[:-1])
                tokens, line = tokens[new], line[new]
                own, at, size = np.unique(line, return_index=True, return_counts=True)
                digest = np.add.reduceat(mix(tokens), at) if len(at) else np.empty(0, np.uint64)
                length = size - -(-percent * size // 100) + 1
                # Equal lines meet by their digest, so one of them carries the tokens of all in the block.
                again = np.ones(len(digest), bool)
                again[np.unique(digest, return_index=True)[1]] = False
                length[again] = 0
                inside = np.arange(len(line)) - np.repeat(at, size) < np.repeat(length, size)
                ends = pa.array(np.cumsum([0, *length]).astype(np.int32))
                ids = batch["id"].slice(first, len(texts)).take(pa.array(owner[own]))
                columns = [ids, pa.array(number[own].astype(np.int32)), pa.array(digest.view(np.int64)), pa.array(size.astype(np.int32))]
                lists = pa.ListArray.from_arrays(ends, pa.array(tokens[inside].view(np.int64)))
                yield pa.RecordBatch.from_arrays([*columns, lists], ["doc", "line", "id", "size", "prefix"])

    return docs.mapInArrow(prefixed, "doc bigint, line int, id bigint, size int, prefix array<bigint>")


def _groups(postings: DataFrame, percent: int) -> DataFrame:
    """Rows (token, id, size, place) -> (leader, id, size): lines that share a token in their prefixes.

    The lines of a token stand in order of size. Where the next line is too long for any line before it,
    a new group begins. A group of two also needs places that leave enough tokens to share.
    """

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 4
        for batch in batches:
            now = [np.concatenate([h, batch[c].to_numpy()]) for h, c in zip(held, ("token", "size", "id", "place"))]
            cut = int(np.searchsorted(now[0], now[0][-1])) if len(now[0]) else 0
            yield from _led(*(x[:cut] for x in now), percent)
            held = [x[cut:] for x in now]
        yield from _led(*held, percent)

    # Equal lines share an id and add nothing; they go where a token's lines meet, before any are sorted.
    ordered = postings.repartition("token").distinct().sortWithinPartitions("token", "size", "id")
    return ordered.mapInArrow(grouped, "leader bigint, id bigint, size bigint").distinct()


def _led(token: np.ndarray, size: np.ndarray, id: np.ndarray, place: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    if not len(token):
        return
    new = np.ones(len(token), bool)
    new[1:] = (token[1:] != token[:-1]) | (100 * size[:-1] < percent * size[1:])
    at = np.flatnonzero(new)
    count = np.diff([*at, len(token)])
    leader, last = np.minimum.reduceat(id, at), np.maximum.reduceat(id, at)
    good = leader < last
    two = at[(count == 2) & good]
    left = np.minimum(size[two] - place[two], size[two + 1] - place[two + 1])
    good[(count == 2) & good] = left * (100 + percent) >= percent * (size[two] + size[two + 1])
    rows = np.repeat(good, count)
    columns = [np.repeat(leader, count)[rows], id[rows], size[rows].astype(np.int64)]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["leader", "id", "size"])


def _dealt(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Rows (leader, id, size) -> (cell, part, id and the columns of ``texts``), so that any two lines of a leader meet once.

    A leader's lines are cut into parts of about ``BLOCK`` lines or ``BLOCK_TOKENS`` tokens. Lines of one part
    meet in a cell of their own, in which ``part`` is the line's id, those of two parts in a cell for the two.
    """
    share = F.greatest(F.lit(1 / BLOCK), F.col("size") / BLOCK_TOKENS)
    counts = members.groupBy("leader").agg(F.ceil(F.sum(share)).alias("_m"))
    rows = members.join(counts, "leader").withColumn("_h", F.pmod(F.xxhash64("id"), "_m"))
    rows = rows.select("leader", "id", "_h", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_m") - 1)).alias("_j"))
    cell = F.xxhash64("leader", F.least("_h", "_j"), F.greatest("_h", "_j")).alias("cell")
    placed = rows.select(cell, "leader", F.when(F.col("_h") == F.col("_j"), F.col("id")).otherwise(F.col("_h")).alias("part"), "id")
    return placed.join(texts.hint("merge"), "id").repartition("cell").sortWithinPartitions("cell", "id")


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut rows sorted by cell into tables of whole cells, of about ``BLOCK_BYTES`` of text or one cell each."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held else table
        if not len(table):
            continue
        keys = table["cell"].to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        size = np.cumsum(pc.binary_length(table["text"]).to_numpy().astype(np.int64))
        first = 0
        while len(cuts := cuts[cuts > first]):
            before = size[first - 1] if first else 0
            last = int(cuts[max(0, np.searchsorted(size[cuts - 1], before + BLOCK_BYTES, "right") - 1)])
            yield table.slice(first, last - first)
            first = last
        held = table.slice(first)
    if held:
        yield held


def _similar(token: np.ndarray, row: np.ndarray, cell: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (a, b) of rows of one cell, a < b, whose sets of tokens have a Jaccard similarity of ``percent`` % or more."""
    token = token ^ mix(cell.view(np.uint64))[row]
    order = np.lexsort((row, token))
    token, row = token[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (token[1:] != token[:-1]) | (row[1:] != row[:-1])
    token, row = token[new], row[new]
    size = np.bincount(row, minlength=len(cell))
    # Each row meets the later rows of its tokens.
    starts = np.flatnonzero(np.r_[True, token[1:] != token[:-1]]) if len(token) else np.empty(0, np.int64)
    runs_of = np.diff(starts, append=len(token))
    count = np.repeat(starts + runs_of, runs_of) - np.arange(len(token)) - 1
    at = np.flatnonzero(count)
    at = at[np.argsort(row[at], kind="stable")]
    total, ends = np.cumsum(count[at]), np.flatnonzero(np.diff(row[at], append=-1)) + 1
    first = 0
    while first < len(at):
        before = total[first - 1] if first else 0
        open_ends = ends[ends > first]
        last = int(open_ends[max(0, np.searchsorted(total[open_ends - 1], before + PAIRS, "right") - 1)])
        own, n = at[first:last], count[at[first:last]]
        other = np.arange(n.sum()) + np.repeat(own + 1 - np.cumsum(n) + n, n)
        pairs, common = np.unique(np.repeat(row[own], n) * len(cell) + row[other], return_counts=True)
        a, b = np.divmod(pairs, len(cell))
        good = 100 * common >= percent * (size[a] + size[b] - common)
        yield a[good], b[good]
        first = last


def repeated_lines(docs: DataFrame, text: str = "text", id: str = "doc_id", percent: int = 80) -> DataFrame:
    """Rows (id, line, links): the lines of ``docs`` that are like an earlier one, numbered from 0 in their text.

    Lines are split at line feeds and come in order of document id, then of place. A line repeats an
    earlier one if the Jaccard similarity of their sets of five-word runs (the whole line if shorter; A-Z
    as a-z) is ``percent`` % or more, whether or not that one repeats another in turn. Lines without a
    word repeat nothing. Ids are integers; documents without id or text are not compared. ``links`` is
    the number of all other lines, earlier or later, that the line is like. Ids name one text each: a row
    that is there twice is one place, and its lines do not repeat each other.
    """
    source = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    source = source.where("id is not null and text <> ''")
    lines = stored(_line_prefixes(source, token_ranks(source), percent))
    firsts = lines.groupBy("id").agg(F.min(F.struct("doc", "line")).alias("first"), F.count("*").alias("n"))
    firsts = stored(firsts.select("id", "first.*", "n"))

    postings = lines.select("id", "size", F.posexplode("prefix").alias("place", "token"))
    members = stored(_groups(postings, percent))
    wanted = members.groupBy("id").agg(F.collect_set("leader").alias("leaders")).join(firsts, "id")
    wanted = wanted.groupBy("doc").agg(F.collect_list(F.struct("id", "doc", "line", "n", "leaders")).alias("wanted"))
    # The outer transform splits each text once for all its wanted lines.
    picked = F.transform(
        F.array(F.split("text", "\n")),
        lambda parts: F.transform("wanted", lambda w: w.withField("text", F.get(parts, w["line"]))),
    )
    texts = source.withColumnRenamed("id", "doc").join(wanted.hint("merge"), "doc").select(F.inline(F.flatten(picked)))
    texts = stored(texts.where("text is not null").dropDuplicates(["id"]))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_cells(batches):
            ids, doc, line, n, leader, part = (table[c].to_numpy() for c in ("id", "doc", "line", "n", "leader", "part"))
            leaders = table["leaders"].combine_chunks()
            least = np.minimum.reduceat(leaders.flatten().to_numpy(), np.cumsum([0, *pc.list_value_length(leaders).to_numpy()[:-1]]))
            token, row = _tokens(words(table["text"].combine_chunks()))
            links, alike = np.zeros(len(ids), np.int64), np.zeros(len(ids), bool)
            for a, b in _similar(token, row, table["cell"].to_numpy(), percent):
                good = (part[a] != part[b]) & (ids[a] != ids[b])
                # Two lines may meet under several leaders; they count under the smallest.
                for i in np.flatnonzero(good & (least[a] < leader[a]) & (least[b] < leader[b])):
                    both = set(leaders[a[i]].as_py()).intersection(leaders[b[i]].as_py())
                    good[i] = min(both) == leader[a[i]]
                a, b = a[good], b[good]
                np.add.at(links, a, n[b])
                np.add.at(links, b, n[a])
                first = (doc[a] < doc[b]) | ((doc[a] == doc[b]) & (line[a] < line[b]))
                alike[np.where(first, b, a)] = True
            found = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (ids, alike, links)], ["id", "alike", "links"])

    alike = _dealt(members, texts).mapInArrow(compared, "id bigint, alike boolean, links bigint")
    alike = alike.groupBy("id").agg(F.max("alike").alias("alike"), F.sum("links").alias("links"))
    links = (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("links")
    known = firsts.join(alike, "id", "left").select("id", "alike", links, F.struct("doc", "line").alias("first"))
    repeats = lines.select("id", "doc", "line").join(known, "id").where("alike or struct(doc, line) <> first")
    return repeats.select(F.col("doc").alias(id), "line", "links")


def without_repeated_lines(docs: DataFrame, text: str = "text", id: str = "doc_id", percent: int = 80) -> DataFrame:
    """``docs`` with the lines of :func:`repeated_lines` taken out of ``text``; all other columns and rows stay.

    Adds ``lines_removed``, their numbers as ``removed_lines``, and ``n_links``, the sum of their links.
    A text that loses all its lines becomes empty; a null text stays null.
    """
    gone = repeated_lines(docs, text, id, percent).groupBy(id)
    gone = gone.agg(F.sort_array(F.collect_set("line")).alias("_gone"), F.sum("links").alias("_links"))
    rows = docs.join(gone.hint("merge"), id, "left")
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("_gone", i))
    return (
        rows.withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")))
        .withColumn("lines_removed", F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")))
        .withColumn("removed_lines", F.coalesce("_gone", F.array().cast("array<int>")))
        .withColumn("n_links", F.coalesce("_links", F.lit(0)))
        .drop("_gone", "_links")
    )
