"""Near duplicates and repeated lines against brute force on small texts, with odd rows."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from ecoscope.llm.components import components
from ecoscope.llm.line_dedup import repeated_lines, without_repeated_lines
from ecoscope.llm.near_duplicates import near_duplicates
from ecoscope.llm.queries import texts_without_repeats

SCHEMA = "doc_id bigint, text string, leader string, part int"


def words_of(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", folded)


def shingles(text, width):
    w = words_of(text)
    return {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


def similar(a, b):
    return bool(a | b) and 100 * len(a & b) >= 80 * len(a | b)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: groups of edited copies, copies in another case, and odd rows."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    out = []
    for _ in range(25):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(20, 120))]
        for _ in range(rng.randint(1, 6)):
            copy = base.copy()
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            out.append(" ".join(copy))
    out += [out[0].upper(), out[0], None, "", " \t ", "one", "One", "one two", "\x0bone\ntwo", "ü" * 50_000, "a b " * 9000]
    return out


@pytest.mark.parametrize("width", [2, 5])
def test_groups_equal_all_pairs(spark, texts, width):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, SCHEMA), width=width).collect()}
    sets = [shingles(t, width) for t in texts]
    group = list(range(len(texts)))
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if similar(sets[a], sets[b])]
    for _ in texts:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].kept for i in range(len(texts))] == [i == g for i, g in enumerate(group)]


def test_null_and_repeated_ids(spark):
    rows = [(None, "a b c"), (4, "a b c"), (4, "a b c"), (7, "a b c"), (None, None)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, True), (0, 0, True), (4, 4, True), (4, 4, True), (7, 4, False),
    ]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(none).count() == 0
    assert repeated_lines(none).count() == 0
    assert without_repeated_lines(none).columns == ["doc_id", "text", "leader", "part", "lines_removed", "removed_lines", "n_links"]


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (91, 90), (5, 5)], "a bigint, b bigint")
    got = {r.id: r.component for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 90: 90, 91: 90}


def test_repeated_lines_equal_all_pairs(spark, texts):
    rng = random.Random(9)
    docs = [(i, "\n".join(rng.choice(texts) or "" for _ in range(rng.randint(1, 6))), "x", 1) for i in range(40)]
    docs += [(100, None, "x", 1), (101, "", "x", 1), (102, "\n\n", None, None), (None, "one", "x", 1)]
    frame = spark.createDataFrame(docs, SCHEMA)
    want, before = set(), []
    for i, text, *_ in docs:
        for n, line in enumerate((text or "").split("\n") if i is not None else []):
            own = shingles(line, 5)
            if any(similar(own, s) for s in before):
                want.add((i, n))
            before.append(own)
    own = [(i, n, shingles(line, 5)) for i, text, *_ in docs if i is not None for n, line in enumerate((text or "").split("\n"))]
    links = {(i, n): sum(similar(s, other) for *_, other in own) - 1 for i, n, s in own if (i, n) in want}
    assert {(r.doc_id, r.line): r.links for r in repeated_lines(frame).collect()} == links
    cut = {r.doc_id: r for r in without_repeated_lines(frame).collect()}
    assert len(cut) == len(docs)
    for i, text, *_ in docs:
        left = None if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if (i, n) not in want)
        assert cut[i].text == left
        assert cut[i].removed_lines == sorted(n for d, n in want if d == i)
        assert cut[i].n_links == sum(links[i, n] for n in cut[i].removed_lines)


def test_every_document_is_returned_without_its_repeats(spark, tmp_path):
    rows = [(1, "one\ntwo"), (2, "two\nthree"), (3, "four")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(tuple(r) for r in texts_without_repeats(spark, str(tmp_path)).collect())
    assert got == [(1, "one\ntwo", 0, [], 0), (2, "three", 1, [0], 1), (3, "four", 0, [], 0)]
