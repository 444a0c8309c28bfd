"""The n-gram join against comparing all pairs, on made-up texts with odd rows."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from ecoscope.llm import ngram_join
from ecoscope.llm.ngram_join import ORDERS, first_shingles, matches, similar_documents

SCHEMA = "doc_id bigint, text string, leader string, part int"


def shingles(text, width=5):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


def groups(rows):
    """(id, set size, smallest linked id) of every row, by all pairs."""
    sets = [shingles(t) for _, t in rows]
    group = {i: i for i, _ in rows}
    links = [(rows[a][0], rows[b][0]) for a, b in combinations(range(len(rows)), 2) if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return sorted((i, len(s), group[i]) for (i, _), s in zip(rows, sets))


@pytest.fixture(scope="module")
def rows():
    """Groups of edited copies that drift apart, texts around a common passage, copies in another case, and odd texts."""
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(500)]
    passage = " ".join(rng.choice(vocabulary) for _ in range(60))
    out = []
    for _ in range(12):
        text = [rng.choice(vocabulary) for _ in range(rng.randint(30, 200))]
        for _ in range(rng.randint(1, 12)):
            text = text.copy()
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            out.append(" ".join(text))
    out += [f"{passage} {' '.join(rng.choice(vocabulary) for _ in range(rng.randint(0, 25)))}" for _ in range(60)]
    out += [out[0].upper(), None, "", " \t ", "one", "One", "one two", "\x0bone\ntwo", "ü" * 50_000, "a b " * 9000]
    rng.shuffle(out)
    return list(enumerate(out))


def test_groups_equal_all_pairs(spark, rows, monkeypatch):
    monkeypatch.setattr(ngram_join, "SHINGLES", 400)
    got = similar_documents(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)).collect()
    assert sorted(tuple(r) for r in got) == groups(rows)


def test_repeated_and_missing_ids(spark):
    rows = [(None, "a b c"), (4, "a b c"), (4, "d e f"), (7, "d e f"), (9, "a b c"), (2, "x"), (None, None)]
    got = similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    want = [(2, 1, 2), (4, 1, 4), (4, 1, 4), (7, 1, 4), (9, 1, 4)]
    assert sorted(tuple(r) for r in got if r.doc_id is not None) == want and len(got) == len(rows)
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_similar_sets_share_first_shingles_in_every_order():
    rng = np.random.default_rng(2)
    classes = rng.integers(0, 4, 1 << ngram_join.COUNT_BITS).astype(np.uint8)
    for n in (1, 2, 5, 9, 100, 333):
        for _ in range(20):
            base = rng.integers(0, 1 << 63, n * 2).astype(np.uint64)
            union = max(1, len(base) * 5 // 8)
            common = -(-80 * union // 100)
            extra = union - common
            a, b = np.unique(base[: common + extra // 2]), np.unique(np.concatenate([base[:common], base[common + extra // 2 : union]]))
            for k in range(ORDERS):
                assert len(np.intersect1d(first_shingles(a, classes, k, 80), first_shingles(b, classes, k, 80)))
            assert [list(hit) for _, hit in matches([a, b], 1, classes, 80)] == [[1]]
