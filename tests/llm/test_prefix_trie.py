"""The conversation trie against a plain dictionary of all beginnings, on made-up chat turns."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from ecoscope.llm.prefix_trie import gathered, prefix_trie

SCHEMA = "conv_id bigint, turns array<struct<role:string,text:string>>, top string, heads int"


def plain_trie(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations:
        turns = tuple((r or "", t or "") for r, t in turns or [])
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
        ends[turns].append(conv)
    own = {k: (len(m) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", k[-1][1])) if k else 0 for k, m in members.items()}
    children, leaves, saved = (defaultdict(int) for _ in range(3))
    for k in members:
        children[k[:-1]] += bool(k)
    for k in members:
        for d in range(len(k) + 1):
            leaves[k[:d]] += not children[k]
            saved[k[:d]] += own[k]
    digest = lambda k: sha256(",".join(map(str, sorted(ends[k]))).encode()).hexdigest()
    return {(min(m), len(k), min(members[k[:-1]]) if k else None, len(m), children[k], leaves[k], saved[k], digest(k)) for k, m in members.items()}


@pytest.fixture(scope="module")
def conversations():
    """Conversations that share beginnings, with copies, long common starts, and odd turns."""
    rng = random.Random(11)
    turn = lambda n: (rng.choice(["user", "assistant"]), f"say {rng.randrange(n)}\tand\x0b more" * rng.randrange(1, 3))
    start = [("system", "be  brief")] + [turn(1) for _ in range(20)]
    rows = [(i, [turn(2) for _ in range(rng.randrange(8))]) for i in range(150)]
    rows += [(1000 + i, start[: rng.randrange(22)] + [turn(3) for _ in range(i % 3)]) for i in range(60)]
    rows += [(2000 + i, start) for i in range(40)]
    return rows + [(3000, None), (3001, []), (3002, [("a", "bc")]), (3003, [("ab", "c")]), (3004, [(None, None)]), (3005, [("", "")])]


@pytest.mark.parametrize("container", [1, 6, 1000])
def test_equals_plain_trie(spark, conversations, container):
    frame = spark.createDataFrame([(*r, "x", 1) for r in conversations], SCHEMA).repartition(4)
    got = prefix_trie(frame, container=container).collect()
    want = plain_trie(conversations)
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == want


def test_small_tables(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    only = prefix_trie(spark.createDataFrame([(5, [], "x", 1), (None, None, None, None)], SCHEMA)).collect()
    assert {tuple(r) for r in only} == plain_trie([(5, [])])


def test_gathered_turns(spark):
    rows = [(1, 2, "b", "two"), (1, None, "a", None), (1, 0, None, "zero"), (1, 2, "a", "two"), (1, 2, "a", "two"), (None, 1, "x", "y")]
    got = gathered(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in got] == [
        (1, [("a", ""), ("", "zero"), ("a", "two"), ("a", "two"), ("b", "two")])
    ]
