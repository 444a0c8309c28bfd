"""Mined negatives against scoring every pair, on made-up vectors with odd rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ecoscope.llm import hard_negatives as mining
from ecoscope.llm.hard_negatives import hard_negatives, summaries

SCHEMA = "vec_id bigint, embedding array<float>, label int, slot string, score double"


def brute_force(rows):
    known = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a in (i for i in known if i % 10 == 0):
        label, own = known[a]
        scored = sorted((-sum(x * y for x, y in zip(own, v)), i, other) for i, (other, v) in known.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(n, i) for n, i, other in scored if other != label and 80 * -p <= 100 * -n <= 100 * -p]
            out |= {(a, positive, k, i, -p, -n) for k, (n, i) in enumerate(fits[:5], 1)}
    return out


@pytest.fixture(scope="module")
def vectors():
    """Clusters of vectors with copies, ties, other lengths, and rows that take no part."""
    rng, rows = random.Random(7), []
    centres = [[float(np.float32(rng.gauss(0, 0.3))) for _ in range(20)] for _ in range(6)]
    for i in range(400):
        v = [float(np.float32(x + rng.gauss(0, 0.1))) for x in rng.choice(centres)]
        rows.append((i, rows[-1][1] if i % 9 == 1 else v, rng.randrange(3)))
    rows += [(500, None, 1), (510, [1.0] * 20, None), (520, [float("nan")] * 20, 1), (530, [None, 1.0], 1), (540, [float("inf")], 0)]
    return rows + [(550, [0.5, 0.25], 1), (551, [0.5] * 40, 1), (552, [], 2), (560, [0.0] * 20, 0), (570, [-0.5] * 20, 77)]


@pytest.mark.parametrize("block", [8192, 7])
def test_equals_scoring_every_pair(spark, vectors, monkeypatch, block):
    monkeypatch.setattr(mining, "ANCHORS_PER_PASS", block)
    frame = spark.createDataFrame([(*r, "x", 0.5) for r in vectors + vectors[:30]], SCHEMA).repartition(5)
    got = hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(set(got)) > 300
    assert {tuple(r) for r in got} == brute_force(vectors)


def test_nothing_to_search(spark, vectors):
    frame = spark.createDataFrame([(*r, "x", 0.5) for r in vectors[:5]], SCHEMA)
    assert hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives(frame, F.lit(False)).count() == 0
    assert hard_negatives(frame.where("vec_id = 0"), F.lit(True)).count() == 0


def test_bounds_hold_the_inner_product():
    a, b = np.random.default_rng(3).normal(size=(2, 50, 32))
    exact, widths = a @ b.T, []
    for length in (32, 16, 4):
        (upper, lower), own = summaries(a, length), summaries(b, length)[0]
        assert (lower @ own.T <= exact + 1e-9).all() and (exact <= upper @ own.T + 1e-9).all()
        widths.append((upper @ own.T - lower @ own.T).mean())
    assert widths == sorted(widths, reverse=True)
