"""Progress of evaluations against counting every run at every hour."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from ecoscope.operators.timeline import hour_spans, progress_eta

START = datetime(2026, 3, 2)


def test_spans_cover_their_hours_once(spark):
    pairs = [(a, b) for a in range(0, 20) for b in range(a, 40)] + [(0, 10**6), (7, 7)]
    rows = spark.createDataFrame(pairs, "a bigint, b bigint").select("a", "b", hour_spans(F.col("a"), F.col("b")).alias("spans"))
    for a, b, spans in rows.collect():
        assert len(spans) <= 2 * (b - a + 2).bit_length()
        covered = sorted((s.place << s.size, (s.place + 1) << s.size) for s in spans)
        assert covered[0][0] == a and covered[-1][1] == b + 1
        assert all(x[1] == y[0] for x, y in zip(covered, covered[1:]))


def test_progress_equals_counting_at_every_hour(spark):
    rng, rows = random.Random(6), []
    hours = lambda x: START + timedelta(hours=x)
    for i in range(80):
        queued = rng.choice([0, 0.5, 3])
        start = None if i % 11 == 3 else queued + rng.choice([0, 1, 2.25, 7, 30])
        end = None if start is None or i % 7 == 2 else start + rng.choice([0.1, 1, 2, 5.5, 70])
        rows.append(("x" if i % 3 else "y", i, *(None if t is None else hours(t) for t in (queued, start, end)), 3600.0 * rng.randint(1, 200)))
    got = progress_eta(spark.createDataFrame(rows, "evaluation string, run_id bigint, queued_at timestamp, started_at timestamp, ended_at timestamp, time_limit double"))
    want = set()
    for name in ("x", "y"):
        own = [r for r in rows if r[0] == name]
        t0, last = min(r[2] for r in own), max(r[4] for r in own if r[4])
        for k in range(int((last - t0).total_seconds() // 3600) + 1):
            t = t0 + timedelta(hours=k)
            done = sum(r[4] is not None and r[4] <= t for r in own)
            running = [r for r in own if r[3] is not None and r[3] <= t and (r[4] is None or r[4] > t)]
            latest = max(running, key=lambda r: (r[3], r[1]), default=None)
            extra = latest[5] - (t - latest[3]).total_seconds() if latest else 0
            total = (len(own) - len(running)) * k * 3600 / done + extra if done else -1
            want.add((name, t, len(own), done, len(running), len(own) - done, None if total < 0 else round(total - k * 3600)))
    assert {tuple(r) for r in got.collect()} == want
