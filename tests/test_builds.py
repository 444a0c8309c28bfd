"""Runtime sources and builds on hand-made rows."""

import random
from datetime import datetime, timedelta

from ecoscope.operators import builds as B


def test_resolved_refs(spark):
    tags = [("home/rt", t) for t in ("v1.9.0", "v1.10.0", "v1.11.0-rc1", "nightly", "v1.10")] + [("other/rt", "v2.0.0-beta")]
    want = {
        ("stable", "home/rt", "v1.10.0", None, None), ("stable~2^", "home/rt", "v1.10.0", "~2^", None),
        ("home/rt#main^", "home/rt", "main", "^", None), ("other/rt#stable", "other/rt", "stable", None, "no_release"),
        ("a#b#c", None, None, None, "invalid_spec"), ("Stable", "home/rt", "Stable", None, None), (" x~\n1", "home/rt", " x", "~\n1", None),
        ("#", "", "", None, None),
    }
    specs = spark.createDataFrame([(r[0],) for r in want] * 2, "spec string")
    assert {tuple(r) for r in B.resolve_refs(specs, spark.createDataFrame(tags, "repo string, tag string"), "home/rt").collect()} == want


def test_bisection_equals_search(spark):
    """Made-up builds, several on some days and none on others, against looking through all of them."""
    rng, start = random.Random(9), datetime(2026, 3, 5)
    key = f"build_{B.DEFAULT_TRIPLET}"
    rows = []
    for i in range(40):
        created = start + timedelta(hours=rng.choice([0, 1, 5, 30, 31, 75, 100, 140]))
        text = "soon" if i == 3 else created.strftime("%Y-%m-%dT%H:%M:%SZ")
        rows.append((f"b{i}", i, "main" if i % 5 else "dev", "failed" if i % 7 == 1 else "passed", text, [(key if i % 6 else "test",), (None,)]))
    builds = spark.createDataFrame(rows, "build_id string, number bigint, branch string, state string, created_at string, jobs array<struct<step_key:string>>")
    good = sorted((r[4], r[1], r[0]) for r in rows if r[2] == "main" and r[3] == "passed" and r[4] != "soon" and r[5][0][0] == key)
    began = {f"e{k}": start + timedelta(hours=h) for k, h in enumerate([-9, 0, 2, 29, 60, 101, 150])}
    pairs = [("nightly", a, b, p) for a in began for b in began if a < b for p in ("B", "a", "B")]
    want = set()
    for config, a, b, _ in pairs:
        i, j = (sum(g[0] <= began[e].strftime("%Y-%m-%dT%H:%M:%SZ") for g in good) for e in (a, b))
        suspects = good[i:j] if i and j else []
        name = lambda n: good[n - 1][2] if n else None
        want.add((config, a, b, ("B", "a"), name(i), name(j), j - i if i and j else None, suspects[(len(suspects) - 1) // 2][2] if suspects else None))
    regressions = spark.createDataFrame(pairs, "configuration string, last_good string, first_bad string, package string")
    times = spark.createDataFrame(list(began.items()), "evaluation string, at timestamp")
    got = B.runtime_bisect(regressions, times, B.runtime_builds(builds)).collect()
    assert {(*r[:3], tuple(r[3]), *r[4:]) for r in got} == want and len(got) == len(want)
