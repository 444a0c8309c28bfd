"""Installable and held-back versions against plain searches of a made-up registry."""

import random

from ecoscope.operators import resolution as R
from ecoscope.sources import schema

VERSIONS = ["0.9.0", "1.0.0-rc1", "1.0.0", "1.5.0", "2.0.0"]
CONFIGS = [{"configuration": c, "runtime_version": v} for c, v in (("old", "1.0.0"), ("new", "2.0.0"), ("nightly", "nightly"))]


def _registry(seed=3):
    """Packages with random ranges of dependencies and bounds, cycles and unregistered names among them."""
    rng = random.Random(seed)
    span = lambda: (rng.choice([None, *VERSIONS[:3]]), rng.choice([None, None, *VERSIONS[3:]]))
    names, rows = [f"P{i}" for i in range(25)], []
    for i, name in enumerate(names):
        own = sorted(rng.sample(VERSIONS, rng.randint(1, 5)), key=VERSIONS.index)
        deps = [(*span(), rng.sample(names + ["corert", "Bundled"], rng.randint(0, 2)) + ["Ghost"] * (rng.random() < 0.06)) for _ in range(rng.randint(0, 2))]
        rules = [(*span(), rng.choice(names + ["corert"] * 9), [span() for _ in range(rng.choice([1, 1, 1, 2, 0]))]) for _ in range(rng.randint(0, 4))]
        rows.append((f"u{i}", "R", name, [(v, None, None, None) for v in own + ["odd"] * (i == 1) + own[:1]], deps, rules))
    rows += [("a", "R", "CycleA", [("1.0.0",) + (None,) * 3], [(None, None, ["CycleB"])], []), ("b", "R", "CycleB", [("1.0.0",) + (None,) * 3], [(None, None, ["CycleA"])], [])]
    return rows + [("n", "R", "Nothing", [], [], []), ("p0", "R", "P0", [("2.0.0",) + (None,) * 3], [], [])]


def _inside(v, lo, hi):
    at = VERSIONS.index
    return v in VERSIONS and (lo is None or at(v) >= at(lo)) and (hi is None or at(v) < at(hi))


def _bounds(row, version, target):
    return [allowed for lo, hi, name, allowed in row[5] if name == target and _inside(version, lo, hi)]


def _needs(row, version):
    return {n for lo, hi, names in row[4] if _inside(version, lo, hi) for n in names} - {"corert"}


def _fits(bounds, v):
    return all(any(_inside(v, lo, hi) for lo, hi in allowed) for allowed in bounds)


def test_installable_versions(spark):
    rows = _registry()
    want = set()
    for config, runtime in (("old", "1.0.0"), ("new", "2.0.0")):
        usable = {(r[0], v[0]): r for r in rows for v in r[3] if v[0] in VERSIONS and _fits(_bounds(r, v[0], "corert"), runtime)}
        while True:
            met = lambda r, v, need: (need == "Bundled" and config == "new") or any(o[2] == need and _fits(_bounds(r, v, need), w) for (_, w), o in usable.items())
            bad = [k for k, r in usable.items() if not all(met(r, k[1], n) for n in _needs(r, k[1]))]
            if not bad:
                break
            for k in bad:
                del usable[k]
        for r in rows:
            own = {v[0] for v in r[3]}
            top = max((v for v in own if v in VERSIONS), key=VERSIONS.index, default=None)
            want.add((config, r[0], r[2], len(own), sum((r[0], v) in usable for v in own), (r[0], top) in usable if own else None))
    bundled = spark.createDataFrame([("2.0.0", "Bundled"), ("nightly", "Ghost")], "runtime_version string, package string")
    got = R.installable_packages(spark.createDataFrame(rows, schema("registry_packages")), CONFIGS, bundled).collect()
    assert {tuple(r) for r in got} == want
    assert len({r[4] == 0 for r in want if r[3]}) == 2 and ("old", "a", "CycleA", 1, 1, True) in want


def test_held_back_dependencies(spark):
    rows, want = _registry(5), set()
    known = {}
    for r in rows:
        known.setdefault(r[2], []).extend(v[0] for v in r[3] if v[0] in VERSIONS)
    best = lambda versions: max(versions, key=VERSIONS.index, default=None)
    for r in (r for r in rows if r[3]):
        own = best([v[0] for v in r[3] if v[0] in VERSIONS])
        for need in _needs(r, own):
            bounds, versions = _bounds(r, own, need), known.get(need)
            if versions and not _fits(bounds, best(versions)):
                want.add((r[0], r[2], own, need, best(versions), best([v for v in versions if _fits(bounds, v)])))
    rows += [("x", "R", "Held", [("1.0.0",) + (None,) * 3], [(None, None, ["CycleA", "P0"])], [(None, None, "CycleA", []), (None, None, "P0", [(None, "2.0.0")])])]
    want |= {("x", "Held", "1.0.0", "CycleA", "1.0.0", None), ("x", "Held", "1.0.0", "P0", "2.0.0", best([v for v in known["P0"] if v != "2.0.0"]))}
    got = R.held_back_dependencies(spark.createDataFrame(rows, schema("registry_packages"))).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
