"""Root-cause failures against a plain recount on hand-made attempts and a small graph."""

from ecoscope.operators import attempts as A

# Edges of a small graph with a cycle (c <-> d) and a self-loop (s).
EDGES = [("a", "b"), ("b", "c"), ("c", "d"), ("d", "c"), ("e", "a"), ("s", "s"), ("f", "zz")]
# Last attempts: (evaluation, configuration, package, status).
LAST = [
    ("e1", "A", "a", "fail"), ("e1", "A", "b", "test"), ("e1", "A", "c", "crash"), ("e1", "A", "d", "fail"),
    ("e1", "A", "e", "fail"), ("e1", "A", "s", "fail"), ("e1", "A", "f", "kill"),
    ("e1", "B", "a", "fail"), ("e1", "B", "c", "test"), ("e1", "B", "d", "test"),
    ("e2", "A", "a", "test"), ("e2", "A", "e", "crash"), ("e2", "A", "c", "fail"),
]


def _closure(edges):
    adj = {}
    for x, y in edges:
        adj.setdefault(x, set()).add(y)
    out = set()
    for start in adj:
        seen, todo = set(), list(adj[start])
        while todo:
            n = todo.pop()
            if n not in seen:
                seen.add(n)
                todo.extend(adj.get(n, ()))
        out |= {(start, d) for d in seen}
    return out


def _brute():
    clo = _closure(EDGES)
    failing = {(e, c, p) for e, c, p, s in LAST if s in ("fail", "crash")}
    want = {}
    for e, c, p in failing:
        n = len({d for q, d in clo if q == p and d != p and (e, c, d) in failing})
        want[(e, c, p)] = (n, n == 0)
    return want


def test_attribution_equals_recount(spark):
    last = spark.createDataFrame(LAST, "evaluation string, configuration string, package string, status string")
    closure = spark.createDataFrame(sorted(_closure(EDGES)), "package string, dependency string")
    got = {
        (r["evaluation"], r["configuration"], r["package"]): (r["n_failed_deps"], r["root_cause"])
        for r in A.failure_attribution(last, closure).collect()
    }
    assert got == _brute()
    assert got[("e1", "A", "a")] == (2, False)
    assert got[("e1", "B", "a")] == (0, True)
    assert got[("e1", "A", "s")] == (0, True)
