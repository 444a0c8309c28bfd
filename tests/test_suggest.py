"""Suggested failure reasons: brute-force naive Bayes on hand-made logs, and held-out accuracy."""

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from ecoscope.operators import suggest as S
from ecoscope.plans import results

# Made-up failure logs for the test, with the reason a rule would have given them.
TRAIN = [
    (1, "ERROR: could not download artifact from mirror\nnetwork timeout", "network"),
    (2, "Could not download tarball: network unreachable", "network"),
    (3, "network error while fetching registry, could not download", "network"),
    (4, "Some tests did not pass: 3 passed, 1 failed, 0 errored", "test_failures"),
    (5, "Test Summary: tests did not pass, failed assertion", "test_failures"),
    (6, "tests failed: assertion failed in suite", "test_failures"),
    (7, "ERROR: LoadError: syntax: unexpected token", "syntax"),
    (8, "syntax error near unexpected token at line 3", "syntax"),
    (9, "x: " + "q" * 60, "syntax"),
    (10, "io", "network"),
]
UNKNOWN = [
    (11, "mirror network hiccup; could not download"),
    (12, "assertion failed, tests did not pass"),
    (13, "unexpected token"),
    (14, "\x1b[31mnothing familiar here\x1b[0m 12345 ###"),
    (15, ""),
    (16, "q" * 60),
    (17, "io"),
]


def _tokens(text):
    text = re.sub(r"\x1b\[[0-9;]*[A-Za-z]", " ", text).lower()
    return {w for w in re.split(r"[^a-z]+", text) if w}


def _brute(train, unknown):
    """Best reasons (all tied ones), their posterior and the known-token count per run, in plain Python."""
    docs = {rid: _tokens(log) for rid, log, _ in train}
    labels = {rid: reason for rid, _, reason in train}
    runs_with = Counter(t for toks in docs.values() for t in toks)
    vocab = set(runs_with)
    n_tr = Counter()
    for rid, toks in docs.items():
        for t in toks & vocab:
            n_tr[(t, labels[rid])] += 1
    reasons = sorted(set(labels.values()))
    prior = Counter(labels.values())
    total = {r: sum(v for (t, rr), v in n_tr.items() if rr == r) for r in reasons}
    out = {}
    for rid, log in unknown:
        known = _tokens(log) & vocab
        scores = {}
        for r in reasons:
            s = math.log(prior[r] / len(train))
            for t in known:
                s += math.log((n_tr[(t, r)] + S.SMOOTHING) / (total[r] + S.SMOOTHING * len(vocab)))
            scores[r] = s
        top = max(scores.values())
        z = sum(math.exp(v - top) for v in scores.values())
        tied = {r for r, v in scores.items() if math.isclose(v, top, rel_tol=1e-12)}
        out[rid] = (tied, 1.0 / z, len(known))
    return out


def test_suggest_equals_brute_force(spark):
    logs = spark.createDataFrame(
        [(rid, log) for rid, log, _ in TRAIN] + list(UNKNOWN), "run_id long, log string"
    )
    tokens = S.log_tokens(logs)
    labels = spark.createDataFrame([(rid, r) for rid, _, r in TRAIN], "run_id long, reason string")
    model, reasons = S.fit(tokens, labels)
    scored = S.suggest(tokens.join(spark.createDataFrame([(r,) for r, _ in UNKNOWN], "run_id long"), "run_id", "left_semi"), model, reasons)
    got = {r["run_id"]: (r["suggested_reason"], r["confidence"], r["n_tokens"]) for r in scored.collect()}
    want = _brute(TRAIN, UNKNOWN)
    # A run whose log has no word at all has no token row, so it is not scored here.
    assert set(got) == set(want) - {15}
    for rid, (reason, conf, n) in got.items():
        tied, w_conf, w_n = want[rid]
        assert n == w_n, rid
        assert math.isclose(conf, w_conf, rel_tol=1e-9), rid
        assert reason in tied, rid
    assert got[11][0] == "network"
    assert got[12][0] == "test_failures"
    # A very long word and a very short one, each seen in one run only, count as well.
    assert (got[16][0], got[17][0]) == ("syntax", "network")


def test_held_out_accuracy_on_tables(spark, sf001):
    fails, tokens = results.failure_tokens(spark, sf001)
    labels = fails.where(F.col("reason") != "unknown").select("run_id", "reason")
    held = F.pmod(F.xxhash64("run_id"), F.lit(5)) == 0
    train, test = labels.where(~held), labels.where(held)
    model, reasons = S.fit(tokens, train)
    pred = S.suggest(tokens.join(test, "run_id", "left_semi"), model, reasons).join(test, "run_id")
    n = pred.count()
    hits = pred.where(F.col("suggested_reason") == F.col("reason")).count()
    majority = test.groupBy("reason").count().agg(F.max("count")).first()[0]
    assert n == test.count()
    assert hits / n > 0.7
    assert hits > 1.5 * majority


def test_triage_covers_every_unknown_failure(spark, sf001):
    out = results.unknown_failure_triage(spark, sf001).cache()
    fails, _ = results.failure_tokens(spark, sf001)
    unknown = fails.where(F.col("reason") == "unknown")
    assert out.count() == unknown.count()
    assert out.select("run_id").distinct().count() == out.count()
    assert out.where(F.col("suggested_reason") == "unknown").count() == 0
    bad = out.where(F.col("confidence").isNotNull() & ((F.col("confidence") <= 0) | (F.col("confidence") > 1.0 + 1e-12)))
    assert bad.count() == 0


def test_words_of_a_log_stay_in_one_row(spark):
    """Colour codes, digits and repeats leave no words; the log is made up for this test."""
    logs = spark.createDataFrame([(1, "\x1b[31mERROR\x1b[0m error 12 no_file: error"), (2, "1 2"), (3, None)], "run_id long, log string")
    assert {r["run_id"]: r["words"] for r in S.log_words(logs).collect()} == {1: ["error", "no_file"], 2: [], 3: None}
