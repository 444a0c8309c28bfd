"""Retry selection, last attempts and reports on hand-made attempts."""

from pyspark.sql import functions as F

from ecoscope.operators import attempts as A

# Per package: its evaluation's configurations, first attempts (config, status, reason), expected retried configs.
RETRY_CASES = [
    ("p1", ["A"], [("A", "fail", "network")], {"A"}),
    ("p2", ["A", "B"], [("A", "test", None), ("B", "fail", "syntax")], {"B"}),
    ("p3", ["A", "B"], [("A", "fail", "syntax"), ("B", "fail", "syntax")], set()),
    ("p4", ["A", "B"], [("A", "fail", "syntax"), ("B", "fail", "network")], {"A", "B"}),
    ("p5", ["A", "B"], [("A", "crash", "abort"), ("B", "fail", "syntax")], {"B"}),
    ("p6", ["A", "B"], [("A", "test", None), ("B", "kill", "time_limit")], set()),
    ("p7", ["A", "B"], [("A", "fail", "syntax")], set()),
]


def test_retry_cases(spark):
    out = {}
    for pkg, configs, results, want in RETRY_CASES:
        ev = f"e-{pkg}"
        first = spark.createDataFrame(
            [(ev, c, pkg, s, r) for c, s, r in results],
            "evaluation string, configuration string, package string, status string, reason string",
        )
        n = spark.createDataFrame([(ev, len(configs))], "evaluation string, n_configs long")
        picked = A.retry_candidates(A.config_divergence(first, n), first).collect()
        out[pkg] = {r["configuration"] for r in picked}
        assert all(r["use_cache"] is False for r in picked)
        assert out[pkg] == want, pkg


def _attempts(spark):
    rows = [
        ("e", "c", "p", 1, 1, "1.0.0", "fail", "network", 1.0, 1),
        ("e", "c", "p", 2, 2, "1.0.0", "crash", "abort", 2.0, 2),
        ("e", "c", "q", 3, 1, None, "test", None, 3.0, 3),
        ("e", "d", "p", 4, 1, "1.0.0", "test", None, 4.0, 4),
        ("e", "d", "p", 5, 2, "1.0.0", "test", None, 5.0, 5),
    ]
    return spark.createDataFrame(
        rows,
        "evaluation string, configuration string, package string, run_id bigint, attempt int, version string, "
        "status string, reason string, duration double, input_output bigint",
    )


def test_keep_last_attempt_is_idempotent_and_keeps_worse(spark):
    once = A.keep_last_attempt(_attempts(spark))
    twice = A.keep_last_attempt(once)
    got = sorted(tuple(r) for r in once.collect())
    assert got == sorted(tuple(r) for r in twice.collect())
    assert {(r[2], r[1]): r[6] for r in got}[("p", "c")] == "crash"


def test_flaky_and_counts(spark):
    att = _attempts(spark)
    flaky = {r["package"]: tuple(r)[1:] for r in A.flaky_packages(att).collect()}
    assert flaky == {"p": (2, 1, 1, 0.5)}
    counts = {r["configuration"]: tuple(r)[2:] for r in A.status_counts(att).collect()}
    assert counts == {"c": (0, 1, 1, 1, 0), "d": (0, 2, 0, 0, 0)}


def test_reason_summary_severity(spark):
    last = A.keep_last_attempt(_attempts(spark))
    rows = A.reason_summary(last).collect()
    sev = {(r["configuration"], r["reason"]): r["severity"] for r in rows}
    assert sev[("c", "abort")] == 2 and sev[("c", None)] == 1
    odd = spark.createDataFrame([("zzz",)], "reason string").select(A.severity(F.col("reason")).alias("s")).first()[0]
    assert odd == 2147483647


def test_compiled_merge(spark):
    cols = "run_id long, version string, status string, reason string, duration double, input_output long, log string"
    att = spark.createDataFrame(
        [
            (1, "1.0.0", "test", None, 10.0, 5, "tests ran\n"),
            (2, "1.0.0", "test", None, 10.0, 5, "tests ran\n"),
            (3, "1.0.0", "fail", "test_failures", 10.0, 5, "tests failed\n"),
            (4, "2.0.0", "fail", "test_failures", 12.0, 6, "tests failed\n"),
            (5, "2.0.0", "test", None, 12.0, 6, "tests ran\n"),
            (6, "2.0.0", "load", None, 3.0, 1, None),
        ],
        cols,
    )
    stages = spark.createDataFrame(
        [
            (1, 1, None, "compile failed\n"),
            (2, 139, None, "segfault\n"),
            (3, None, "time_limit", "compiling\n"),
            (3, None, "time_limit", "compiling\n"),
            (4, 0, None, "compiled\n"),
            (6, 0, None, "compiled\n"),
        ],
        "run_id long, exit_code int, kill_reason string, log string",
    )
    got = {r["run_id"]: tuple(r)[1:] for r in A.compiled_merge(stages, att).collect()}
    assert got == {
        1: (None, "fail", "uncompilable", 0.0, 0, "compile failed\n"),
        2: (None, "crash", "segfault", 0.0, 0, "segfault\n"),
        3: (None, "kill", "time_limit", 0.0, 0, "compiling\n"),
        4: ("2.0.0", "fail", "test_failures", 12.0, 6, "compiled\ntests failed\n"),
        5: ("2.0.0", "test", None, 12.0, 6, "tests ran\n"),
        6: ("2.0.0", "load", None, 3.0, 1, "compiled\n"),
    }


def test_compile_stages_join_their_attempts(spark):
    """Made-up runs: compiles that work, fail, crash or are killed, with and without a test stage."""
    slot = ("e", "compiled", "P", 1)
    attempts = [(i, *slot, "1.0.0", "test", None, 5.0, 7, f"test {i}\n") for i in (1, 2, 3)]
    stages = [(1, *slot, 0, None, "built\n"), (1, *slot, 0, None, "built\n"), (2, *slot, 1, None, "no\n"), (4, *slot, 1, None, "no image\n"), (5, *slot, 139, None, None), (6, *slot, None, "time_limit", "slow\n"), (7, *slot, 0, None, "built\n")]
    key = "run_id bigint, evaluation string, configuration string, package string, attempt int, "
    merged = A.compiled_merge(
        spark.createDataFrame(stages, key + "exit_code int, kill_reason string, log string"),
        spark.createDataFrame(attempts, key + "version string, status string, reason string, duration double, input_output bigint, log string"),
    )
    assert {tuple(r) for r in merged.collect()} == {
        (1, *slot, "1.0.0", "test", None, 5.0, 7, "built\ntest 1\n"),
        (2, *slot, None, "fail", "uncompilable", 0.0, 0, "no\n"),
        (3, *slot, "1.0.0", "test", None, 5.0, 7, "test 3\n"),
        (4, *slot, None, "fail", "uncompilable", 0.0, 0, "no image\n"),
        (5, *slot, None, "crash", "segfault", 0.0, 0, None),
        (6, *slot, None, "kill", "time_limit", 0.0, 0, "slow\n"),
    }
