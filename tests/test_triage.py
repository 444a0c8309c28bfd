"""The classification cascade on hand-written cases covering every rule and precedence."""

from pyspark.sql import functions as F

from ecoscope.functions.logrules import log_flags
from ecoscope.operators import triage

# (case, exit code, recorded kill, installed, log, status, reason); "P" is the run's package.
CASES = [
    ("C1", 0, None, True, "Testing completed after 1.0s", "test", None),
    ("C2", 134, None, True, None, "crash", "abort"),
    ("C3", 139, None, True, "in magc_x", "crash", "segfault"),
    ("C4", 139, None, True, "in ijl_gc_collect", "crash", "gc_corruption"),
    ("C5", 137, None, False, "Internal error:", "kill", "resource_limit"),
    ("C6", None, "time_limit", True, "Testing completed after 1.0s", "kill", "time_limit"),
    ("C7", None, "log_limit", False, None, "kill", "log_limit"),
    ("C8", None, "inactivity", True, None, "kill", "inactivity"),
    ("C9", None, "inactivity", True, "Testing completed after 1.0s", "test", None),
    ("C10", None, "inactivity", True, "Loading completed after 1.0s", "load", None),
    ("C11", None, "inactivity", True, "Testing failed after 1.0s", "fail", "unknown"),
    ("C12", 139, None, False, None, "skip", "uninstallable"),
    ("C13", 1, None, True, "Package P did not provide a `test/runtests.jl` file", "skip", "untestable"),
    ("C14", 1, None, True, "Package Q did not provide a `test/runtests.jl` file", "fail", "unknown"),
    ("C15", 1, None, False, "GC error (probable corruption)", "crash", "gc_corruption"),
    ("C16", 134, None, True, "Failed to verify f, dumping entire module", "crash", "codegen"),
    ("C17", 1, None, True, "Internal error: x\nUnreachable reached", "crash", "unreachable"),
    ("C18", 0, None, True, "Internal error: x", "crash", "internal"),
    ("C19", 1, None, True, "signal (6): Aborted", "crash", "abort"),
    ("C20", 1, None, True, "(received signal: 11)", "crash", "segfault"),
    ("C21", 1, None, True, "cannot open shared object file: No such file or directory", "fail", "binary_dependency"),
    ("C22", 1, None, True, "Package P does not have Q in its dependencies", "fail", "missing_dependency"),
    ("C23", 1, None, True, "Package Q not found in current path", "fail", "missing_package"),
    ("C24", 1, None, True, "Failed to precompile\nHTTP/2 503 while requesting", "fail", "network"),
    ("C25", 1, None, True, "HTTP/1.1 503 while requesting", "fail", "unknown"),
    ("C26", 1, None, True, "Failed to precompile\nMethod overwriting is not permitted", "fail", "method_overwriting"),
    ("C27", 1, None, True, "Failed to precompile\nERROR: LoadError: syntax", "fail", "syntax"),
    ("C28", 1, None, True, "Failed to precompile", "fail", "precompile"),
    ("C29", 1, None, True, "Some tests did not pass: 0 errored\nPackage P errored during testing", "fail", "test_failures"),
    ("C30", 1, None, True, "Some tests did not pass: 10 errored\nPackage P errored during testing", "fail", "test_failures"),
    ("C31", 1, None, True, "Some tests did not pass: 3 errored\nPackage P errored during testing", "fail", "test_errors"),
    # Extra edge rows: '.' stops at a newline but not at a carriage return, a NULL
    # exit code fails, and a non-ASCII letter is a word boundary before gc_.
    ("X1", 1, None, True, "Failed to verify \n, dumping entire module", "fail", "unknown"),
    ("X4", 1, None, True, "Failed to verify \r, dumping entire module", "crash", "codegen"),
    ("X2", None, None, True, "", "fail", "unknown"),
    ("X3", 139, None, True, "in éjl_gc_collect", "crash", "gc_corruption"),
]


def _runs(spark):
    df = spark.createDataFrame(
        [(c, e, k, i, log, "P", "test") for c, e, k, i, log, _, _ in CASES],
        "case string, exit_code int, kill_reason string, installed boolean, log string, package string, goal string",
    )
    return df.withColumn("flags", log_flags(F.col("log"), F.col("package")))


def test_cascade_cases(spark):
    got = {r["case"]: (r["status"], r["reason"]) for r in triage.classify(_runs(spark)).collect()}
    for case, *_, status, reason in CASES:
        assert got[case] == (status, reason), case


def test_reason_null_exactly_for_success(spark):
    out = triage.classify(_runs(spark))
    bad = out.where(F.col("status").isin("test", "load") != F.col("reason").isNull())
    assert bad.count() == 0


def test_filter_on_status_is_not_pushed_through_stages(spark):
    out = triage.classify(_runs(spark)).where(F.col("status") == "crash")
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Segmentation fault") <= 1
