"""Operators over classified attempts: last attempts, retries, comparisons and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ecoscope.operators.graph import reach
from ecoscope.operators.triage import exit_outcome
from ecoscope.session import cut_lineage

SLOT = ["evaluation", "configuration", "package"]
OK_STATUSES = ["test", "load"]
BAD_STATUSES = ["fail", "crash", "kill"]

# Position of each reason in the severity catalogue; NULL is 1, unlisted reasons rank last.
REASON_SEVERITY = {
    "abort": 2, "codegen": 3, "internal": 4, "unreachable": 5, "gc_corruption": 6, "segfault": 7,
    "inference_overflow": 8,
    "syntax": 9, "uncompilable": 10, "precompile": 11, "method_overwriting": 12, "test_failures": 13,
    "test_errors": 14, "binary_dependency": 15, "missing_dependency": 16, "missing_package": 17,
    "network": 18, "unknown": 19,
    "inactivity": 20, "time_limit": 21, "log_limit": 22, "resource_limit": 23,
    "untestable": 24, "uninstallable": 25, "unsupported": 26, "blacklisted": 27,
}
UNLISTED_SEVERITY = 2147483647

# Our wording of each reason, used in annotated logs and reports.
REASON_MESSAGES = {
    "abort": "the process aborted",
    "codegen": "code generation failed to verify a module",
    "internal": "the runtime hit an internal error",
    "unreachable": "the runtime reached unreachable code",
    "gc_corruption": "the garbage collector found corrupted memory",
    "segfault": "the process hit a segmentation fault",
    "inference_overflow": "type inference overflowed",
    "syntax": "the package has a syntax error",
    "uncompilable": "the compile stage failed",
    "precompile": "the package failed to precompile",
    "method_overwriting": "the package overwrites a method",
    "test_failures": "some tests failed",
    "test_errors": "some tests raised errors",
    "binary_dependency": "a binary dependency is missing",
    "missing_dependency": "a dependency is not declared",
    "missing_package": "a required package is missing",
    "network": "a network operation failed",
    "unknown": "the failure has no known cause",
    "inactivity": "the run stopped making progress",
    "time_limit": "the run exceeded its time limit",
    "log_limit": "the run exceeded its log size limit",
    "resource_limit": "the run exceeded its resource limits",
    "untestable": "the package has no tests",
    "uninstallable": "the package could not be installed",
    "unsupported": "the package is not supported",
    "blacklisted": "the package is on the skip list",
}


def _lookup(mapping: dict, key: Column) -> Column:
    entries = []
    for k, v in mapping.items():
        entries += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*entries), key)


def severity(reason: Column) -> Column:
    return (
        F.when(reason.isNull(), F.lit(1))
        .otherwise(F.coalesce(_lookup(REASON_SEVERITY, reason), F.lit(UNLISTED_SEVERITY)))
        .cast("int")
    )


def reason_message(reason: Column) -> Column:
    return F.coalesce(_lookup(REASON_MESSAGES, reason), F.lit("unknown reason"))


def keep_last_attempt(attempts: DataFrame, keys: list[str] = SLOT) -> DataFrame:
    """The whole row with the highest attempt of every slot (run_id breaks ties).

    A grouped max over a struct, so it combines map-side instead of sorting
    every slot; applying it twice gives the same rows.
    """
    rest = [c for c in attempts.columns if c not in keys and c not in ("attempt", "run_id")]
    best = F.max(F.struct("attempt", "run_id", *rest)).alias("_best")
    return attempts.groupBy(*keys).agg(best).select(*keys, "_best.*").select(*attempts.columns)


def compiled_merge(stages: DataFrame, attempts: DataFrame) -> DataFrame:
    """Fold each compiled-mode run's compile stage into its test attempt.

    ``stages`` has one row per ended compile stage: ``run_id`` of the test stage it
    precedes, whose evaluation, configuration, package and attempt it is part of,
    ``exit_code``, ``kill_reason`` and the stage's ``log``. The stage
    is judged by the exit-code rules alone. A failed compile becomes
    ``fail/uncompilable``; a crashed or killed one keeps its reason; all three
    replace the test outcome with no version, zero duration, zero input/output
    and the compile log, and make an attempt of their own where no test stage
    followed. After a successful compile the test outcome stands and
    the compile log is put before the test log; without a test stage there is
    nothing to report. Attempts without a compile
    stage pass unchanged. Stage rows delivered twice count once; a shuffle join
    on the unique ``run_id``.
    """
    slot = [c for c in ("evaluation", "configuration", "package", "attempt") if c in stages.columns and c in attempts.columns]
    judged = exit_outcome(stages.dropDuplicates(["run_id"]).withColumn("goal", F.lit("compiled"))).select(
        "run_id",
        *[F.col(c).alias(f"_c_{c}") for c in (*slot, "status", "reason", "log")],
    )
    j = attempts.join(judged, "run_id", "full")
    failed = F.col("_c_status").isin(*BAD_STATUSES)
    log = F.col("log")
    merged = {
        **{c: F.coalesce(c, f"_c_{c}") for c in slot},
        "status": F.when(failed, F.col("_c_status")).otherwise(F.col("status")),
        "reason": F.when(F.col("_c_status") == "fail", F.lit("uncompilable"))
        .when(failed, F.col("_c_reason"))
        .otherwise(F.col("reason")),
        "version": F.when(failed, F.lit(None).cast("string")).otherwise(F.col("version")),
        "duration": F.when(failed, F.lit(0.0)).otherwise(F.col("duration")),
        "input_output": F.when(failed, F.lit(0).cast("long")).otherwise(F.col("input_output")),
        "log": F.when(failed, F.col("_c_log"))
        .when(F.col("_c_log").isNull(), log)
        .when(log.isNull(), F.col("_c_log"))
        .otherwise(F.concat(F.col("_c_log"), log)),
    }
    rows = j.withColumns({k: v for k, v in merged.items() if k in attempts.columns})
    return rows.where(F.col("status").isNotNull()).select(*attempts.columns)


def reason_summary(last: DataFrame) -> DataFrame:
    """Packages per (evaluation, configuration, status, reason) with severity, most severe first."""
    return (
        last.groupBy("evaluation", "configuration", "status", "reason")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("severity", severity(F.col("reason")))
        .select("evaluation", "configuration", "status", "reason", "severity", "n")
        .orderBy("evaluation", "configuration", "severity", "status", "reason")
    )


def status_counts(attempts: DataFrame, by: list[str] = ("evaluation", "configuration")) -> DataFrame:
    """Loaded, tested, failed, crashed and killed attempts per group; skips are not counted."""

    def n(status: str) -> Column:
        return F.count_if(F.col("status") == status).cast("long")

    return attempts.groupBy(*by).agg(
        n("load").alias("loaded"), n("test").alias("tested"), n("fail").alias("failed"),
        n("crash").alias("crashed"), n("kill").alias("killed"),
    )


def evaluation_configs(runs: DataFrame) -> DataFrame:
    """(evaluation, n_configs): the number of distinct configurations each evaluation ran."""
    return runs.groupBy("evaluation").agg(F.count_distinct("configuration").alias("n_configs"))


def config_divergence(first_attempts: DataFrame, eval_configs: DataFrame) -> DataFrame:
    """Per (evaluation, package): results, failures, distinct failure reasons, completeness."""
    fail = F.col("status") == "fail"
    per = first_attempts.groupBy("evaluation", "package").agg(
        F.count_distinct("configuration").cast("int").alias("n_results"),
        F.count_distinct(F.when(fail, F.col("configuration"))).cast("int").alias("n_fail"),
        F.count_distinct(F.when(fail, F.col("reason"))).cast("int").alias("n_reasons"),
        F.array_sort(F.collect_set(F.when(fail, F.col("configuration")))).alias("failed_configs"),
    )
    return per.join(F.broadcast(eval_configs), "evaluation", "left").select(
        "evaluation", "package", "n_results", "n_fail", "n_reasons",
        (F.col("n_results") == F.col("n_configs")).alias("complete"),
        "failed_configs", "n_configs",
    )


def retry_candidates(divergence: DataFrame, first_attempts: DataFrame) -> DataFrame:
    """Failed first attempts worth one retry without the cache.

    A complete package with a failure is retried if its evaluation has one
    configuration, or it did not fail everywhere, or the failure reasons differ.
    """
    chosen = divergence.where(
        F.col("complete")
        & (F.col("n_fail") >= 1)
        & ((F.col("n_configs") == 1) | (F.col("n_fail") < F.col("n_results")) | (F.col("n_reasons") > 1))
    ).select("evaluation", "package")
    return (
        first_attempts.where(F.col("status") == "fail")
        .join(chosen, ["evaluation", "package"], "left_semi")
        .select(*SLOT, "reason", F.lit(False).alias("use_cache"))
    )


def _slot_pair(attempts: DataFrame) -> DataFrame:
    first = F.max(F.when(F.col("attempt") == 1, F.struct("status", "reason")))
    second = F.max(F.when(F.col("attempt") == 2, F.struct("status", "reason")))
    return attempts.groupBy(*SLOT).agg(first.alias("a1"), second.alias("a2"))


def flaky_packages(attempts: DataFrame) -> DataFrame:
    """Per package: retried slots, those that recovered and those that failed alike again."""
    pairs = _slot_pair(attempts).where(F.col("a1").isNotNull() & F.col("a2").isNotNull())
    recovered = F.col("a2.status").isin(OK_STATUSES)
    same = (F.col("a2.status") == F.col("a1.status")) & F.col("a2.reason").eqNullSafe(F.col("a1.reason"))
    return (
        pairs.groupBy("package")
        .agg(
            F.count(F.lit(1)).alias("n_retried"),
            F.count_if(recovered).cast("long").alias("n_recovered"),
            F.count_if(same).cast("long").alias("n_same"),
        )
        .withColumn("recovery_rate", F.col("n_recovered") / F.col("n_retried"))
    )


def regression_report(last: DataFrame, stable: str = "stable") -> DataFrame:
    """Packages that succeed on the stable configuration but fail, crash or are killed elsewhere."""
    good = last.where((F.col("configuration") == stable) & F.col("status").isin(OK_STATUSES)).select(
        "evaluation", "package", F.col("status").alias("stable_status")
    )
    bad = last.where((F.col("configuration") != stable) & F.col("status").isin(BAD_STATUSES))
    return bad.join(good, ["evaluation", "package"]).select(
        "evaluation", "package", "configuration", "status", "reason", "stable_status"
    )


def package_history(last: DataFrame, eval_starts: DataFrame, stable: str = "stable") -> DataFrame:
    """Each package's stable outcome per evaluation, with the previous one and the transition."""
    rows = last.where(F.col("configuration") == stable).join(F.broadcast(eval_starts), "evaluation")
    w = Window.partitionBy("package").orderBy("eval_start", "evaluation")
    rows = rows.withColumn("previous_status", F.lag("status").over(w))
    was_ok = F.col("previous_status").isin(OK_STATUSES)
    now_ok = F.col("status").isin(OK_STATUSES)
    transition = (
        F.when(F.col("previous_status").isNull(), F.lit("new"))
        .when(was_ok & ~now_ok, F.lit("regressed"))
        .when(~was_ok & now_ok, F.lit("fixed"))
        .otherwise(F.lit("same"))
    )
    return rows.select("package", "evaluation", "status", "reason", "previous_status", transition.alias("transition"))


def package_flip_rate(last: DataFrame, eval_starts: DataFrame) -> DataFrame:
    """Per package, how often its status differs from that of the evaluation before, on the same configuration."""
    w = Window.partitionBy("package", "configuration").orderBy("eval_start", "evaluation")
    pairs = last.join(eval_starts, "evaluation").withColumn("previous", F.lag("status").over(w)).where("previous is not null")
    return pairs.groupBy("package").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(F.col("status") != F.col("previous")).alias("n_flips"),
        F.avg((F.col("status") != F.col("previous")).cast("double")).alias("flip_rate"),
    )


def slowest_packages(last: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` slowest successful tests per (evaluation, configuration); rank 1 is the slowest.

    ``row_number() <= k`` lets Spark keep a partial top-k before the shuffle.
    """
    w = Window.partitionBy("evaluation", "configuration").orderBy(F.desc("duration"), F.asc("package"))
    return (
        last.where(F.col("status") == "test")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("evaluation", "configuration", F.col("rank").cast("int"), "package", "duration")
    )


def outcome_counts(runs: DataFrame, by: list[str]) -> DataFrame:
    """ok (test or load), fail, crash, kill, skip and total per group."""

    def n(cond: Column) -> Column:
        return F.count_if(cond).cast("long")

    s = F.col("status")
    return runs.groupBy(*by).agg(
        n(s.isin(OK_STATUSES)).alias("ok"), n(s == "fail").alias("fail"), n(s == "crash").alias("crash"),
        n(s == "kill").alias("kill"), n(s == "skip").alias("skip"), F.count(F.lit(1)).alias("total"),
    )


def failure_windows(classified: DataFrame) -> DataFrame:
    """Outcome counts per configuration in one-hour tumbling windows of run end time."""
    return outcome_counts(
        classified.withColumn("window_start", F.date_trunc("hour", "ended_at")), ["window_start", "configuration"]
    )


def duration_percentiles(tested: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate p50, p90, p99 of CPU duration per (evaluation, configuration)."""
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    return tested.groupBy("evaluation", "configuration").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "evaluation", "configuration", "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_failing_packages(classified: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Runs that failed or crashed per (day, configuration), and the approximate distinct packages."""
    bad = classified.where(F.col("status").isin("fail", "crash")).withColumn("day", F.to_date("ended_at"))
    return bad.groupBy("day", "configuration").agg(
        F.count(F.lit(1)).alias("n_runs"), F.approx_count_distinct("package", rsd).cast("long").alias("approx_packages")
    )


def failure_attribution(last: DataFrame, edges: DataFrame) -> DataFrame:
    """Split failures into root causes and those with a failing transitive dependency.

    ``edges`` has the direct dependencies (package, dependency). Failing dependencies that are reached
    through hubs (see ``reach``) are counted by their hubs, without a row for each; the others are listed.
    """
    job = ["evaluation", "configuration"]
    names, listed = reach(edges)
    failing = last.where(F.col("status").isin("fail", "crash")).select(*SLOT)
    failing = cut_lineage(failing.join(names.withColumnRenamed("name", "package"), "package", "left"))
    on_hub = F.col("down").bitwiseAND(F.col("up")) != 0

    kinds = failing.where("up <> 0").groupBy(*job, "up").agg(F.count("*").alias("n"))
    shared = failing.select(*job, "down").distinct().join(kinds, job).where(on_hub)
    shared = shared.groupBy(*job, "down").agg(F.sum("n").alias("shared"))

    numbers = failing.select("number").distinct()
    pairs = listed.where("source <> target").select("source", "target")
    for end in ("source", "target"):
        pairs = pairs.join(numbers.withColumnRenamed("number", end), end, "left_semi")
    failed = failing.select(*job, F.col("number").alias("target"))
    met = failing.select(*job, F.col("number").alias("source")).join(pairs, "source").join(failed, [*job, "target"], "left_semi")
    met = met.groupBy(*job, F.col("source").alias("number")).agg(F.count("*").alias("met"))

    others = F.col("shared") - on_hub.cast("int")
    n = F.coalesce(others, F.lit(0)) + F.coalesce("met", F.lit(0))
    counted = failing.join(shared, [*job, "down"], "left").join(met, [*job, "number"], "left")
    return counted.select(*SLOT, n.cast("long").alias("n_failed_deps")).withColumn("root_cause", F.col("n_failed_deps") == 0)
