"""Result, retry and report jobs over classified attempts of the tables in ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoscope.llm.storage import stored
from ecoscope.operators import attempts as A
from ecoscope.operators import forecast as FC
from ecoscope.operators import logtext as L
from ecoscope.operators import runs as R
from ecoscope.operators import suggest as S
from ecoscope.operators import timeline as TL
from ecoscope.plans.runs import assembled_logs, attempts, classified, run_facts
from ecoscope.session import cut_lineage
from ecoscope.sources import read

LAST_COLUMNS = [
    "evaluation", "configuration", "package", "run_id", "attempt", "version", "status", "reason",
    "duration", "input_output",
]


def last_attempts(spark: SparkSession, root: str) -> DataFrame:
    return A.keep_last_attempt(attempts(spark, root).select(*LAST_COLUMNS))


def keep_last_attempt(spark: SparkSession, root: str) -> DataFrame:
    """The last attempt of every (evaluation, configuration, package), even when it is worse."""
    return last_attempts(spark, root)


def reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """After retries: packages per status and reason and configuration, most severe first."""
    return A.reason_summary(last_attempts(spark, root))


def status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Loaded, tested, failed, crashed and killed attempts, retries included."""
    return A.status_counts(attempts(spark, root))


def _first_attempts(spark: SparkSession, root: str) -> DataFrame:
    return attempts(spark, root).where(F.col("attempt") == 1).select(
        "evaluation", "configuration", "package", "status", "reason"
    )


def _eval_configs(spark: SparkSession, root: str) -> DataFrame:
    return A.evaluation_configs(read(spark, root, "test_runs").select("evaluation", "configuration"))


def config_divergence(spark: SparkSession, root: str) -> DataFrame:
    """First attempts of each package compared across its evaluation's configurations."""
    return A.config_divergence(_first_attempts(spark, root), _eval_configs(spark, root)).drop("n_configs")


def retry_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Failed first attempts worth one retry in a clean environment."""
    first = _first_attempts(spark, root)
    return A.retry_candidates(A.config_divergence(first, _eval_configs(spark, root)), first)


def flaky_packages(spark: SparkSession, root: str) -> DataFrame:
    """Packages whose retried failures often pass on retry."""
    return A.flaky_packages(attempts(spark, root).select("evaluation", "configuration", "package", "attempt", "status", "reason"))


def regression_report(spark: SparkSession, root: str) -> DataFrame:
    """Packages fine on the stable configuration but failing elsewhere in the same evaluation."""
    return A.regression_report(last_attempts(spark, root))


def _eval_starts(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "test_runs").groupBy("evaluation").agg(F.min("queued_at").alias("eval_start"))


def package_history(spark: SparkSession, root: str) -> DataFrame:
    """Stable outcome of each package across evaluations, with regressions and fixes."""
    return A.package_history(last_attempts(spark, root), _eval_starts(spark, root))


def package_flip_rate(spark: SparkSession, root: str) -> DataFrame:
    """How often each package's outcome changes between consecutive evaluations."""
    return A.package_flip_rate(last_attempts(spark, root), _eval_starts(spark, root))


def slowest_packages(spark: SparkSession, root: str) -> DataFrame:
    """The ten slowest successful packages of every configuration and evaluation."""
    return A.slowest_packages(last_attempts(spark, root))


def failure_windows(spark: SparkSession, root: str) -> DataFrame:
    """Outcome counts per configuration in one-hour windows of run end time."""
    return A.failure_windows(classified(spark, root).select("configuration", "status", "ended_at"))


def duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and tail CPU durations of successful tests per configuration."""
    tested = attempts(spark, root).where(F.col("status") == "test").select("evaluation", "configuration", "duration")
    return A.duration_percentiles(tested)


def approx_failing_packages(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct packages failing or crashing per day and configuration."""
    return A.approx_failing_packages(classified(spark, root).select("configuration", "package", "status", "ended_at"))


def queue_wait_stats(spark: SparkSession, root: str) -> DataFrame:
    """Queue waiting time per configuration and hour of queueing."""
    return TL.queue_wait_stats(run_facts(spark, root))


def concurrency_profile(spark: SparkSession, root: str) -> DataFrame:
    """Runs of each evaluation running at every minute."""
    return TL.concurrency_profile(run_facts(spark, root).select("evaluation", "started_at", "ended_at"))


def progress_eta(spark: SparkSession, root: str) -> DataFrame:
    """Remaining jobs and estimated time to finish of each evaluation, every hour."""
    return TL.progress_eta(
        run_facts(spark, root).select("evaluation", "run_id", "queued_at", "started_at", "ended_at", "time_limit")
    )


def _finished_runs(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "test_runs").where(F.col("ended_at").isNotNull())


def phase_timings(spark: SparkSession, root: str) -> DataFrame:
    """Phase timings printed in the logs of finished runs."""
    return R.per_run_from_logs(
        _finished_runs(spark, root), assembled_logs(spark, root), L.phase_timings, key=["run_id", "phase"]
    )


def first_error_line(spark: SparkSession, root: str) -> DataFrame:
    """The first ERROR: line of every failed or crashed run."""
    errors = R.per_run_from_logs(_finished_runs(spark, root), assembled_logs(spark, root), L.first_error_line)
    bad = attempts(spark, root).where(F.col("status").isin("fail", "crash")).select("run_id", "status", "reason")
    return bad.join(errors, "run_id", "left").select("run_id", "status", "reason", "line_no", "first_error")


def log_signature_groups(spark: SparkSession, root: str) -> DataFrame:
    """Failures grouped by a normalised tail of their log."""
    sigs = R.per_run_from_logs(_finished_runs(spark, root), assembled_logs(spark, root), L.signatures)
    bad = attempts(spark, root).where(F.col("status").isin("fail", "crash")).select("run_id", "reason")
    return L.log_signature_groups(bad.join(sigs, "run_id"))


def log_annotate(spark: SparkSession, root: str) -> DataFrame:
    """Classified logs with a verdict line and the cleaned trace report of traced crashes."""
    runs = read(spark, root, "test_runs")
    logs = R.run_logs(runs, assembled_logs(spark, root))
    traces = runs.select("run_id", "trace_log").dropDuplicates(["run_id"])
    base = classified(spark, root).select("run_id", "status", "reason", "started_at", "ended_at", "trace")
    return L.log_annotate(base.join(logs, "run_id", "left").join(traces, "run_id", "left"))


def trace_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Crashed attempts traced on retry, reconciled with their traced re-runs."""
    logs = R.run_logs(read(spark, root, "test_runs"), assembled_logs(spark, root))
    return _reconciled(classified(spark, root), logs)


def _reconciled(cls: DataFrame, logs: DataFrame) -> DataFrame:
    """The crashes among the classified runs ``cls`` that were traced on retry, with their re-runs there."""
    crashes = (
        cls.where((F.col("status") == "crash") & (F.col("trace") == "on_retry") & F.col("rerun_of").isNull())
        .select("run_id", "status", "reason")
        .join(logs, "run_id", "left")
    )
    reruns = (
        cls.where(F.col("rerun_of").isNotNull())
        .select(F.col("run_id").alias("rerun_id"), "rerun_of", "status", "reason")
        .join(logs.withColumnRenamed("run_id", "rerun_id"), "rerun_id", "left")
    )
    return L.trace_reconcile(crashes, reruns)


RESULT_COLUMNS = ["configuration", "package", "version", "status", "reason", "duration", "input_output", "log"]
DEFAULT_EVALUATION = "eval-2026-03-02-7f3a"


def results_finalize(spark: SparkSession, root: str, evaluation: str = DEFAULT_EVALUATION) -> DataFrame:
    """Whole result job for one evaluation: last attempts with reconciled traces, plus skip rows.

    Last attempts take the reconciled log where a crash was re-run under tracing;
    skip rows of the admission step are added for (configuration, package) pairs
    without an attempt. The result table is partitioned by evaluation and
    configuration; rows of the evaluation replace earlier rows of the same key,
    and keys the new result lacks are kept, so a rerun with the same input leaves
    the same table. Returns the evaluation's rows of the written table.
    """
    from ecoscope.plans.registry import skip_rows
    from ecoscope.session import output_dir, path_exists

    # Runs are classified once; logs are put together only for those that the result shows.
    cls = cut_lineage(classified(spark, root).select(*LAST_COLUMNS, "rerun_of", "trace"))
    last = A.keep_last_attempt(cls.where(F.col("rerun_of").isNull() & (F.col("evaluation") == evaluation)).select(*LAST_COLUMNS))
    last = cut_lineage(last)
    reruns = cls.join(last.select(F.col("run_id").alias("rerun_of")), "rerun_of", "left_semi").select(*cls.columns)
    shown = cut_lineage(cls.join(last, "run_id", "left_semi").unionByName(reruns))
    runs, lines = (read(spark, root, t).join(shown, "run_id", "left_semi") for t in ("test_runs", "log_lines"))
    logs = R.run_logs(runs, R.log_assemble(lines, R.run_limits(runs)))
    reconciled = _reconciled(shown, logs).select("run_id", F.col("log").alias("reconciled"))
    rows = (
        last.join(logs, "run_id", "left")
        .join(reconciled, "run_id", "left")
        .withColumn("log", F.coalesce("reconciled", "log"))
        .select(*RESULT_COLUMNS)
    )
    skips = (
        skip_rows(spark, root)
        .join(last.select("configuration", "package"), ["configuration", "package"], "left_anti")
        .withColumn("log", F.lit(None).cast("string"))
        .select(*RESULT_COLUMNS)
    )
    new = rows.unionByName(skips).withColumn("evaluation", F.lit(evaluation))
    target = output_dir(spark, root, "results")
    keys = ["evaluation", "configuration", "package"]
    merged = new
    if path_exists(spark, target):
        old = spark.read.parquet(target).where(F.col("evaluation") == evaluation)
        kept = old.join(new.select(*keys), keys, "left_anti").select(*new.columns)
        merged = cut_lineage(new.unionByName(kept))
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("evaluation", "configuration")
        .parquet(target)
    )
    return spark.read.parquet(target).where(F.col("evaluation") == evaluation).select(*RESULT_COLUMNS)


def failure_tokens(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Failed attempts and the distinct log words of each, materialised once.

    Words are taken where each log lives, before any shuffle, and only the
    (run_id, token) pairs of failed runs are kept.
    """
    fails = stored(
        attempts(spark, root).where(F.col("status") == "fail").select(
            "run_id", "evaluation", "configuration", "package", "reason"
        )
    )
    runs, failing = read(spark, root, "test_runs"), fails.select("run_id")
    lines = read(spark, root, "log_lines").join(failing, "run_id", "left_semi")
    words = R.per_run_from_logs(runs, R.log_assemble(lines, R.run_limits(runs)), S.log_words)
    words = words.join(failing, "run_id", "left_semi")
    return fails, stored(words.select("run_id", F.explode("words").alias("token")))


def unknown_failure_triage(spark: SparkSession, root: str) -> DataFrame:
    """A suggested reason, with its probability, for every failure the log rules call unknown.

    Learns from the failures whose reason the rules found (see ``suggest``).
    """
    fails, tokens = failure_tokens(spark, root)
    labels = fails.where(F.col("reason") != "unknown").select("run_id", "reason")
    model, reasons = S.fit(tokens, labels)
    unknown = fails.where(F.col("reason") == "unknown")
    scored = S.suggest(tokens.join(unknown.select("run_id"), "run_id", "left_semi"), model, reasons)
    return unknown.drop("reason").join(scored, "run_id", "left").withColumn(
        "n_tokens", F.coalesce("n_tokens", F.lit(0).cast("long"))
    )


def duration_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast CPU seconds of every job from earlier evaluations, to size limits and order work.

    Jobs are all runs' (evaluation, configuration, package), queued and running
    ones included; durations come from the classified attempts that passed.
    """
    runs = R.distinct_runs(read(spark, root, "test_runs").select("run_id", *FC.JOB_KEYS, "attempt", "time_limit"))
    jobs = runs.groupBy(*FC.JOB_KEYS).agg(F.max_by("time_limit", "attempt").alias("time_limit"))
    durations = stored(FC.successful_durations(attempts(spark, root)))
    return FC.duration_forecast(jobs, durations, _eval_starts(spark, root))
