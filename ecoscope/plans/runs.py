"""Run ingest and classification jobs over the tables in ``root``.

Each public function takes ``(spark, root)`` and returns a DataFrame; the ingest
job also writes its tables. Shared builders (``classified``, ``attempts``) keep
log text out of every shuffle that does not return it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoscope.operators import attempts as A
from ecoscope.operators import runs as R
from ecoscope.operators import triage
from ecoscope.session import output_dir
from ecoscope.sources import read

RUN_FACTS = [
    "run_id", "evaluation", "configuration", "package", "attempt", "rerun_of", "goal", "trace",
    "queued_at", "started_at", "ended_at", "time_limit", "log_limit", "exit_code", "killed", "kill_reason",
]
ATTEMPT_COLUMNS = [
    "run_id", "evaluation", "configuration", "package", "attempt", "version", "status", "reason",
    "duration", "input_output",
]


def run_facts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct runs without their log texts."""
    return R.distinct_runs(read(spark, root, "test_runs").select(*RUN_FACTS))


def assembled_logs(spark: SparkSession, root: str) -> DataFrame:
    runs = read(spark, root, "test_runs")
    return R.log_assemble(read(spark, root, "log_lines"), R.run_limits(runs))


def log_assemble(spark: SparkSession, root: str) -> DataFrame:
    """Capped, ordered logs of every run that streamed its log lines."""
    return assembled_logs(spark, root)


def run_flags(spark: SparkSession, root: str) -> DataFrame:
    """(run_id, flags): log-rule matches of every run's log, computed where the log lives."""
    return R.per_run_from_logs(read(spark, root, "test_runs"), assembled_logs(spark, root), R.flags_of)


def outputs(spark: SparkSession, root: str) -> DataFrame:
    ids = read(spark, root, "test_runs").select("run_id").distinct()
    return R.run_outputs_ingest(ids, read(spark, root, "run_outputs"))


def run_outputs_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed run outputs with defaults, one row per run of test_runs."""
    return outputs(spark, root)


def classified(spark: SparkSession, root: str, through: int = len(triage.STAGES)) -> DataFrame:
    """Finished runs with status and reason after the first ``through`` stages, plus typed outputs."""
    facts = R.finished(run_facts(spark, root))
    if through >= 2:
        facts = facts.join(run_flags(spark, root), "run_id", "left")
    facts = facts.join(outputs(spark, root), "run_id", "left")
    return triage.classify(facts, through).drop("flags")


def _stage(spark: SparkSession, root: str, through: int) -> DataFrame:
    return classified(spark, root, through).select("run_id", "status", "reason")


def exit_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Stage 1 outcome of every finished run."""
    return _stage(spark, root, 1)


def inactivity_override(spark: SparkSession, root: str) -> DataFrame:
    """Outcome after stage 2."""
    return _stage(spark, root, 2)


def skip_detect(spark: SparkSession, root: str) -> DataFrame:
    """Outcome after stage 3."""
    return _stage(spark, root, 3)


def crash_detect(spark: SparkSession, root: str) -> DataFrame:
    """Outcome after stages 4 and 5."""
    return _stage(spark, root, 4)


def failure_reason(spark: SparkSession, root: str) -> DataFrame:
    """Outcome after stage 6."""
    return _stage(spark, root, 5)


def run_classification(spark: SparkSession, root: str) -> DataFrame:
    """Final status and reason of every finished run, traced re-runs included."""
    return classified(spark, root).select(
        "run_id", "evaluation", "configuration", "package", "attempt", "status", "reason"
    )


def attempts(spark: SparkSession, root: str, with_log: bool = False) -> DataFrame:
    """The attempts table: classified finished runs that are not traced re-runs."""
    att = classified(spark, root).where(F.col("rerun_of").isNull())
    if not with_log:
        return att
    logs = R.run_logs(read(spark, root, "test_runs"), assembled_logs(spark, root))
    return att.join(logs, "run_id", "left")


def compiled_merge(spark: SparkSession, root: str) -> DataFrame:
    """Attempts with their logs, compile stages folded in; a failed compile is an attempt without a test stage."""
    att = attempts(spark, root, with_log=True).select(*ATTEMPT_COLUMNS, "log")
    return A.compiled_merge(R.finished(read(spark, root, "compile_runs")), att)


def run_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Whole ingest: classify finished runs and write the attempts table by evaluation.

    Also writes the quarantined malformed output entries and the unfinished runs
    held aside. Writes replace whole evaluation partitions, so a rerun on the same
    input leaves the same tables. Returns the written attempts table.
    """
    att = attempts(spark, root, with_log=True).select(*ATTEMPT_COLUMNS, "log")
    target = output_dir(spark, root, "attempts")
    (
        att.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("evaluation")
        .parquet(target)
    )
    R.malformed_outputs(read(spark, root, "run_outputs")).write.mode("overwrite").parquet(
        output_dir(spark, root, "quarantined_outputs")
    )
    R.unfinished(run_facts(spark, root)).write.mode("overwrite").parquet(output_dir(spark, root, "unfinished_runs"))
    return spark.read.parquet(target).select(*ATTEMPT_COLUMNS, "log")
