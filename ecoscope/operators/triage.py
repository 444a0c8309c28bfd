"""The six ordered classification stages of a finished run.

Each stage reads the outcome of the one before, as columns ``status`` and
``reason``, plus run facts (``kill_reason``, ``exit_code``, ``goal``,
``installed``) and the ``flags`` struct of log-rule matches. Within a stage the
first matching rule wins. ``classify`` composes all six and ends with a
generator barrier, so a later filter on the status is not pushed back through
every stage (which would copy the whole cascade into the filter).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecoscope.functions.logrules import NETWORK_FLAGS


def _status() -> Column:
    return F.col("status")


def _reason() -> Column:
    return F.col("reason")


def _flag(name: str) -> Column:
    return F.coalesce(F.col("flags")[name], F.lit(False))


def _set(df: DataFrame, status: Column, reason: Column) -> DataFrame:
    return df.withColumns({"status": status, "reason": reason})


def exit_outcome(runs: DataFrame) -> DataFrame:
    """Stage 1: a recorded kill keeps its reason; else the exit code decides."""
    kill = F.col("kill_reason").isNotNull()
    code = F.col("exit_code")
    status = (
        F.when(kill, F.lit("kill"))
        .when(code == 0, F.col("goal"))
        .when(code.isin(134, 139), F.lit("crash"))
        .when(code == 137, F.lit("kill"))
        .otherwise(F.lit("fail"))
    )
    reason = (
        F.when(kill, F.col("kill_reason"))
        .when(code == 0, F.lit(None).cast("string"))
        .when(code == 134, F.lit("abort"))
        .when(code == 139, F.lit("segfault"))
        .when(code == 137, F.lit("resource_limit"))
    )
    return _set(runs, status, reason)


def inactivity_override(runs: DataFrame) -> DataFrame:
    """Stage 2: an inactivity kill whose log shows the work had ended takes that outcome."""
    idle_kill = (_status() == "kill") & (_reason() == "inactivity")
    new_status = (
        F.when(_flag("testing_completed"), F.lit("test"))
        .when(_flag("loading_completed"), F.lit("load"))
        .when(_flag("phase_failed"), F.lit("fail"))
    )
    hit = idle_kill & new_status.isNotNull()
    return _set(runs, F.when(hit, new_status).otherwise(_status()), F.when(hit, F.lit(None).cast("string")).otherwise(_reason()))


def skip_detect(runs: DataFrame) -> DataFrame:
    """Stage 3: uninstallable and untestable packages, overriding exit-code crashes."""
    open_ = _status() != "kill"
    not_installed = ~F.coalesce(F.col("installed"), F.lit(False))
    reason = F.when(not_installed, F.lit("uninstallable")).when(_flag("untestable"), F.lit("untestable"))
    hit = open_ & reason.isNotNull()
    return _set(runs, F.when(hit, F.lit("skip")).otherwise(_status()), F.when(hit, reason).otherwise(_reason()))


def crash_detect(runs: DataFrame) -> DataFrame:
    """Stages 4 and 5: crash signatures, even after a clean exit; GC frames refine segfaults."""
    open_ = _status() != "kill"
    reason = (
        F.when(_flag("gc_error"), F.lit("gc_corruption"))
        .when(_flag("codegen"), F.lit("codegen"))
        .when(_flag("unreachable"), F.lit("unreachable"))
        .when(_flag("internal"), F.lit("internal"))
        .when(_flag("abort_signal") | _flag("abort_received"), F.lit("abort"))
        .when(_flag("segv_signal") | _flag("segv_received"), F.lit("segfault"))
    )
    hit = open_ & reason.isNotNull()
    staged = _set(runs, F.when(hit, F.lit("crash")).otherwise(_status()), F.when(hit, reason).otherwise(_reason()))
    gc = (F.col("status") == "crash") & (F.col("reason") == "segfault") & _flag("gc_frame")
    return staged.withColumn("reason", F.when(gc, F.lit("gc_corruption")).otherwise(F.col("reason")))


def failure_reason(runs: DataFrame) -> DataFrame:
    """Stage 6: exactly one reason for every failure."""
    network = F.lit(False)
    for name in NETWORK_FLAGS:
        network = network | _flag(name)
    test_failures = _flag("tests_did_not_pass") & _flag("zero_errored")
    reason = (
        F.when(_flag("binary_dependency"), F.lit("binary_dependency"))
        .when(_flag("missing_dependency"), F.lit("missing_dependency"))
        .when(_flag("missing_package"), F.lit("missing_package"))
        .when(network, F.lit("network"))
        .when(_flag("method_overwriting"), F.lit("method_overwriting"))
        .when(_flag("syntax"), F.lit("syntax"))
        .when(_flag("precompile"), F.lit("precompile"))
        .when(_flag("errored_testing"), F.when(test_failures, F.lit("test_failures")).otherwise(F.lit("test_errors")))
        .otherwise(F.lit("unknown"))
    )
    return runs.withColumn("reason", F.when(_status() == "fail", reason).otherwise(_reason()))


STAGES = [exit_outcome, inactivity_override, skip_detect, crash_detect, failure_reason]


def classify(runs: DataFrame, through: int = len(STAGES)) -> DataFrame:
    """Apply the first ``through`` stages in order and fix the outcome behind a barrier."""
    out = runs
    for stage in STAGES[:through]:
        out = stage(out)
    cols = [c for c in out.columns if c not in ("status", "reason")]
    barrier = F.inline(F.array(F.struct(F.col("status").alias("status"), F.col("reason").alias("reason"))))
    return out.select(*cols, barrier)
