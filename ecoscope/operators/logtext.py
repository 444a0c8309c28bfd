"""Per-run log text operators: phase timings, first errors, signatures and annotations.

All of them work on one run's log at a time with built-in string and array
functions, so they run where the log is stored and return small rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecoscope.operators.attempts import reason_message

# Phases the test runner reports as "<phase> completed after <N>s" or "<phase> failed after <N>s".
PHASES = ["Set-up", "Installation", "Precompilation", "Loading", "Testing"]
_NUMBER = r"([0-9]+(?:\.[0-9]+)?)"

# Outcome words of the verdict line appended to annotated logs.
OUTCOME_WORDS = {"test": "success", "load": "success", "fail": "failure", "crash": "crash", "skip": "skip", "kill": "kill"}

# Spurious errors of the record-replay tracer that the trace report drops.
TRACE_NOISE = r"^\[ERROR .*\] Metadata of .* changed: .*$"


def log_lines_of(log: Column) -> Column:
    """Lines of a log split on newlines, each without a trailing carriage return.

    A final newline does not start another line; an empty or NULL log has no lines.
    """
    text = F.coalesce(log, F.lit(""))
    body = F.regexp_replace(text, r"\n\z", "")
    parts = F.split(body, "\n")
    return F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.transform(parts, lambda x: F.regexp_replace(x, r"\r\z", ""))
    )


def phase_timings(logs: DataFrame) -> DataFrame:
    """(run_id, phase, outcome, cpu_seconds) for each phase a log reports; the first report counts."""
    items = []
    for phase in PHASES:
        pattern = rf"(?d){phase} (completed|failed) after {_NUMBER}s"
        items.append(
            F.struct(
                F.lit(phase).alias("phase"),
                F.regexp_extract("log", pattern, 1).alias("outcome"),
                F.regexp_extract("log", pattern, 2).alias("n"),
            )
        )
    found = F.filter(F.array(*items), lambda s: s["outcome"] != "")
    return logs.select("run_id", F.explode(found).alias("p")).select(
        "run_id", F.col("p.phase").alias("phase"), F.col("p.outcome").alias("outcome"),
        F.col("p.n").cast("double").alias("cpu_seconds"),
    )


def first_error_line(logs: DataFrame) -> DataFrame:
    """(run_id, line_no, first_error): the first line starting with ERROR: after leading blanks."""
    numbered = F.transform(log_lines_of(F.col("log")), lambda x, i: F.named_struct(F.lit("i"), i + 1, F.lit("x"), x))
    hit = F.get(F.filter(numbered, lambda s: s["x"].rlike(r"^[ \t]*ERROR:")), 0)
    return logs.select(
        "run_id", hit["i"].cast("int").alias("line_no"), hit["x"].alias("first_error")
    )


def log_signature(log: Column, package: Column, n: int = 3) -> Column:
    """The last ``n`` non-blank lines, with the package name as P and digit runs as 0."""
    lines = F.filter(log_lines_of(log), lambda x: ~x.rlike(r"^\s*$"))
    tail = F.slice(lines, F.greatest(F.size(lines) - (n - 1), F.lit(1)), n)
    norm = F.transform(tail, lambda x: F.regexp_replace(F.replace(x, package, F.lit("P")), "[0-9]+", "0"))
    return F.array_join(norm, "\n")


def signatures(logs: DataFrame) -> DataFrame:
    return logs.select("run_id", log_signature(F.col("log"), F.col("package")).alias("signature"))


def log_signature_groups(failed: DataFrame) -> DataFrame:
    """(reason, signature) groups of failed or crashed runs with a count and the smallest run_id."""
    return failed.groupBy("reason", "signature").agg(
        F.count(F.lit(1)).alias("n"), F.min("run_id").alias("example_run")
    )


def _outcome_word(status: Column) -> Column:
    out = F.lit(None).cast("string")
    for k, v in OUTCOME_WORDS.items():
        out = F.when(status == k, F.lit(v)).otherwise(out)
    return out


def wall_seconds(started: Column, ended: Column) -> Column:
    return F.bround((F.unix_micros(ended) - F.unix_micros(started)) / F.lit(1e6), 2)


def clean_trace(trace_log: Column) -> Column:
    """The trace report without the tracer's spurious metadata-changed errors."""
    lines = F.split(trace_log, "\n")
    kept = F.filter(lines, lambda x: ~x.rlike(TRACE_NOISE))
    return F.array_join(kept, "\n")


def log_annotate(runs: DataFrame) -> DataFrame:
    """Append a verdict line (outcome, wall seconds, reason text) and the cleaned trace of traced crashes.

    ``runs`` has run_id, status, reason, started_at, ended_at, trace, trace_log and log.
    """
    wall = wall_seconds(F.col("started_at"), F.col("ended_at"))
    text = F.coalesce(F.col("log"), F.lit(""))
    sep = F.when((text == "") | text.endswith("\n"), F.lit("")).otherwise(F.lit("\n"))
    verdict = F.concat(
        _outcome_word(F.col("status")),
        F.lit(" after "),
        F.format_string("%.2f", wall),
        F.lit("s"),
        F.when(F.col("reason").isNotNull(), F.concat(F.lit(": "), reason_message(F.col("reason")))).otherwise(F.lit("")),
        F.lit("\n"),
    )
    traced = (F.col("status") == "crash") & (F.col("trace") == "enabled") & F.col("trace_log").isNotNull()
    trace = F.when(traced, F.concat(clean_trace(F.col("trace_log")), F.lit("\n"))).otherwise(F.lit(""))
    return runs.select(
        "run_id", "status", "reason", wall.alias("wall_seconds"), F.concat(text, sep, verdict, trace).alias("log")
    )


def trace_reconcile(crashes: DataFrame, reruns: DataFrame, tail: int = 100) -> DataFrame:
    """Reconcile crashed attempts with their traced re-runs.

    ``crashes``: (run_id, status, reason, log); ``reruns``: (rerun_id, rerun_of,
    status, reason, log). A re-run that crashed alike supplies its log; otherwise
    the original log gets a note and the last ``tail`` re-run lines, quoted.
    """
    r = reruns.select(
        "rerun_id", F.col("rerun_of").alias("run_id"), F.col("status").alias("r_status"),
        F.col("reason").alias("r_reason"), F.col("log").alias("r_log"),
    )
    j = crashes.join(r, "run_id")
    reproduced = (F.col("r_status") == F.col("status")) & F.col("r_reason").eqNullSafe(F.col("reason"))
    lines = log_lines_of(F.col("r_log"))
    last = F.slice(lines, F.greatest(F.size(lines) - (tail - 1), F.lit(1)), tail)
    quoted = F.array_join(F.transform(last, lambda x: F.concat(F.lit("> "), x, F.lit("\n"))), "")
    original = F.coalesce(F.col("log"), F.lit(""))
    sep = F.when((original == "") | original.endswith("\n"), F.lit("")).otherwise(F.lit("\n"))

    def outcome(s: str, r: str) -> Column:
        return F.concat(F.col(s), F.when(F.col(r).isNotNull(), F.concat(F.lit("/"), F.col(r))).otherwise(F.lit("")))

    note = F.concat(
        F.lit("The traced re-run ended as "), outcome("r_status", "r_reason"),
        F.lit(" instead of "), outcome("status", "reason"), F.lit("; its last lines follow.\n"),
    )
    log = F.when(reproduced, F.col("r_log")).otherwise(F.concat(original, sep, note, quoted))
    return j.select("run_id", "rerun_id", reproduced.alias("reproduced"), log.alias("log"))
