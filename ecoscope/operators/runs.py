"""Run ingest operators: de-duplication, typed run outputs and capped log assembly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ecoscope.functions.logrules import log_flags
from ecoscope.functions.versions import SEMVER_PATTERN

DEFAULT_LOG_LIMIT = 1_048_576
# Lines per chunk of the two-level running byte sum of a log (see log_assemble).
LINE_CHUNK = 1024

OUTPUT_ENTRIES = ["installed", "version", "duration", "input_output"]
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def distinct_runs(test_runs: DataFrame) -> DataFrame:
    """One row per run_id; rows sharing a run_id are identical deliveries."""
    return test_runs.dropDuplicates(["run_id"])


def finished(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("ended_at").isNotNull())


def unfinished(runs: DataFrame) -> DataFrame:
    """Queued or running runs, held aside by the ingest job."""
    return runs.where(F.col("ended_at").isNull())


def strip_blanks(c: Column) -> Column:
    """Remove surrounding white space, newlines included (``trim`` only removes spaces)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _entry_values(run_outputs: DataFrame) -> DataFrame:
    """(run_id, entry, value, n_values, valid): one row per present entry of a run."""
    vals = (
        run_outputs.select("run_id", "entry", strip_blanks(F.col("raw")).alias("value"))
        .groupBy("run_id", "entry")
        .agg(F.count_distinct("value").alias("n_values"), F.min("value").alias("value"))
    )
    v = F.col("value")
    valid_value = (
        F.when(F.col("entry") == "installed", v.isin("true", "false"))
        .when(F.col("entry") == "version", v.rlike(SEMVER_PATTERN) | (v == "nothing"))
        .when(
            F.col("entry") == "duration",
            v.rlike(_DECIMAL) & ~F.coalesce(F.abs(v.try_cast("double")) == float("inf"), F.lit(True)),
        )
        .when(F.col("entry") == "input_output", v.rlike(r"^[0-9]+$") & v.try_cast("long").isNotNull())
        .otherwise(F.lit(False))
    )
    return vals.withColumn("valid", (F.col("n_values") == 1) & valid_value)


def malformed_outputs(run_outputs: DataFrame) -> DataFrame:
    """Output entries that are present but rejected: the quarantine of the ingest job."""
    return _entry_values(run_outputs).where(
        ~F.col("valid") & F.col("entry").isin(OUTPUT_ENTRIES)
    ).select("run_id", "entry", "value", "n_values")


def run_outputs_ingest(run_ids: DataFrame, run_outputs: DataFrame) -> DataFrame:
    """Typed outputs per run: installed, version, duration, input_output, malformed.

    Absent or malformed entries take the defaults false, NULL, 0.0 and 0.
    ``run_ids`` holds one row per run_id to report.
    """
    vals = _entry_values(run_outputs.where(F.col("entry").isin(OUTPUT_ENTRIES)))

    def pick(entry: str, expr: Column) -> Column:
        return F.max(F.when((F.col("entry") == entry) & F.col("valid"), expr))

    v = F.col("value")
    typed = vals.groupBy("run_id").agg(
        pick("installed", v == "true").alias("installed"),
        pick("version", F.when(v != "nothing", v)).alias("version"),
        pick("duration", v.try_cast("double")).alias("duration"),
        pick("input_output", v.try_cast("long")).alias("input_output"),
        F.sum(F.when(~F.col("valid"), 1).otherwise(0)).cast("int").alias("malformed"),
    )
    return run_ids.select("run_id").join(typed, "run_id", "left").select(
        "run_id",
        F.coalesce("installed", F.lit(False)).alias("installed"),
        F.col("version"),
        F.coalesce("duration", F.lit(0.0)).alias("duration"),
        F.coalesce("input_output", F.lit(0).cast("long")).alias("input_output"),
        F.coalesce("malformed", F.lit(0)).cast("int").alias("malformed"),
    )


def _utf8_prefix(line: Column, n_bytes: Column) -> Column:
    """The characters of ``line`` that start within its first ``n_bytes`` bytes (never a cut character)."""
    raw = F.encode(line, "UTF-8")
    candidates = [
        F.try_validate_utf8(F.substring(raw, 1, n_bytes + k).cast("string")) for k in range(4)
    ]
    return F.when(n_bytes <= 0, F.lit("")).otherwise(F.coalesce(*candidates))


def line_offsets(log_lines: DataFrame, limits: DataFrame, chunk: int = LINE_CHUNK) -> tuple[DataFrame, DataFrame]:
    """Byte offsets of the lines that matter for a capped log, and per-run totals.

    ``log_lines`` has (run_id, line_no, nbytes) and whatever else is wanted of the
    lines. Returns ``(kept, totals)``. ``kept`` has the same columns and (start,
    limit, run_over): the distinct lines whose start offset is at most the run's
    limit, so the first line crossing the limit is included. ``totals`` has
    (run_id, n_lines, bytes, limit) over all distinct lines.

    The running size is a two-level prefix sum so that one huge run is spread
    over many tasks: lines are grouped into chunks of ``chunk`` line numbers,
    chunk totals get a prefix per run, and lines get a prefix within their chunk.
    Chunks that start past the limit are dropped before any line is kept.
    """
    lines = log_lines.withColumn("chunk", F.floor(F.col("line_no") / F.lit(chunk))).repartition("run_id", "chunk")
    values = [c for c in log_lines.columns if c not in ("run_id", "line_no")]
    same_line = Window.partitionBy("run_id", "chunk", "line_no").orderBy(*values)
    lines = lines.withColumn("_dup", F.row_number().over(same_line)).where(F.col("_dup") == 1).drop("_dup")
    in_chunk = Window.partitionBy("run_id", "chunk").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    lines = lines.withColumn("chunk_before", F.coalesce(F.sum("nbytes").over(in_chunk), F.lit(0)))

    chunks = lines.groupBy("run_id", "chunk").agg(
        F.sum("nbytes").alias("chunk_bytes"), F.count(F.lit(1)).alias("chunk_lines")
    )
    run_order = Window.partitionBy("run_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (
        chunks.join(limits.select("run_id", "log_limit"), "run_id", "left")
        .withColumn("limit", F.coalesce("log_limit", F.lit(DEFAULT_LOG_LIMIT)).cast("long"))
        .withColumn("chunk_start", F.coalesce(F.sum("chunk_bytes").over(run_order), F.lit(0)))
    )
    totals = chunks.groupBy("run_id").agg(
        F.sum("chunk_lines").cast("long").alias("n_lines"),
        F.sum("chunk_bytes").cast("long").alias("bytes"),
        F.first("limit").alias("limit"),
    )
    live_chunks = (
        chunks.where(F.col("chunk_start") <= F.col("limit"))
        .join(totals.select("run_id", "bytes"), "run_id")
        .select("run_id", "chunk", "chunk_start", "limit", (F.col("bytes") > F.col("limit")).alias("run_over"))
    )
    kept = (
        lines.join(live_chunks, ["run_id", "chunk"])
        .withColumn("start", F.col("chunk_start") + F.col("chunk_before"))
        .where(F.col("start") <= F.col("limit"))
        .select(*log_lines.columns, "start", "limit", "run_over")
    )
    return kept, totals


def log_assemble(log_lines: DataFrame, limits: DataFrame, chunk: int = LINE_CHUNK) -> DataFrame:
    """(run_id, log, over_limit, n_lines, bytes) from streamed log lines.

    Lines are distinct (run_id, line_no), joined in line_no order up to and
    including the first line that takes the running UTF-8 size above the run's
    limit; an oversized log keeps the characters starting before byte ``limit``.
    A run's collected text is bounded by its limit plus one line, whatever the
    size of the run (see ``line_offsets``).

    ``limits`` has (run_id, log_limit), one row per run; missing limits use 1 MiB.
    """
    sized = log_lines.select("run_id", "line_no", "ts", "line", F.octet_length("line").cast("long").alias("nbytes"))
    kept, totals = line_offsets(sized, limits, chunk)
    # In an oversized log only characters starting at byte positions up to
    # limit-1 survive; ``room`` is how many of a line's positions qualify.
    room = F.col("limit") - 1 - F.col("start")
    kept = kept.select(
        "run_id",
        "line_no",
        F.when(~F.col("run_over") | (room >= F.col("nbytes")), F.col("line"))
        .otherwise(_utf8_prefix(F.col("line"), room))
        .alias("text"),
    )
    texts = kept.groupBy("run_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("line_no", "text"))), lambda s: s["text"]),
            "",
        ).alias("log")
    )
    return totals.join(texts, "run_id", "left").select(
        "run_id",
        F.coalesce("log", F.lit("")).alias("log"),
        (F.col("bytes") > F.col("limit")).alias("over_limit"),
        "n_lines",
        "bytes",
    )


def crossing_lines(kept: DataFrame) -> DataFrame:
    """(run_id, ts) of the lines of ``line_offsets`` that take a log above its limit."""
    return kept.where(F.col("start") + F.col("nbytes") > F.col("limit")).select("run_id", "ts")


def log_limit_crossings(log_lines: DataFrame, limits: DataFrame, chunk: int = LINE_CHUNK) -> DataFrame:
    """(run_id, ts): the line that first takes each run's log above its limit. Only sizes are shuffled, no text."""
    sizes = log_lines.select("run_id", "line_no", "ts", F.octet_length("line").cast("long").alias("nbytes"))
    return crossing_lines(line_offsets(sizes, limits, chunk)[0])


def run_limits(test_runs: DataFrame) -> DataFrame:
    """(run_id, log_limit), one row per run."""
    return test_runs.select("run_id", "log_limit").dropDuplicates(["run_id"])


def per_run_from_logs(test_runs: DataFrame, assembled: DataFrame, derive, key: list[str] | None = None) -> DataFrame:
    """Apply ``derive`` to each run's log where the log lives, then de-duplicate.

    A run's log is ``test_runs.log``, else its assembled streamed log, else empty.
    ``derive`` maps a DataFrame of (run_id, package, log) to small rows keyed by
    ``key`` (default run_id). Inline logs are processed in place before any
    shuffle; only runs without an inline log are joined to assembled logs.
    """
    key = key or ["run_id"]
    inline = test_runs.where(F.col("log").isNotNull()).select("run_id", "package", "log")
    missing = (
        test_runs.where(F.col("log").isNull())
        .select("run_id", "package")
        .dropDuplicates(["run_id"])
        .join(assembled.select("run_id", "log"), "run_id", "left")
        .select("run_id", "package", F.coalesce("log", F.lit("")).alias("log"))
    )
    return derive(inline).unionByName(derive(missing)).dropDuplicates(key)


def flags_of(runs_with_log: DataFrame) -> DataFrame:
    """(run_id, flags) for a DataFrame of (run_id, package, log)."""
    return runs_with_log.select("run_id", log_flags(F.col("log"), F.col("package")).alias("flags"))


def run_logs(test_runs: DataFrame, assembled: DataFrame) -> DataFrame:
    """(run_id, log): the inline log, else the assembled one, else NULL; one row per run."""
    inline = test_runs.where(F.col("log").isNotNull()).select("run_id", "log")
    missing = (
        test_runs.where(F.col("log").isNull())
        .select("run_id")
        .join(assembled.select("run_id", "log"), "run_id", "left")
    )
    return inline.unionByName(missing).dropDuplicates(["run_id"])
