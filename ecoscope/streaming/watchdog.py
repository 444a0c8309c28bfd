"""A watchdog over live runs: one alert per run that exceeds a limit.

Run starts, resource samples and log lines arrive as events. The watermark trails
the latest event time seen; events behind it are discarded. Every batch looks for
breaches among the events of the runs still watched, with the operators that the
batch report uses, and raises those that the watermark has passed.

What is carried to the next batch is bounded by the runs that are alive: their
starts, samples and the sizes of the lines up to their log limit. A run leaves it
with its alert, or once the watermark has passed its end. Events of a run without
a start wait until the watermark passes them, because the start would then be late too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoscope.operators import runs as R
from ecoscope.operators import telemetry as T
from ecoscope.session import cut_lineage
from ecoscope.sources import read_stream
from ecoscope.streaming.carried import carried, carry
from ecoscope.streaming.live import run_to_end, write_batch_partition

EVENT = (
    "run_id bigint, kind string, ts timestamp, ended_at timestamp, time_limit double, log_limit bigint, "
    "cpu_seconds double, io_bytes bigint, line_no bigint, nbytes bigint"
)
ALERT = "run_id bigint, reason string, ts timestamp"


def events_stream(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Run starts, resource samples and sizes of log lines as one stream of ``EVENT`` rows."""
    starts = read_stream(spark, root, "test_runs", files_per_batch).where("started_at is not null").selectExpr(
        "run_id", "'start' as kind", "started_at as ts", "ended_at", "time_limit", "log_limit"
    )
    samples = read_stream(spark, root, "resource_samples", files_per_batch).selectExpr(
        "run_id", "'sample' as kind", "ts", "cpu_seconds", "io_bytes"
    )
    lines = read_stream(spark, root, "log_lines", files_per_batch).selectExpr(
        "run_id", "'line' as kind", "ts", "line_no", "cast(octet_length(line) as bigint) as nbytes"
    )
    return starts.unionByName(samples, allowMissingColumns=True).unionByName(lines, allowMissingColumns=True)


def run_starts(events: DataFrame) -> DataFrame:
    """(run_id, started_at, ended_at, time_limit, log_limit), one row per started run."""
    return (
        events.where("kind = 'start'")
        .select("run_id", F.col("ts").alias("started_at"), "ended_at", "time_limit", "log_limit")
        .dropDuplicates(["run_id"])
    )


def lines_within_limit(events: DataFrame, starts: DataFrame) -> DataFrame:
    """The lines of each log, in line order, up to the one that takes it over its limit."""
    lines = events.where("kind = 'line'").select("run_id", "kind", "ts", "line_no", "nbytes")
    return R.line_offsets(lines, starts)[0]


def breaches(events: DataFrame) -> DataFrame:
    """(run_id, reason, ts): the first limit that each started run hits, as far as ``events`` tell."""
    starts = run_starts(events)
    stalls = T.inactivity_detect(events.where("kind = 'sample'"))
    return T.limit_breaches(starts, stalls, R.crossing_lines(lines_within_limit(events, starts)))


def still_watched(events: DataFrame, alerts: DataFrame, watermark) -> DataFrame:
    """The events that later batches need, once ``alerts`` are raised and ``watermark`` has passed."""
    starts = run_starts(events)
    alive = F.col("ended_at").isNull() | (F.greatest("ended_at", "started_at") >= watermark)
    watched = starts.where(alive).join(alerts, "run_id", "left_anti").select("run_id")
    lines = lines_within_limit(events, starts).select("run_id", "kind", "ts", "line_no", "nbytes")
    known = events.where("kind in ('start', 'sample')").unionByName(lines, allowMissingColumns=True)
    waiting = events.where(F.col("kind").isin("sample", "line") & (F.col("ts") >= watermark))
    return known.join(watched, "run_id", "left_semi").unionByName(waiting.join(starts, "run_id", "left_anti"))


def watchdog_stream(
    spark: SparkSession, root: str, checkpoint: str, target: str, watched: str, delay: int = 600,
    files_per_batch: int | None = None,
) -> None:
    """Append an alert to ``target`` for each breach that the watermark, ``delay`` seconds behind, has passed."""
    write_alerts = write_batch_partition(target)
    behind = delay * 1_000_000

    def watch(new: DataFrame, batch_id: int) -> None:
        before = carried(new.sparkSession, watched, EVENT, batch_id - 1)
        newest = F.max(F.unix_micros("ts"))
        seen = before.where("kind = 'clock'").agg(newest).first()[0]
        timely = new if seen is None else new.where(F.unix_micros("ts") >= seen - behind)
        events = cut_lineage(before.unionByName(timely))
        seen = events.agg(newest).first()[0]
        if seen is None:
            return
        watermark = F.timestamp_micros(F.lit(seen - behind))
        due = breaches(events).join(run_starts(events).select("run_id", "started_at"), "run_id")
        alerts = cut_lineage(due.where(F.greatest("ts", "started_at") < watermark).select("run_id", "reason", "ts"))
        write_alerts(alerts, batch_id)
        clock = new.sparkSession.range(1).select(F.lit("clock").alias("kind"), F.timestamp_micros(F.lit(seen)).alias("ts"))
        carry(still_watched(events, alerts, watermark).unionByName(clock, allowMissingColumns=True), watched, batch_id)

    run_to_end(events_stream(spark, root, files_per_batch).writeStream.foreachBatch(watch), checkpoint)


def pending_breaches(spark: SparkSession, watched: str) -> DataFrame:
    """Breaches of the runs still watched, which the watermark has yet to pass."""
    return breaches(carried(spark, watched, EVENT))
