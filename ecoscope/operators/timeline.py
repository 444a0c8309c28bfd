"""Time-based views of runs: queueing, concurrency and progress of evaluations.

Counting "runs alive at instant t" over a grid of instants is done as a sweep:
each run adds +1 at the first grid point it is alive and -1 at the first grid
point after it ended; a running sum over the grid per evaluation gives the
count. The grid grows with the time span, not with the number of runs, and no
run is paired with every instant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MINUTE_US = 60 * 1_000_000
HOUR_US = 3600 * 1_000_000
# Doublings of an hour that a run is cut into: together they cover any span of timestamps.
SPANS = 34


def _us(c: Column | str) -> Column:
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def _ceil_div(a: Column, b: int) -> Column:
    """Ceiling of a / b for integers, also for negative a."""
    return -F.floor(-a / F.lit(b)).cast("long")


def queue_wait_stats(runs: DataFrame) -> DataFrame:
    """Per (evaluation, configuration, hour of queueing): queued, still waiting, mean and max wait."""
    wait = (_us("started_at") - _us("queued_at")) / F.lit(1e6)
    return (
        runs.withColumn("hour", F.date_trunc("hour", "queued_at"))
        .groupBy("evaluation", "configuration", "hour")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("started_at").isNull()).cast("long").alias("n_waiting"),
            F.avg(wait).alias("mean_wait"),
            F.max(wait).alias("max_wait"),
        )
    )


def concurrency_profile(runs: DataFrame) -> DataFrame:
    """Runs alive at every minute of each evaluation (started_at <= t < ended_at, open end alive)."""
    started = runs.where(F.col("started_at").isNotNull())
    bounds = started.groupBy("evaluation").agg(
        F.min(F.date_trunc("minute", "started_at")).alias("t0"),
        F.max(F.date_trunc("minute", F.coalesce("ended_at", "started_at"))).alias("t1"),
    )
    grid = bounds.select(
        "evaluation", F.explode(F.sequence("t0", "t1", F.expr("INTERVAL 1 MINUTE"))).alias("minute")
    )
    first = F.timestamp_micros(_ceil_div(_us("started_at"), MINUTE_US) * MINUTE_US)
    after = F.timestamp_micros(_ceil_div(_us("ended_at"), MINUTE_US) * MINUTE_US)
    plus = started.select("evaluation", first.alias("minute"), F.lit(1).alias("d"))
    minus = started.where(F.col("ended_at").isNotNull()).select("evaluation", after.alias("minute"), F.lit(-1).alias("d"))
    deltas = plus.unionByName(minus).groupBy("evaluation", "minute").agg(F.sum("d").alias("d"))
    w = Window.partitionBy("evaluation").orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Deltas before the grid's first minute cannot exist (t0 is the earliest start), so a
    # left join onto the grid keeps every change that matters.
    return (
        grid.join(deltas, ["evaluation", "minute"], "left")
        .withColumn("running", F.sum(F.coalesce("d", F.lit(0))).over(w).cast("long"))
        .select("evaluation", "minute", "running")
    )


def hour_spans(first: Column, last: Column) -> Column:
    """The hours ``first`` to ``last`` as few aligned spans: an array of (size, place).

    A span of size s covers the 2^s hours from place * 2^s on. At most two of each size are needed, so a
    run of any length gives a few of them; an hour lies in one span of each size.
    """

    def at(size: Column) -> Column:
        low = -F.floor(-first / F.pow(F.lit(2), size)).cast("long")
        high = F.floor((last + 1) / F.pow(F.lit(2), size)).cast("long")
        left = F.when((low < high) & (low % 2 != 0), F.struct(size.alias("size"), low.alias("place")))
        right = F.when((low < high) & (high % 2 != 0), F.struct(size.alias("size"), (high - 1).alias("place")))
        return F.array(left, right)

    spans = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(SPANS)), at))
    return F.filter(spans, lambda s: s.isNotNull())


def progress_eta(runs: DataFrame) -> DataFrame:
    """Remaining jobs and estimated seconds to finish of each evaluation, at every hour from its start.

    Instants are the evaluation's first queueing plus whole hours, up to its last
    end. The estimate scales elapsed time by the share of jobs done and adds the
    unused time limit of the running job that started last. The hours of a run are
    kept as a few spans, and each instant looks up the spans it lies in.
    """
    start = runs.groupBy("evaluation").agg(
        F.min("queued_at").alias("start"), F.max("ended_at").alias("last_end"), F.count(F.lit(1)).alias("jobs")
    )
    n_hours = F.floor((_us("last_end") - _us("start")) / F.lit(HOUR_US)).cast("long")
    instants = start.where(F.col("last_end").isNotNull()).select(
        "evaluation", "start", "jobs", F.explode(F.sequence(F.lit(0).cast("long"), n_hours)).alias("k")
    )
    r = runs.join(F.broadcast(start.select("evaluation", "start")), "evaluation")
    k_end = _ceil_div(_us("ended_at") - _us("start"), HOUR_US)
    k_start = _ceil_div(_us("started_at") - _us("start"), HOUR_US)
    done = r.where(F.col("ended_at").isNotNull()).groupBy("evaluation", k_end.alias("k")).agg(
        F.count(F.lit(1)).alias("d_done")
    )
    last_k = instants.groupBy("evaluation").agg(F.max("k").alias("kmax"))
    r2 = r.where(F.col("started_at").isNotNull()).join(F.broadcast(last_k), "evaluation")
    upto = F.least(F.coalesce(k_end - 1, F.col("kmax")), F.col("kmax"))
    alive = r2.where(k_start <= upto).select(
        "evaluation", "run_id", "started_at", "time_limit", F.inline(hour_spans(k_start, upto))
    )
    spans = alive.groupBy("evaluation", "size", "place").agg(
        F.count(F.lit(1)).alias("running"),
        F.max(F.struct("started_at", "run_id", "time_limit")).alias("latest"),
    )
    lookups = instants.select("evaluation", "k", F.explode(F.sequence(F.lit(0), F.lit(SPANS))).alias("size"))
    lookups = lookups.withColumn("place", F.floor(F.col("k") / F.pow(F.lit(2), "size")).cast("long"))
    running = lookups.join(spans, ["evaluation", "size", "place"]).groupBy("evaluation", "k").agg(
        F.sum("running").alias("running"), F.max("latest").alias("latest")
    )
    w = Window.partitionBy("evaluation").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    t = F.timestamp_micros(_us("start") + F.col("k") * HOUR_US)
    out = (
        instants.join(done, ["evaluation", "k"], "left")
        .join(running, ["evaluation", "k"], "left")
        .withColumn("done", F.sum(F.coalesce("d_done", F.lit(0))).over(w).cast("long"))
        .withColumn("running", F.coalesce("running", F.lit(0)).cast("long"))
        .withColumn("instant", t)
        .withColumn("elapsed", (F.col("k") * HOUR_US) / F.lit(1e6))
    )
    extra = F.coalesce(
        F.col("latest.time_limit") - (_us("instant") - _us(F.col("latest.started_at"))) / F.lit(1e6), F.lit(0.0)
    )
    total = F.try_divide((F.col("jobs") - F.col("running")) * F.col("elapsed"), F.col("done")) + extra
    eta = F.when((F.col("done") > 0) & (total >= 0), F.bround(total - F.col("elapsed"), 0).cast("long"))
    return out.select(
        "evaluation", "instant", F.col("jobs").cast("long"), "done", "running",
        (F.col("jobs") - F.col("done")).alias("remaining"), eta.alias("eta_seconds"),
    )
