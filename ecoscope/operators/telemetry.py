"""Resource telemetry: process-tree usage, stalls and the first limit a run hit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecoscope.session import cut_lineage

# Idle thresholds per sample period: CPU seconds and I/O bytes.
CPU_IDLE_BELOW = 1.0
IO_IDLE_BELOW = 1_000_000
CLOCK_TICKS = 100
# Tree depth after which process discovery is an error instead of a partial sum.
MAX_TREE_DEPTH = 10_000
# Tie order when two limits are hit at the same instant.
BREACH_ORDER = {"inactivity": 1, "time_limit": 2, "log_limit": 3}


def inactivity_detect(samples: DataFrame) -> DataFrame:
    """(run_id, ts, cpu_delta, io_delta) at each run's first stalled sample.

    Each distinct sample is compared with the previous one of its run in time
    order; a NULL reading makes that difference unknown. A stall needs a known
    idle CPU difference and an idle or unknown I/O difference; negative
    differences (counter resets) are never idle.
    """
    s = samples.repartition("run_id").dropDuplicates(["run_id", "ts"])
    w = Window.partitionBy("run_id").orderBy("ts")
    d = s.select(
        "run_id", "ts",
        (F.col("cpu_seconds") - F.lag("cpu_seconds").over(w)).alias("cpu_delta"),
        (F.col("io_bytes") - F.lag("io_bytes").over(w)).alias("io_delta"),
    )
    cpu_idle = (F.col("cpu_delta") >= 0) & (F.col("cpu_delta") < CPU_IDLE_BELOW)
    io_idle = (F.col("io_delta") >= 0) & (F.col("io_delta") < IO_IDLE_BELOW)
    stalled = d.where(F.coalesce(cpu_idle, F.lit(False)) & (F.col("io_delta").isNull() | io_idle))
    first = stalled.groupBy("run_id").agg(F.min(F.struct("ts", "cpu_delta", "io_delta")).alias("f"))
    return first.select(
        "run_id", F.col("f.ts").alias("ts"), F.col("f.cpu_delta").alias("cpu_delta"),
        F.col("f.io_delta").cast("long").alias("io_delta"),
    )


def limit_breaches(runs: DataFrame, stalls: DataFrame, crossings: DataFrame) -> DataFrame:
    """(run_id, reason, ts): the first limit each run hit while alive.

    Candidates are the wall-time deadline, the first stall and the log line that
    crossed the log limit; one counts if it falls at or before the run's end (an
    open run is alive forever). Ties go inactivity, time_limit, log_limit.
    """
    alive = runs.where(F.col("started_at").isNotNull()).select("run_id", "started_at", "ended_at", "time_limit")
    deadline = alive.select(
        "run_id", F.lit("time_limit").alias("reason"),
        F.timestamp_micros(
            F.unix_micros("started_at") + (F.col("time_limit") * F.lit(1e6)).cast("long")
        ).alias("ts"),
    )
    cands = deadline.unionByName(stalls.select("run_id", F.lit("inactivity").alias("reason"), "ts")).unionByName(
        crossings.select("run_id", F.lit("log_limit").alias("reason"), "ts")
    )
    order = F.create_map(*[x for k, v in BREACH_ORDER.items() for x in (F.lit(k), F.lit(v))])
    within = cands.join(alive.select("run_id", "ended_at"), "run_id").where(
        F.col("ts").isNotNull() & (F.col("ended_at").isNull() | (F.col("ts") <= F.col("ended_at")))
    )
    first = within.groupBy("run_id").agg(
        F.min(F.struct("ts", order[F.col("reason")].alias("o"), "reason")).alias("f")
    )
    return first.select("run_id", F.col("f.reason").alias("reason"), F.col("f.ts").alias("ts"))


def _usage_columns(snapshots: DataFrame) -> DataFrame:
    """Per process row: CPU seconds from stat fields 14-17 and rchar + wchar bytes."""
    tail = F.trim(F.substring_index("stat", ")", -1))
    fields = F.split(tail, r"\s+")
    # Fields after the command's closing parenthesis start at field 3, so field k is element k-2.
    ticks = sum(F.try_element_at(fields, F.lit(k - 2)).try_cast("double") for k in (14, 15, 16, 17))
    rchar = F.regexp_extract("io", r"(?m)^rchar:\s*([0-9]+)", 1).try_cast("long")
    wchar = F.regexp_extract("io", r"(?m)^wchar:\s*([0-9]+)", 1).try_cast("long")
    return snapshots.select(
        "run_id", "ts", "pid", "ppid", "is_root",
        F.when(F.col("stat").isNotNull(), ticks / F.lit(float(CLOCK_TICKS))).alias("cpu"),
        F.when(F.col("io").isNotNull(), rchar + wchar).alias("iob"),
    )


def process_usage(snapshots: DataFrame, max_depth: int = MAX_TREE_DEPTH) -> DataFrame:
    """(run_id, ts, cpu_seconds, io_bytes, n_procs) summed over each root's process tree.

    The tree is found level by level (children by ppid among the same instant's
    rows), each process counted once. Unreadable children are left out of a sum;
    an unreadable root makes that sum NULL.
    """
    procs = cut_lineage(_usage_columns(snapshots.dropDuplicates(["run_id", "ts", "pid"])))
    roots = procs.where(F.col("is_root"))
    tree = roots.select("run_id", "ts", "pid")
    frontier = tree
    links = procs.select("run_id", "ts", F.col("ppid").alias("parent"), "pid")
    for _ in range(max_depth):
        children = (
            frontier.select("run_id", "ts", F.col("pid").alias("parent"))
            .join(links, ["run_id", "ts", "parent"])
            .select("run_id", "ts", "pid")
            .join(tree, ["run_id", "ts", "pid"], "left_anti")
            .distinct()
        )
        children = cut_lineage(children)
        if children.isEmpty():
            break
        tree = cut_lineage(tree.unionByName(children))
        frontier = children
    else:
        raise RuntimeError(f"process trees deeper than {max_depth} levels")
    members = tree.join(procs, ["run_id", "ts", "pid"])
    sums = members.groupBy("run_id", "ts").agg(
        F.sum("cpu").alias("cpu_sum"), F.sum("iob").alias("io_sum"), F.count(F.lit(1)).cast("int").alias("n_procs")
    )
    root_read = roots.groupBy("run_id", "ts").agg(
        F.bool_and(F.col("cpu").isNotNull()).alias("root_cpu"), F.bool_and(F.col("iob").isNotNull()).alias("root_io")
    )
    return sums.join(root_read, ["run_id", "ts"]).select(
        "run_id", "ts",
        F.when(F.col("root_cpu"), F.coalesce("cpu_sum", F.lit(0.0))).alias("cpu_seconds"),
        F.when(F.col("root_io"), F.coalesce("io_sum", F.lit(0)).cast("long")).alias("io_bytes"),
        "n_procs",
    )
