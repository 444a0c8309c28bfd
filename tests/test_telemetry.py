"""Stall detection thresholds and process-tree sums."""

import datetime as dt

from ecoscope.operators.telemetry import inactivity_detect, process_usage

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

# (CPU change, I/O change, stalled)
THRESHOLDS = [
    (0.5, 999_999, True), (0.5, 1_000_000, False), (1.0, 0, False), (0.5, None, True),
    (None, 0, False), (-1.0, 0, False), (0.5, -1, False),
]


def test_thresholds(spark):
    rows = []
    for i, (dc, di, _) in enumerate(THRESHOLDS):
        rows.append((i, T0, 10.0, 5_000_000))
        cpu = None if dc is None else 10.0 + dc
        io = None if di is None else 5_000_000 + di
        rows.append((i, T0 + dt.timedelta(seconds=300), cpu, io))
        # A repeated delivery of the first sample must not change anything.
        rows.append((i, T0, 10.0, 5_000_000))
    df = spark.createDataFrame(rows, "run_id bigint, ts timestamp, cpu_seconds double, io_bytes bigint")
    stalled = {r["run_id"] for r in inactivity_detect(df).collect()}
    assert stalled == {i for i, (_, _, s) in enumerate(THRESHOLDS) if s}


def test_null_reading_replaces_previous(spark):
    rows = [(1, T0, 1.0, 0), (1, T0 + dt.timedelta(seconds=300), None, 0), (1, T0 + dt.timedelta(seconds=600), 1.5, 10)]
    df = spark.createDataFrame(rows, "run_id bigint, ts timestamp, cpu_seconds double, io_bytes bigint")
    # The third sample is compared with the NULL reading, so its CPU change is unknown.
    assert inactivity_detect(df).count() == 0


def _stat(pid, ppid, ticks):
    # Made-up proc-stat line with a command holding spaces and parentheses.
    u, s, cu, cs = ticks
    return f"{pid} (a b) (c)) S {ppid} 1 1 0 -1 4194560 1 0 1 0 {u} {s} {cu} {cs} 20 0 1 0"


def test_process_tree(spark):
    rows = [
        (1, T0, 10, 1, True, _stat(10, 1, (100, 100, 0, 0)), "rchar: 5\nwchar: 5\n"),
        (1, T0, 11, 10, False, _stat(11, 10, (50, 50, 0, 0)), "rchar: 1\nwchar: 2\n"),
        (1, T0, 12, 11, False, _stat(12, 11, (0, 0, 100, 0)), None),
        (1, T0, 13, 99, False, _stat(13, 99, (1000, 0, 0, 0)), "rchar: 100\nwchar: 0\n"),
        (2, T0, 20, 1, True, None, "rchar: 1\nwchar: 1\n"),
        (2, T0, 21, 20, False, _stat(21, 20, (100, 0, 0, 0)), "rchar: 1\nwchar: 1\n"),
    ]
    df = spark.createDataFrame(rows, "run_id bigint, ts timestamp, pid bigint, ppid bigint, is_root boolean, stat string, io string")
    got = {r["run_id"]: (r["cpu_seconds"], r["io_bytes"], r["n_procs"]) for r in process_usage(df).collect()}
    assert got[1] == (4.0, 13, 3)
    assert got[2] == (None, 4, 2)
