"""Log assembly: order, de-duplication, the byte cap and the two-level running sum."""

import datetime as dt

from ecoscope.operators.runs import log_assemble, log_limit_crossings

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _lines(spark, items):
    return spark.createDataFrame(
        [(rid, no, T0 + dt.timedelta(seconds=no), text) for rid, no, text in items],
        "run_id bigint, line_no bigint, ts timestamp, line string",
    )


def _limits(spark, items):
    return spark.createDataFrame(items, "run_id bigint, log_limit bigint")


def _cap(spark, text, limit, chunk=1024):
    # One character per line, so the cap may fall inside any line boundary.
    items = [(1, i + 1, ch) for i, ch in enumerate(text)]
    out = log_assemble(_lines(spark, items), _limits(spark, [(1, limit)]), chunk=chunk).collect()[0]
    return out["log"], out["over_limit"]


def test_cap_cases(spark):
    assert _cap(spark, "abcd", 4) == ("abcd", False)
    assert _cap(spark, "abcdef", 4) == ("abc", True)
    assert _cap(spark, "abcdef", 1) == ("", True)
    assert _cap(spark, "aé€z", 3) == ("aé", True)
    assert _cap(spark, "aé€z", 5) == ("aé€", True)


def test_cap_inside_one_line(spark):
    for chunk in (1, 2, 1024):
        out = log_assemble(_lines(spark, [(7, 1, "aé€z\n")]), _limits(spark, [(7, 5)]), chunk=chunk).collect()[0]
        assert out["log"] == "aé€"
        assert out["n_lines"] == 1 and out["bytes"] == 8


def test_order_duplicates_and_chunks(spark):
    # Lines out of order, one repeated, gaps in numbering, and a small chunk size.
    items = [(1, 5, "e\n"), (1, 1, "a\n"), (1, 3, "c\r\n"), (1, 1, "a\n"), (1, 2, "b\n"), (1, 9, "z")]
    for chunk in (1, 2, 3, 1024):
        out = log_assemble(_lines(spark, items), _limits(spark, [(1, None)]), chunk=chunk).collect()[0]
        assert out["log"] == "a\nb\nc\r\ne\nz"
        assert (out["n_lines"], out["bytes"], out["over_limit"]) == (5, 10, False)


def test_keeps_first_crossing_line_and_reports_it(spark):
    items = [(2, i, "xxxx\n") for i in range(1, 11)]
    for chunk in (1, 3, 1024):
        out = log_assemble(_lines(spark, items), _limits(spark, [(2, 12)]), chunk=chunk).collect()[0]
        # Lines start at bytes 0, 5, 10; the third crosses 12 and is cut to the bytes before position 12.
        assert out["log"] == "xxxx\nxxxx\nx"
        cross = log_limit_crossings(_lines(spark, items), _limits(spark, [(2, 12)]), chunk=chunk).collect()
        assert [r["ts"] for r in cross] == [(T0 + dt.timedelta(seconds=3)).replace(tzinfo=None)]
