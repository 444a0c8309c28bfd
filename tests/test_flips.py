"""Flip rates: pairs skip evaluations without a result, and stay within a configuration."""

from conftest import rows

from ecoscope.operators.attempts import package_flip_rate


def test_flip_rate(spark):
    last = spark.createDataFrame(
        [("a", "stable", "P", "test"), ("c", "stable", "P", "fail"), ("b", "stable", "Q", "test"),
         ("a", "other", "P", "fail"), ("b", "other", "P", "fail"), ("c", "other", "P", "load")],
        "evaluation string, configuration string, package string, status string",
    )
    starts = spark.createDataFrame([("a", 1), ("b", 2), ("c", 2)], "evaluation string, eval_start int")
    assert rows(package_flip_rate(last, starts)) == [("P", 3, 2, 2 / 3)]
