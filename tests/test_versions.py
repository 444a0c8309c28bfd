"""Version cleaning and the sortable version key."""

from pyspark.sql import functions as F

from ecoscope.functions.versions import parse_version

ORDERED = [
    "0.6.9", "0.7.0-alpha", "0.7.0-alpha.1", "0.7.0-alpha.x", "0.7-beta", "0.7.0-beta.2", "0.7.0-beta.11", "v0.7",
    "0.7.0+3", "0.7.0+20", "0.7.1", "0.12-", "0.12.0-5", "0.12.0-40", "0.12.0", "3.0",
]


def _parse(spark, raws):
    df = spark.createDataFrame([(r,) for r in raws], "raw string")
    return {r["raw"]: r for r in df.select("raw", parse_version(F.col("raw")).alias("p")).select("raw", "p.*").collect()}


def test_keys_sort_in_version_order(spark):
    got = _parse(spark, ORDERED)
    keys = [got[r]["key"] for r in ORDERED]
    assert keys == sorted(keys)
    assert len(set(keys)) == len(keys)


def test_cleaning(spark):
    got = _parse(spark, ["1.2.3", "5.2.7-40_lts~build.9", "nightly", "/opt/rt/1.10-dev", "v1.10", "1.10.0-rc2"])
    assert got["1.2.3"]["version"] == "1.2.3"
    assert got["5.2.7-40_lts~build.9"]["version"] == "5.2.7"
    assert got["5.2.7-40_lts~build.9"]["is_prerelease"] is False
    assert got["nightly"]["version"] is None and got["nightly"]["key"] is None
    assert got["/opt/rt/1.10-dev"]["version"] is None
    assert got["v1.10"]["version"] == "1.10.0"
    assert got["1.10.0-rc2"]["is_prerelease"] is True


def test_numeric_identifiers_compare_numerically(spark):
    got = _parse(spark, ["1.0.0-rc2", "1.0.0-rc10", "1.0.0-2", "1.0.0-10", "1.0.0-a", "1.0.0-a.b"])
    assert got["1.0.0-2"]["key"] < got["1.0.0-10"]["key"] < got["1.0.0-a"]["key"] < got["1.0.0-a.b"]["key"]
    # Textual identifiers compare by bytes, so rc10 sorts before rc2.
    assert got["1.0.0-rc10"]["key"] < got["1.0.0-rc2"]["key"]
