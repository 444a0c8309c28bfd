"""Rules at the edges: blank last lines, very long numbers and registered packages without versions."""

from pyspark.sql import functions as F

from ecoscope.functions.versions import version_key
from ecoscope.operators.logtext import log_lines_of
from ecoscope.plans import infra


def test_last_blank_line_counts(spark):
    logs = spark.createDataFrame([("a\n\n",), ("a\r\n",), ("a",), ("",), (None,)], "log string")
    assert [r[0] for r in logs.select(log_lines_of(F.col("log"))).collect()] == [["a", ""], ["a"], ["a"], [], []]


def test_long_numbers_sort_by_value(spark):
    ordered = ["1.0.0-9", "1.0.0-" + "1" * 25, "1.0.0-" + "1" * 24 + "2", "1.0.0", "1.2.0", "1.10.0", "1.0" + "1" * 30]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(ordered)], "i int, v string")
    assert [r.i for r in rows.orderBy(version_key(F.col("v"))).collect()] == list(range(len(ordered)))


def test_package_without_versions_is_known(spark, tmp_path):
    registry = "package string, uuid string, registry string, versions array<struct<version:string,tree_sha1:string,slug5:string,slug4:string>>, deps array<struct<lo:string,hi:string,names:array<string>>>, compat array<struct<lo:string,hi:string,target:string,allowed:array<struct<lo:string,hi:string>>>>"
    spark.createDataFrame([("Bare", "u", "r", [], [], [])], registry).write.parquet(f"{tmp_path}/registry_packages.parquet")
    entries = [("packages", None, p, "dir", False, None) for p in ("Bare", "Other")]
    manifest = "store string, run_id bigint, path string, kind string, executable boolean, content binary"
    spark.createDataFrame(entries, manifest).write.parquet(f"{tmp_path}/store_manifest.parquet")
    got = {r.path: r.verdict for r in infra.package_store_audit(spark, str(tmp_path)).collect()}
    assert got["Other"] == "unknown_package" and got["Bare"] != "unknown_package"
