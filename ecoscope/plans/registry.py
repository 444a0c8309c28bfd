"""Registry, dependency-graph, policy and test-matrix jobs over the tables in ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoscope.functions.versions import parse_version
from ecoscope.llm.storage import stored
from ecoscope.operators import builds as B
from ecoscope.operators import registry as REG
from ecoscope.operators import resolution as RES
from ecoscope.operators.attempts import failure_attribution as _failure_attribution
from ecoscope.session import output_dir
from ecoscope.sources import read

LATEST_COLUMNS = ["uuid", "registry", "package", "version", "tree_sha1"]


def _snapshot(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "registry_packages")


def _configs(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "eval_configs")


def latest(spark: SparkSession, root: str) -> DataFrame:
    return REG.latest_version(_snapshot(spark, root))


def latest_version(spark: SparkSession, root: str) -> DataFrame:
    """Each registered package's highest version in version order."""
    return latest(spark, root).select(*LATEST_COLUMNS)


def registry_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Whole registry job: validate the nested export and write flat versions, deps and compat.

    Rows without uuid, package or versions are written to a rejects table.
    Returns the written versions relation.
    """
    snap = _snapshot(spark, root)
    REG.rejected_snapshot(snap).write.mode("overwrite").parquet(output_dir(spark, root, "registry_rejects"))
    REG.flatten_deps(snap).write.mode("overwrite").parquet(output_dir(spark, root, "registry_deps"))
    REG.flatten_compat(snap).write.mode("overwrite").parquet(output_dir(spark, root, "registry_compat"))
    target = output_dir(spark, root, "registry_versions")
    REG.flatten_versions(snap).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select("uuid", "registry", "package", "version", "tree_sha1", "slug5", "slug4")


def _chosen(spark: SparkSession, root: str, names=REG.DEFAULT_CONFIGURATIONS):
    rows = REG.chosen_configs(_configs(spark, root), names)
    return rows, REG.config_array(spark, rows)


def _compatible(spark: SparkSession, root: str, names=REG.DEFAULT_CONFIGURATIONS) -> DataFrame:
    _, arr = _chosen(spark, root, names)
    return REG.compatible_packages(latest(spark, root), arr)


def compatible_packages(spark: SparkSession, root: str, names=REG.DEFAULT_CONFIGURATIONS) -> DataFrame:
    """Packages whose latest version allows each chosen configuration's runtime."""
    return _compatible(spark, root, names)


def _overlay(spark: SparkSession, root: str, names=REG.DEFAULT_CONFIGURATIONS) -> DataFrame:
    cfg = _configs(spark, root).where(F.col("configuration").isin(list(names)))
    return REG.stdlib_overlay(_compatible(spark, root, names), read(spark, root, "stdlib_list"), cfg)


def stdlib_overlay(spark: SparkSession, root: str, names=REG.DEFAULT_CONFIGURATIONS) -> DataFrame:
    """Candidates with the runtime's bundled libraries overlaid."""
    return _overlay(spark, root, names)


def _common(spark: SparkSession, root: str, names=REG.DEFAULT_CONFIGURATIONS) -> DataFrame:
    rows, _ = _chosen(spark, root, names)
    return REG.common_packages(_overlay(spark, root, names), len(rows))


def common_packages(spark: SparkSession, root: str, names=REG.DEFAULT_CONFIGURATIONS) -> DataFrame:
    """Package records that are candidates in every chosen configuration."""
    return _common(spark, root, names)


def compat_runtime_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Which parseable configuration runtime versions each latest version supports."""
    cfg = _configs(spark, root)
    runtimes = (
        cfg.select("runtime_version")
        .distinct()
        .where(parse_version(F.col("runtime_version"))["key"].isNotNull())
        .limit(REG.MAX_CONFIGURATIONS + 1)
        .collect()
    )
    if len(runtimes) > REG.MAX_CONFIGURATIONS:
        raise ValueError("too many runtime versions")
    arr = F.array(
        *[
            F.struct(F.lit(r[0]).alias("runtime_version"), parse_version(F.lit(r[0]))["key"].alias("rt_key"))
            for r in runtimes
        ]
    ) if runtimes else F.array().cast("array<struct<runtime_version:string,rt_key:string>>")
    return REG.compat_runtime_matrix(latest(spark, root), arr)


def _policy(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "policy_lists")


def held_back_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Dependencies whose latest version the bounds of a package's latest version keep out."""
    return RES.held_back_dependencies(_snapshot(spark, root))


def installable_packages(spark: SparkSession, root: str, names=REG.DEFAULT_CONFIGURATIONS) -> DataFrame:
    """How many versions of each package can be installed on each chosen configuration, with all they need."""
    rows, _ = _chosen(spark, root, names)
    return RES.installable_packages(_snapshot(spark, root), rows, read(spark, root, "stdlib_list"))
