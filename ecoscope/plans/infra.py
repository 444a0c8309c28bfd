"""Telemetry, cache-store and CI/release jobs over the tables in ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoscope.operators import builds as B
from ecoscope.operators import registry as REG
from ecoscope.operators import runs as R
from ecoscope.operators import stores as S
from ecoscope.operators import telemetry as T
from ecoscope.plans.runs import run_facts
from ecoscope.session import output_dir
from ecoscope.sources import read


def inactivity_detect(spark: SparkSession, root: str) -> DataFrame:
    """The first stalled resource sample of each run."""
    return T.inactivity_detect(read(spark, root, "resource_samples"))


def limit_breaches(spark: SparkSession, root: str) -> DataFrame:
    """The limit each run hit first while alive: wall time, inactivity or log size."""
    runs = run_facts(spark, root)
    crossings = R.log_limit_crossings(read(spark, root, "log_lines"), R.run_limits(read(spark, root, "test_runs")))
    return T.limit_breaches(runs, inactivity_detect(spark, root), crossings)


def process_usage(spark: SparkSession, root: str) -> DataFrame:
    """CPU and I/O summed over each run's process tree at every snapshot."""
    return T.process_usage(read(spark, root, "process_snapshots"))


def _entries(spark: SparkSession, root: str) -> DataFrame:
    return S.entries(read(spark, root, "store_manifest"))


def _hashes(spark: SparkSession, root: str) -> DataFrame:
    return S.tree_hash(read(spark, root, "store_manifest"))


def tree_hash(spark: SparkSession, root: str) -> DataFrame:
    """Git tree hash of every directory of every store snapshot."""
    return _hashes(spark, root)


def artifact_audit(spark: SparkSession, root: str) -> DataFrame:
    """Artifact folders that are misnamed, unhashable or do not match their hash."""
    return S.artifact_audit(_entries(spark, root), _hashes(spark, root))


def _slugs(spark: SparkSession, root: str) -> DataFrame:
    """Slugs of every registered version, and one row without slugs per package, which may have no version."""
    packages = read(spark, root, "registry_packages")
    names = packages.select("package", F.lit(None).cast("string").alias("slug5"), F.lit(None).cast("string").alias("slug4"))
    return REG.flatten_versions(packages).select("package", "slug5", "slug4").unionByName(names)


def _package_audit(spark: SparkSession, root: str) -> DataFrame:
    return S.package_store_audit(_entries(spark, root), _hashes(spark, root), _slugs(spark, root))


def package_store_audit(spark: SparkSession, root: str) -> DataFrame:
    """Package-store folders checked against registry slugs, build scripts and hashes."""
    return _package_audit(spark, root).select("run_id", "path", "verdict")


def compile_cache_audit(spark: SparkSession, root: str) -> DataFrame:
    """The topmost misplaced entry of each compile-cache snapshot."""
    return S.compile_cache_audit(_entries(spark, root)).select("run_id", "path", "level")


def store_merge(spark: SparkSession, root: str) -> DataFrame:
    """Shared store manifests with the audited local entries upserted; writes the merged manifest."""
    e = _entries(spark, root)
    hashes = _hashes(spark, root)
    merged = S.store_merge(
        e,
        S.artifact_audit(e, hashes),
        S.package_store_audit(e, hashes, _slugs(spark, root)),
        S.compile_cache_audit(e),
    )
    target = output_dir(spark, root, "shared_manifest")
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def store_usage(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and entry counts per store snapshot and top-level folder."""
    return S.store_usage(_entries(spark, root))


def _builds(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "ci_builds")


def ci_jobs_flatten(spark: SparkSession, root: str, branch: str | None = None, states=B.FINISHED_STATES) -> DataFrame:
    """Whole CI ingest: finished builds to one timed row per job, written with a report of untimed jobs."""
    builds = _builds(spark, root)
    B.untimed_jobs(builds, branch, states).write.mode("overwrite").parquet(output_dir(spark, root, "ci_untimed_jobs"))
    target = output_dir(spark, root, "ci_jobs")
    B.ci_jobs_flatten(builds, branch, states).drop("started").write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def ci_job_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Each CI job's environment and its build's metadata as key-value rows."""
    return B.ci_job_attributes(_builds(spark, root))


def ci_artifact_resolve(spark: SparkSession, root: str) -> DataFrame:
    """The newest build's runtime binary artifact per branch and architecture."""
    return B.ci_artifact_resolve(_builds(spark, root))


def ci_step_durations(spark: SparkSession, root: str) -> DataFrame:
    """Daily approximate median and 90th percentile of CI job time per step."""
    return B.ci_step_durations(B.ci_jobs_flatten(_builds(spark, root)))


def ci_agent_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Busy seconds and job counts per CI agent and day, over builds in any state."""
    return B.ci_agent_utilisation(B.ci_jobs_flatten(_builds(spark, root), states=None))


def release_resolve(spark: SparkSession, root: str) -> DataFrame:
    """Each configuration's runtime release file for its platform."""
    return B.release_resolve(read(spark, root, "eval_configs"), read(spark, root, "runtime_releases"))


def runtime_source(spark: SparkSession, root: str) -> DataFrame:
    """Where each configuration's runtime comes from."""
    return B.runtime_source(
        read(spark, root, "eval_configs"), read(spark, root, "runtime_releases"), B.ci_artifact_resolve(_builds(spark, root))
    )
