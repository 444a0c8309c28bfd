"""Typed readers for the raw exports of the test service.

Every source is read with an explicit schema, so a changed export fails loudly
instead of being inferred differently. Tables live as ``<root>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, str] = {
    "eval_configs": (
        "configuration string, pos int, runtime string, runtime_version string, "
        "runtime_is_local boolean, triplet string, registry string, buildflags array<string>, "
        "buildcommands string, compiled boolean, trace string, goal string, time_limit double, "
        "compile_time_limit double, log_limit bigint"
    ),
    "registry_packages": (
        "uuid string, registry string, package string, "
        "versions array<struct<version:string,tree_sha1:string,slug5:string,slug4:string>>, "
        "deps array<struct<lo:string,hi:string,names:array<string>>>, "
        "compat array<struct<lo:string,hi:string,target:string,allowed:array<struct<lo:string,hi:string>>>>"
    ),
    "stdlib_list": "runtime_version string, package string, uuid string",
    "policy_lists": "list_name string, package string, value string",
    "runtime_releases": "version string, files array<struct<triplet:string,url:string,sha256:string>>",
    "test_runs": (
        "run_id bigint, evaluation string, configuration string, package string, attempt int, "
        "rerun_of bigint, goal string, trace string, queued_at timestamp, started_at timestamp, "
        "ended_at timestamp, time_limit double, log_limit bigint, exit_code int, killed boolean, "
        "kill_reason string, log string, trace_log string"
    ),
    "run_outputs": "run_id bigint, entry string, raw string",
    "log_lines": "run_id bigint, line_no bigint, ts timestamp, line string",
    "resource_samples": "run_id bigint, ts timestamp, cpu_seconds double, io_bytes bigint",
    "process_snapshots": (
        "run_id bigint, ts timestamp, pid bigint, ppid bigint, is_root boolean, stat string, io string"
    ),
    "store_manifest": (
        "store string, run_id bigint, path string, kind string, executable boolean, content binary"
    ),
    "ci_builds": (
        "build_id string, organization string, pipeline string, number bigint, branch string, "
        "state string, commit string, created_at string, meta_data map<string,string>, "
        "jobs array<struct<id:string,step_key:string,state:string,started_at:string,"
        "finished_at:string,agent:struct<name:string>,raw_log_url:string,web_url:string,"
        "env:map<string,string>,artifacts:array<struct<filename:string,download_url:string,"
        "sha1sum:string>>>>"
    ),
    "compile_runs": (
        "run_id bigint, evaluation string, configuration string, package string, attempt int, "
        "started_at timestamp, ended_at timestamp, exit_code int, kill_reason string, log string"
    ),
    "result_history": (
        "evaluation string, evaluated_at timestamp, configuration string, package string, version string, "
        "status string, reason string, duration double, input_output bigint"
    ),
    "test_requests": (
        "request_id bigint, requested_at timestamp, configurations array<string>, "
        "packages array<struct<name:string,uuid:string,version:string,url:string,rev:string>>"
    ),
}


def schema(name: str) -> T.StructType:
    """The StructType of source ``name``."""
    return T._parse_datatype_string(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read source ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(schema(name)).parquet(table_path(root, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_stream(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read source ``name`` as a stream of its files, in arrival (file) order.

    A table stored as a folder of files streams that folder; a table stored as
    one file streams its parent folder, filtered to that file's name.
    """
    reader = spark.readStream.schema(schema(name))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(root, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))
