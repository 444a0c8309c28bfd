"""Session helpers: building a session, the shared work folder and lineage cuts."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "ecoscope", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on (UTC, AQE, dynamic overwrite)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for written tables and lineage cuts.

    It is the folder named by ``spark.checkpoint.dir`` (or the context's checkpoint
    folder); without one, the session's warehouse folder, which a cluster keeps on
    shared storage as well.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir")
    return path.rstrip("/")


def input_tag(root: str) -> str:
    """A short stable tag for an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def output_dir(spark: SparkSession, root: str, name: str) -> str:
    """Where a job over the tables in ``root`` writes its table ``name``."""
    return f"{shared_dir(spark)}/ecoscope_tables/{input_tag(root)}/{name}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` on shared storage and continue from it.

    Uses a reliable checkpoint when the context has a checkpoint folder; otherwise
    writes a Parquet table to the shared folder and reads it back. Iterative jobs
    call this every round so plans stay short and a lost executor recomputes one
    round only.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = f"{shared_dir(spark)}/ecoscope_rounds/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
