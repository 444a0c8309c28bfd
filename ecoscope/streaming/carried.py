"""Rows that one micro-batch leaves to the next.

Two folders take turns: batch ``n`` reads what batch ``n - 1`` left and overwrites
what batch ``n - 2`` did. A batch that is repeated after a stop finds its input
unchanged, and what a batch doesn't carry on is gone one batch later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoscope.session import path_exists


def carry(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Leave ``rows`` to the batch after ``batch_id``."""
    rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{folder}/{batch_id % 2}")


def carried(spark: SparkSession, folder: str, schema: str, batch_id: int | None = None) -> DataFrame:
    """The rows that ``batch_id`` left, or the last batch if none is given; empty if there was none."""
    turns = (0, 1) if batch_id is None else (batch_id % 2,)
    paths = [path for path in (f"{folder}/{turn}" for turn in turns) if path_exists(spark, path)]
    if not paths:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, batch_id bigint").parquet(*paths)
    if batch_id is None:
        batch_id = rows.agg(F.max("batch_id")).first()[0]
    return rows.where(F.col("batch_id") == F.lit(batch_id)).drop("batch_id")
