"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame

from ecoscope.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Later steps reread the files instead of computing ``df`` again, also after an executor is
    lost, and Spark plans them with the table's real size. The files stay in
    ``<shared folder>/corpus_tables`` until the folder's owner clears it.
    """
    return stored_parts([df])


def stored_parts(parts: Iterable[DataFrame]) -> DataFrame:
    """Write each of ``parts`` as :func:`stored` does, before the next one is made, and read them as one table.

    At least one part is needed, and all have the same columns.
    """
    path = None
    for df in parts:
        path = path or f"{shared_dir(df.sparkSession)}/corpus_tables/{uuid.uuid4().hex}"
        df.write.mode("append").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class GrowingTable:
    """A table in the shared folder that rows are added to, kept like those of :func:`stored`."""

    def __init__(self, first: DataFrame) -> None:
        self.path = f"{shared_dir(first.sparkSession)}/corpus_tables/{uuid.uuid4().hex}"
        self.read = first.sparkSession.read.schema(first.schema).option("recursiveFileLookup", "true")
        self.parts = 0
        self.add(first)

    def add(self, rows: DataFrame) -> None:
        self.parts += 1
        rows.write.option("compression", "zstd").parquet(f"{self.path}/{self.parts}")

    def last(self) -> DataFrame:
        """The rows added last."""
        return self.read.parquet(f"{self.path}/{self.parts}")

    def all(self) -> DataFrame:
        """All rows added so far."""
        return self.read.parquet(self.path)
