"""Bounded samples of labelled texts for training on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts taken for each label, and the longest text taken; together they bound what reaches the driver.
PER_LABEL, LONGEST = 3000, 20_000


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, per_label: int = PER_LABEL, longest: int = LONGEST
) -> tuple[list[str], list[int]]:
    """Distinct whole texts with their 0/1 ``label``, up to ``per_label`` of each, chosen by a hash of the id.

    ``docs`` has (doc_id, text) and ``labels`` (doc_id, ``label``). Rows without text or label are not
    used. The chosen ids are broadcast, which their number bounds.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("_label"))
    order = (F.xxhash64("doc_id"), "doc_id")
    zeros, ones = (known.where(F.col("_label") == v).orderBy(*order).limit(per_label) for v in (0, 1))
    rows = docs.select("doc_id", "text").join(F.broadcast(zeros.union(ones)), "doc_id")
    rows = rows.where(F.length("text").between(1, longest)).select("text", "_label").distinct()
    found = sorted((r["text"], r["_label"]) for r in rows.collect())
    return [t for t, _ in found], [y for _, y in found]
