"""From raw documents to training tokens, in stages that are each written before the next begins.

Every stage is a function of (spark, docs, folder): ``docs`` is what the stage before it kept, and
``folder`` holds the tables of the corpus. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoscope.llm import bpe, contamination, language_id, line_dedup, near_duplicates
from ecoscope.llm.queries import table
from ecoscope.llm.storage import stored


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language is recognised; the labelled ones among them teach the languages."""
    judged = language_id.identify(docs, language_id.dictionaries(docs))
    return judged.where("not lang_rejected").select(docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that repeat an earlier one. A document of which nothing is left is no longer one."""
    rest = line_dedup.without_repeated_lines(docs)
    rest = rest.where("lines_removed = 0 or text <> ''").withColumn("n_chars", F.length("text").cast("long"))
    return rest.select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    others = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(others.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = contamination.contaminated(docs, table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(stored(leaks), "doc_id", "left_anti").select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every document, with what its tokens decode to."""
    coded = bpe.encode(docs.select("doc_id", "source", "lang", "text"), bpe.read())
    return coded.select("doc_id", "source", "lang", F.size("token_ids").alias("n_tokens"), "token_ids", "decoded")


STAGES = [
    ("language_id", known_languages),
    ("line_dedup", new_lines),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("bpe", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
