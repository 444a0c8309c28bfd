"""Corpus jobs of (spark, folder): each applies one operator to its whole table in that folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoscope.llm import (
    bpe,
    contamination,
    html_text,
    language_id,
    line_dedup,
    personal_data,
    quality_classifier,
    quality_rules,
)
from ecoscope.llm import near_duplicates as near
from ecoscope.llm import ngram_join
from ecoscope.llm import toxicity as toxic
from ecoscope.llm.samples import labelled_texts


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs, and the one of each group to keep."""
    return near.near_duplicates(table(spark, folder, "documents"), width=2)


def held_out(parts: int, part: int) -> Column:
    """Whether a document is set aside for measuring a model: its id's checksum leaves ``part`` modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", held_out(5, 0).alias("held_out"))
    learned = language_id.dictionaries(docs.where("not held_out"))
    judged = language_id.identify(docs.select("doc_id", "held_out", "text"), learned)
    return judged.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), "lang_rejected")


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document's form, whether it fails the base rules, and whether it is kept."""
    rules = quality_rules.judged(table(spark, folder, "documents").select("doc_id", "text"))
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return rules.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (F.col("kept") & ~failed).alias("kept"),
        *(c for c in ("n_lines", "n_stop_words", "n_shouted")),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the plain kinds' spans, all spans and their scores."""
    found = personal_data.personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    plain = ["email", "ip", "card", "phone"]
    return found.select(
        "doc_id",
        *(personal_data.counted(F.col("spans"), kind).alias(f"n_{kind}") for kind in plain),
        F.sha2(personal_data.written(F.col("spans"), plain), 256).alias("base_sha256"),
        personal_data.written(F.col("spans")).alias("spans"),
        F.col("spans.score").alias("scores"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, by a lexicon learned from labelled documents that are not held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    folded = docs.select("doc_id", toxic.folded(F.col("text")).alias("text"))
    labels = table(spark, folder, "labels").where(~held_out(4, 2))
    scored = toxic.toxicity(docs, toxic.learn(*labelled_texts(folded, labels, "toxic")))
    return _verdicts(scored, "toxicity", 0.3)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality, learned from labelled documents that are not held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(~held_out(4, 2))
    scored = quality_classifier.quality(docs, quality_classifier.train(*labelled_texts(docs, labels, "quality")))
    return _verdicts(scored, "quality", 0.7)


def _verdicts(scored: DataFrame, score: str, least: float) -> DataFrame:
    rows = scored.select("doc_id", held_out(4, 2).alias("held_out"), F.col(score).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= least).cast("int"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to tokens and decoded again: token counts and digests of both."""
    return encoded_digests(table(spark, folder, "documents"))


def encoded_digests(docs: DataFrame) -> DataFrame:
    coded = bpe.encode(docs.select("doc_id", "text"), bpe.read())
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without what its site puts around it."""
    texts = html_text.page_texts(table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, with the number of edits between them."""
    return contamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one: what is left, their places and their links."""
    rest = line_dedup.without_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    removed = [F.col("lines_removed").cast("long").alias("n_repeated"), F.col("removed_lines").alias("repeated_lines")]
    return rest.select("doc_id", "text", *removed, "n_links")


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their runs of five words, found without missing a link."""
    return ngram_join.similar_documents(table(spark, folder, "documents"))
