"""Suggested reasons for failures the log rules leave ``unknown``.

A naive Bayes model over the set of words in each failed run's log, trained on
failures whose reason the rules did find. Everything is joins and grouped
sums: the model is one row per (token, reason), and scoring joins each run's
distinct tokens to it.

For a run with known-vocabulary tokens ``T`` the score of reason ``r`` is

    log prior(r) + sum over t in T of log((n(t, r) + a) / (N(r) + a |V|))

where ``n(t, r)`` counts training runs of reason ``r`` holding ``t``, ``N(r)``
sums those counts and ``|V|`` is the vocabulary size. Tokens never seen with
``r`` all contribute the same smoothing term, so a run's score splits into a
sparse part (tokens seen with ``r``, from the join) and a dense part that only
needs ``|T|``. The reason catalogue is small and bounded (one row per failure
reason), so its per-reason constants are read to the driver and become
literals; no table is crossed with it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecoscope.session import cut_lineage

SMOOTHING = 1.0
# Reasons are a fixed catalogue; more than this many means the input is not failure reasons.
MAX_REASONS = 64
# Vocabulary rows up to which the model is broadcast to the scoring join.
BROADCAST_ROWS = 200_000
# Salt buckets that spread a hot token over several tasks when the model is not broadcast.
SALTS = 16


def log_words(runs_with_log: DataFrame) -> DataFrame:
    """(run_id, words): the distinct lower-case words, of any length, of each row's log.

    Colour codes are removed first; digits and punctuation separate words, so
    paths, addresses and numbers do not make run-specific tokens.
    """
    text = F.lower(F.regexp_replace(F.col("log"), r"\x1b\[[0-9;]*[A-Za-z]", " "))
    words = F.array_remove(F.array_distinct(F.split(text, r"[^\p{L}_]+")), "")
    return runs_with_log.select("run_id", words.alias("words"))


def log_tokens(runs_with_log: DataFrame) -> DataFrame:
    """(run_id, token): the words of ``log_words`` as rows, each once per run."""
    return log_words(runs_with_log).select("run_id", F.explode("words").alias("token")).dropDuplicates(["run_id", "token"])


def fit(tokens: DataFrame, labels: DataFrame) -> tuple[DataFrame, list]:
    """Train on ``tokens`` (run_id, token) of runs with ``labels`` (run_id, reason).

    Returns the sparse model (token, reason, weight) and the per-reason
    constants as rows of (reason, runs, log_prior, log_denominator).
    """
    labelled = tokens.join(labels, "run_id")
    counts = cut_lineage(labelled.groupBy("token", "reason").agg(F.count("*").alias("n")))
    n_vocab = counts.select("token").distinct().count()
    totals = counts.groupBy("reason").agg(F.sum("n").alias("total"))
    priors = labels.groupBy("reason").agg(F.count("*").alias("runs"))
    consts = priors.join(totals, "reason", "left").collect()
    if len(consts) > MAX_REASONS:
        raise ValueError(f"{len(consts)} distinct reasons; expected a reason catalogue")
    n_runs = sum(r["runs"] for r in consts)
    rows = [
        (
            r["reason"],
            r["runs"],
            math.log(r["runs"] / n_runs),
            math.log((r["total"] or 0) + SMOOTHING * max(n_vocab, 1)),
        )
        for r in consts
    ]
    model = counts.select(
        "token", "reason", (F.log(F.col("n") + SMOOTHING) - F.lit(math.log(SMOOTHING))).alias("weight")
    )
    return model, rows


def suggest(tokens: DataFrame, model: DataFrame, reasons: list) -> DataFrame:
    """(run_id, suggested_reason, confidence, n_tokens) for every run in ``tokens``.

    ``confidence`` is the model's posterior probability of the suggestion. Runs
    with no known token get the most frequent reason with its prior.
    """
    if model.count() <= BROADCAST_ROWS:
        hits = tokens.join(F.broadcast(model), "token")
    else:
        salt = F.pmod(F.xxhash64("run_id"), F.lit(SALTS))
        salted = model.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        hits = tokens.withColumn("salt", salt).join(salted, ["token", "salt"]).drop("salt")
    sparse = (
        hits.groupBy("run_id", "reason")
        .agg(F.sum("weight").alias("s"))
        .groupBy("run_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("reason", "s"))).alias("sparse"))
    )
    sizes = hits.groupBy("run_id").agg(F.countDistinct("token").alias("n_tokens"))
    runs = tokens.select("run_id").distinct()
    per_run = runs.join(sizes, "run_id", "left").join(sparse, "run_id", "left").withColumn(
        "n_tokens", F.coalesce("n_tokens", F.lit(0))
    )
    n = F.col("n_tokens").cast("double")
    log_a = math.log(SMOOTHING)
    scores = F.array(
        *[
            F.struct(
                (
                    F.lit(prior)
                    + n * F.lit(log_a - log_den)
                    + F.coalesce(F.col("sparse")[F.lit(reason)], F.lit(0.0))
                ).alias("score"),
                F.lit(reason).alias("reason"),
            )
            for reason, _, prior, log_den in reasons
        ]
    )
    best = F.array_max(F.col("scores"))
    total = F.aggregate(
        F.col("scores"), F.lit(0.0), lambda acc, x: acc + F.exp(x["score"] - best["score"])
    )
    return (
        per_run.withColumn("scores", scores)
        .select(
            "run_id",
            best["reason"].alias("suggested_reason"),
            (F.lit(1.0) / total).alias("confidence"),
            "n_tokens",
        )
    )
