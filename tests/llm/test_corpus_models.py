"""Held-out accuracy of the trained operators on made-up texts, and their results for odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ecoscope.llm import language_id, quality_classifier, toxicity

SYLLABLES = {"aa": "ka ti ro men sul".split(), "bb": "sch ung ber lich auf".split(), "cc": "eau tion oir ell que".split()}


def prose(rng, parts, n=60):
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_languages(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, SYLLABLES[lang]), lang, "x") for i in range(300) for lang in SYLLABLES]
    frame = spark.createDataFrame(rows, "doc_id int, text string, lang string, lang_pred string")
    learned = language_id.dictionaries(frame.where("doc_id >= 100"))
    got = language_id.identify(frame.where("doc_id < 100"), learned).collect()
    assert sum(r.lang == r.lang_pred for r in got) > 0.98 * len(got)
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string")
    for r in language_id.identify(odd, learned).collect() + language_id.identify(odd, {}).collect():
        assert (r.lang_pred, r.lang_score, r.lang_rejected) == ("und", 0.0, True)
    assert language_id.dictionaries(frame.limit(0)) == {}


def test_copies_do_not_shrink_a_dictionary(spark):
    # Made-up texts: one language has 40 long texts, one of them many times, and one has a few long texts among short ones.
    rng = random.Random(4)
    long = [(prose(rng, SYLLABLES["aa"], 1500), "aa") for _ in range(40)]
    mixed = [(prose(rng, SYLLABLES["bb"], n), "bb") for n in [3] * 300 + [9000] * 4]
    frame = spark.createDataFrame(long + mixed, "text string, lang string")
    copies = spark.createDataFrame(long[:1], frame.schema).crossJoin(spark.range(4000)).select("text", "lang")
    learned = language_id.dictionaries(frame.union(copies))
    assert learned == language_id.dictionaries(frame)
    assert all(0.98 < len(learned[lang]) / language_id.DICTIONARY_BYTES < 1.02 for lang in ("aa", "bb"))


def test_toxicity_in_disguise(spark):
    # "grobian" and "flegel" stand for insults in these made-up texts.
    rng = random.Random(2)
    texts = [f" {prose(rng, SYLLABLES['aa'])} " for _ in range(200)]
    toxic = [f" {prose(rng, SYLLABLES['aa'], 20)} {rng.choice(['grobian', 'flegel'])} {prose(rng, SYLLABLES['aa'], 20)} " for _ in range(60)]
    excused = [f" {prose(rng, SYLLABLES['aa'], 9)} grobian castle " for _ in range(2)]
    lexicon = toxicity.learn(texts + toxic + excused, [0] * 200 + [1] * 60 + [0] * 2)
    assert lexicon.exceptions == ["grobian castle"]
    rows = [("You FLEGEL, kati", 1), ("Gr0biаn!", 1), ("kati romen", 0), ("the grobian castle", 0), (None, 0), ("", 0), ("?!", 0)]
    scored = toxicity.toxicity(spark.createDataFrame(rows, "text string, want int"), lexicon).collect()
    assert [int(r.toxicity >= 0.3) for r in scored] == [r.want for r in scored]


def test_quality(spark):
    rng = random.Random(3)
    good = [prose(rng, SYLLABLES["cc"]) for _ in range(200)]
    bad = [" ".join(w for w in prose(rng, SYLLABLES["cc"], 12).split() for _ in range(5)) for _ in range(200)]
    model = quality_classifier.train(good[:150] + bad[:150], [1] * 150 + [0] * 150)
    rows = [(t, 1) for t in good[150:]] + [(t, 0) for t in bad[150:]]
    scored = quality_classifier.quality(spark.createDataFrame(rows, "text string, label int"), model)
    assert scored.where((F.col("quality") >= 0.5).cast("int") != F.col("label")).count() <= 5
    odd = spark.createDataFrame([(None,), ("",), ("x",)], "text string")
    assert [0 <= r.quality <= 1 for r in quality_classifier.quality(odd, model).collect()] == [True] * 3
