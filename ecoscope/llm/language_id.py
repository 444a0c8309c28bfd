"""Language identification by compression.

The letters of a text are encoded once per known language, each time with a zstandard dictionary
of raw text in that language. The dictionary that saves the most bytes names the language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecoscope.llm.storage import stored

UNKNOWN = "und"
#: Texts sampled per language for its dictionary, and the dictionary's size in bytes.
SAMPLE_TEXTS, DICTIONARY_BYTES = 600, 1 << 17
#: A text is encoded in pieces of so many bytes: a long text would soon be its own dictionary.
LEVEL, PIECE_BYTES = 6, 1024
#: A shorter piece is led by so much of the dictionary's own end, which costs one match: alone, it is stored as it is.
LEAD_BYTES = 256
#: A text whose best and second-best sizes differ by a smaller share is rejected.
MARGIN = 0.001


def letters(text: Column) -> Column:
    """Lower-case words of letters with single spaces between them; all else says little of a language."""
    return F.trim(F.lower(F.regexp_replace(text.cast("string"), "\\P{L}+", " ")))


def dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """Learn one raw-content dictionary per language from (text, lang) rows.

    Counts the different texts of each language, then takes about ``SAMPLE_TEXTS`` of them by a hash of
    the text. Each gives an excerpt from its middle, as long as fills ``DICTIONARY_BYTES``: where texts are
    few or short, the longer ones give more. Only the excerpts reach the driver.
    """
    rows = labelled.select(letters(F.col(text)).alias("text"), F.col(lang).alias("lang"))
    rows = rows.where("text <> '' and lang is not null")
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not counts:
        return {}
    # A language with fewer texts than asked for gives them all.
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, int(1e6 * min(1, SAMPLE_TEXTS / n)) + 1)))
    picked = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")])
    picked = stored(picked.distinct())
    sizes: dict[str, list[int]] = {k: [] for k in counts}
    for r in picked.select("lang", F.octet_length("text").alias("size")).collect():
        sizes[r["lang"]].append(r["size"])
    longest = {k: _longest(own) for k, own in sizes.items()}
    piece = F.create_map(*(F.lit(x) for pair in longest.items() for x in pair))[F.col("lang")]
    middle = F.greatest(F.lit(1), (F.length("text") - piece) / 2).cast("int")
    parts: dict[str, list[str]] = {k: [] for k in sorted(counts)}
    for r in sorted(picked.select("lang", F.substring("text", middle, piece).alias("text")).collect()):
        parts[r["lang"]].append(r["text"].encode()[: longest[r["lang"]]].decode(errors="ignore"))
    return {k: "\n".join(texts).encode() for k, texts in parts.items()}


def _longest(sizes: list[int]) -> int:
    """The length to cut texts of these sizes to, so that together they fill a dictionary if they can."""
    room = DICTIONARY_BYTES
    for i, size in enumerate(sorted(sizes)):
        if size * (len(sizes) - i) >= room:
            return max(1, room // (len(sizes) - i))
        room -= size
    return DICTIONARY_BYTES


class _Coder:
    """The sizes of texts under every language's dictionary."""

    def __init__(self, learned: dict[str, bytes]):
        self.coders, self.leads = [], [raw[-LEAD_BYTES:] + b" " for raw in learned.values()]
        for raw in learned.values():
            content = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            self.coders.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False))

    def sizes(self, data: bytes) -> list[int]:
        pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        return [
            sum(len(c.compress(x if len(x) >= LEAD_BYTES else lead + x)) for x in pieces)
            for c, lead in zip(self.coders, self.leads, strict=True)
        ]


def identify(docs: DataFrame, learned: dict[str, bytes], text: str = "text", margin: float = MARGIN) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_rejected`` to ``docs``, replacing columns of these names.

    ``lang_pred`` is the language whose dictionary makes the letters of the whole text smallest (the first in
    alphabetical order on a tie). ``lang_score`` is its share of probability when sizes are read as
    code lengths, between 0 and 1. ``lang_rejected`` is true where the second-best size is larger by
    less than ``margin`` of the best. A null text, or one without a letter, is ``und`` with score 0
    and rejected; so is every text when no language was learned.
    """
    names = list(learned)

    def judge(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _Coder(learned)
        for batch in texts:
            langs, scores, rejected = [], [], []
            for value in batch:
                data = value.as_py()
                if not names or not data:
                    langs.append(UNKNOWN), scores.append(0.0), rejected.append(True)
                    continue
                sizes = np.array(coder.sizes(data.encode()), float)
                best = int(sizes.argmin())
                rest = np.delete(sizes, best)
                langs.append(names[best])
                scores.append(float(1 / np.exp2(np.maximum(-60, sizes[best] - sizes)).sum()))
                rejected.append(bool(len(rest) and rest.min() - sizes[best] < margin * sizes[best]))
            yield pa.StructArray.from_arrays(
                [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                ["lang_pred", "lang_score", "lang_rejected"],
            )

    judged = F.arrow_udf(judge, "lang_pred string, lang_score double, lang_rejected boolean")
    made = ["lang_pred", "lang_score", "lang_rejected"]
    rows = docs.drop(*made).withColumn("_judged", judged(letters(F.col(text))))
    return rows.select("*", *(F.col(f"_judged.{c}") for c in made)).drop("_judged")
