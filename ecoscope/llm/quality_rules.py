"""Quality rules on a text's form, evaluated as one Spark projection.

``RULES`` is a table of bounds on measures of a text; it is compiled into column expressions,
so no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GAP = "[\\x20\\x09-\\x0D]+"
_SYMBOLS = "#*$%&|<>"
#: The commonest function words of the languages of the corpus; prose holds some of them.
STOP_WORDS = (
    "the of and to in a is that for it with as on be at by this from or an "
    "de la le les des et un une du que en est pour dans qui "
    "el los las y se una por con no su para "
    "der die das und den von zu mit sich des auf ist im dem nicht ein eine"
).split()
#: (measure, lowest, highest): a text outside a bound is not kept; None leaves that side open.
RULES: list[tuple[str, float | None, float | None]] = [
    ("n_words", 10, None),
    ("repeat_share", None, 0.2),
    ("symbol_share", None, 0.1),
    ("mean_word_chars", 2, 20),
    ("duplicate_line_share", None, 0.5),
    ("shouted_share", None, 0.6),
    ("stop_word_share", 0.05, None),
]


def _squeezed(text: Column) -> Column:
    """Words of a text; the empty strings that splitting leaves at its ends are dropped."""
    return F.filter(F.split(text, _GAP), lambda w: w != "")


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of each whole text to ``docs``.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (lines with a word),
    ``n_dup_lines`` (those equal to an earlier one), ``n_repeat_words`` (words inside a run of five
    that the text holds twice or more), ``n_stop_words`` and ``n_shouted`` (upper-case letters).
    A null text measures like an empty one: 0 everywhere.
    """
    return docs.withColumns(measures(F.coalesce(F.col(text).cast("string"), F.lit(""))))


def measures(text: Column) -> dict[str, Column]:
    """The measures as expressions of one text column.

    Each array is bound to a lambda variable where it is used more than once, so that it is made
    once per text however often the expression reads it.
    """

    def once(value: Column, use) -> Column:
        return F.transform(F.array(value), use)[0]

    def repeats(words: Column) -> Column:
        def covered(runs: Column) -> Column:
            ordered = F.array_sort(runs)
            twice = once(ordered, lambda s: F.exists(_pairs(s), lambda p: p["a"] == p["b"]))
            return F.when(twice, _covered_words(runs)).otherwise(F.lit(0))

        hashes = F.transform(words, lambda w: F.xxhash64(w))
        runs = once(
            hashes,
            lambda h: F.transform(
                F.sequence(F.lit(1), F.size(h) - 4), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(-1, 4)))
            ),
        )
        return F.when(F.size(words) > 5, once(runs, covered)).otherwise(F.lit(0))

    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    words = _squeezed(text)
    return {
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.regexp_replace(text, _GAP, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))).cast("long"),
        "n_repeat_words": once(words, repeats).cast("long"),
        "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long"),
        "n_shouted": (F.length(text) - F.length(F.regexp_replace(text, "\\p{Lu}+", ""))).cast("long"),
    }


def _pairs(values: Column) -> Column:
    """Neighbouring elements (a, b)."""
    return F.zip_with(values, F.slice(values, 2, F.size(values)), lambda a, b: F.struct(a.alias("a"), b.alias("b")))


def _covered_words(runs: Column) -> Column:
    """Words under the runs that occur twice or more; ``runs`` has a hash for each start of a run of five.

    Sorting (hash, place) brings equal runs together. The places found, in order, each cover five words,
    or as many as lie before the next place.
    """
    keyed = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def places(s: Column) -> Column:
        equal = F.filter(_pairs(s), lambda p: p["a"]["h"] == p["b"]["h"])
        return F.array_sort(
            F.array_distinct(F.concat(F.transform(equal, lambda p: p["a"]["i"]), F.transform(equal, lambda p: p["b"]["i"])))
        )

    def covered(at: Column) -> Column:
        gaps = F.transform(_pairs(at), lambda p: F.least(F.lit(5), F.coalesce(p["b"] - p["a"], F.lit(5))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    found = F.transform(F.array(keyed), places)
    return F.transform(found, covered)[0]


def ratios() -> dict[str, Column]:
    """What the rules bound, from the measured columns; a ratio over nothing is 0.

    ``stop_word_share`` counts one stop word more than the text has: prose of a few words may hold none.
    """

    def share(part: str, whole: str, more: int = 0) -> Column:
        return F.coalesce(F.try_divide(F.col(part) + more, F.col(whole)), F.lit(0.0))

    return {
        "n_words": F.col("n_words"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "symbol_share": share("n_symbols", "word_chars"),
        "mean_word_chars": share("word_chars", "n_words"),
        "duplicate_line_share": share("n_dup_lines", "n_lines"),
        "shouted_share": share("n_shouted", "word_chars"),
        "stop_word_share": share("n_stop_words", "n_words", 1),
    }


def passes(rules: list[tuple[str, float | None, float | None]] = RULES) -> Column:
    """True where every rule of the table holds, as one boolean expression over measured columns."""
    values, verdict = ratios(), F.lit(True)
    for measure, lowest, highest in rules:
        if lowest is not None:
            verdict &= values[measure] >= lowest
        if highest is not None:
            verdict &= values[measure] <= highest
    return verdict


def judged(docs: DataFrame, text: str = "text", rules: list[tuple[str, float | None, float | None]] = RULES) -> DataFrame:
    """Add the measures and ``kept`` (whether all ``rules`` hold), replacing columns of these names."""
    return measured(docs, text).withColumn("kept", passes(rules))
