"""Toxicity by a weighted lexicon, matched in folded text by an Aho-Corasick automaton.

Folding lower-cases a text, maps look-alike letters of other scripts and digits or signs written for
letters to plain letters, and leaves single spaces between words. The lexicon holds beginnings of
words that mark toxic texts, learned from labelled ones, and phrases that excuse such a word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters of other scripts, digits and signs, each above the letter it is read as.
LOOK_ALIKES = "аеорсхуіјѕαορνικı" "013457@$"
READ_AS = "aeopcxyijsaopviki" "oieastas"
#: Lengths of the word beginnings that may become terms.
SHORTEST, LONGEST = 4, 9
#: A term is found in this many toxic texts of the sample at least, and in them so many times as often as in others.
LEAST_TEXTS, LEAST_RATIO = 5, 30.0
#: A toxic text speaks for new terms until it holds so many.
TERMS_PER_TEXT = 4


class Lexicon(NamedTuple):
    """Weights of word beginnings, excusing phrases, and what turns a text's total into a score."""

    terms: dict[str, float]
    exceptions: list[str]
    fit: list[float]


def folded(text: Column) -> Column:
    """A text's words in plain lower-case letters, one space before, between and after them."""
    plain = F.translate(F.lower(text.cast("string")), LOOK_ALIKES, READ_AS)
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(plain, "\\P{L}+", " ")), F.lit(" "))


def learn(texts: list[str], labels: list[int]) -> Lexicon:
    """Learn a lexicon from folded texts and their labels (1: toxic)."""
    toxic, clean = [t for t, y in zip(texts, labels) if y], [t for t, y in zip(texts, labels) if not y]
    if not toxic or not clean:
        return Lexicon({}, [], [-3.0, 0.0, 0.0])
    found: dict[str, list[int]] = defaultdict(list)
    for i, text in enumerate(toxic):
        for term in _beginnings(text):
            found[term].append(i)
    found = {k: v for k, v in found.items() if len(v) >= LEAST_TEXTS}
    others = Counter(term for text in clean for term in _beginnings(text) if term in found)
    ratio = {k: (len(v) / len(toxic)) / ((others[k] + 0.5) / len(clean)) for k, v in found.items()}
    terms = _chosen({k: np.array(v) for k, v in found.items() if ratio[k] >= LEAST_RATIO}, len(toxic))
    weights = {k: float(np.log(ratio[k])) for k in terms}
    exceptions = _excuses(weights, toxic, clean)
    matcher = Matcher(Lexicon(weights, exceptions, []))
    return Lexicon(weights, exceptions, _fitted(np.array([matcher.measured(t) for t in toxic + clean]), len(toxic)))


def _beginnings(text: str) -> set[str]:
    return {w[:n] for w in set(text.split()) for n in range(SHORTEST, min(LONGEST, len(w)) + 1)}


def _chosen(found: dict[str, np.ndarray], texts: int) -> list[str]:
    """Take the term that most texts still speak for, again and again; never one that begins with another.

    Copies of one toxic text share all their words, but its true terms are found in other texts too and
    come first; then the copies hold enough terms and no longer speak for their other words.
    """
    held, taken = np.zeros(texts, int), []
    while found:
        gain = {k: int((held[v] < TERMS_PER_TEXT).sum()) for k, v in found.items()}
        best = min(found, key=lambda k: (-gain[k], len(k), k))
        if gain[best] < LEAST_TEXTS:
            break
        held[found[best]] += 1
        taken.append(best)
        found = {k: v for k, v in found.items() if gain[k] >= LEAST_TEXTS and not (k.startswith(best) or best.startswith(k))}
    return taken


def _excuses(weights: dict[str, float], toxic: list[str], clean: list[str]) -> list[str]:
    """Pairs of words with a term in one of them that only clean texts hold, two of them at least."""

    def pairs(texts: list[str]) -> Counter:
        held = Counter()
        for text in texts:
            words = text.split()
            near = [i for i, w in enumerate(words) if any(w[:n] in weights for n in range(SHORTEST, LONGEST + 1))]
            held.update({" ".join(words[j : j + 2]) for i in near for j in (i - 1, i) if 0 <= j < len(words) - 1})
        return held

    bad = pairs(toxic)
    return sorted(k for k, n in pairs(clean).items() if n > 1 and k not in bad)


def _fitted(measures: np.ndarray, toxic: int) -> list[float]:
    """Logistic regression of the label on the two measures of :meth:`Matcher.measured`, by Newton's method."""
    x = np.column_stack([np.ones(len(measures)), measures])
    y = np.arange(len(x)) < toxic
    w = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        pull = x.T @ (p - y) + 0.1 * w
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        w -= np.linalg.solve(bend, pull)
    return w.tolist()


class Matcher:
    """Finds a lexicon's terms in folded texts in one pass over each."""

    def __init__(self, lexicon: Lexicon):
        self.fit, self.automaton = lexicon.fit, ahocorasick.Automaton()
        for term, weight in lexicon.terms.items():
            self.automaton.add_word(f" {term}", (len(term), weight))
        for phrase in lexicon.exceptions:
            self.automaton.add_word(f" {phrase} ", (len(phrase) + 1, 0.0))
        self.automaton.make_automaton()

    def matches(self, text: str) -> list[tuple[int, float]]:
        """(first letter, weight) of each term found outside the excusing phrases."""
        if not self.automaton:
            return []
        hits, excused = [], set()
        for last, (size, weight) in self.automaton.iter(text):
            if weight:
                hits.append((last - size + 1, weight))
            else:
                excused.update(range(last - size, last))
        return [h for h in hits if h[0] not in excused]

    def measured(self, text: str) -> tuple[float, float]:
        """Total weight of the matches, and the same per hundred words, both on a logarithmic scale."""
        total = sum(weight for _, weight in self.matches(text))
        return float(np.log1p(total)), float(np.log1p(100 * total / max(1, text.count(" ") - 1)))

    def score(self, text: str) -> float:
        a, b = self.measured(text)
        return float(1 / (1 + np.exp(-np.clip(self.fit[0] + self.fit[1] * a + self.fit[2] * b, -30, 30))))


def toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Add ``toxicity`` to ``docs``, replacing a column of that name: 0 to 1, higher for texts likelier toxic.

    The whole text is matched. A null text, or one without a letter, scores like a text without matches.
    """

    def scored(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(lexicon)
        for batch in texts:
            yield pa.array([matcher.score(t.as_py()) for t in batch], pa.float64())

    return docs.withColumn("toxicity", F.arrow_udf(scored, "double")(folded(F.coalesce(F.col(text), F.lit("")))))
