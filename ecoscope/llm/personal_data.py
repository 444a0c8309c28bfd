"""Personal data: expressions propose spans, checksums confirm them, nearby words adjust their score.

Everything is a Spark expression over one text column. A kind's matches and the text between them
are taken with the same expression, and their lengths give each match its place.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"


class Kind(NamedTuple):
    """One kind of personal data: what proposes a span, what confirms it, and how sure that is."""

    name: str
    #: Every match of ``pattern`` must hold ``needs``, a cheaper expression that skips most texts.
    needs: str
    pattern: str
    score: float
    #: Words that make the kind likelier when they stand shortly before it.
    context: str


#: A start inside a run of the same characters can't match where the run's own start doesn't, so it is
#: not tried (but for the rest of a run that the match before ended in); repeats that can't need to
#: give characters back are possessive. That keeps long runs linear. A card is a whole run of digits
#: with single blanks or hyphens between them, 12 to 19 digits long.
KINDS = [
    Kind(
        "email",
        "@",
        "(?:\\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++",
        0.9,
        "mail|contact|contacto|courriel|kontakt|write to",
    ),
    Kind("ip", "[0-9]\\.[0-9]", "(?<![0-9])[0-9]++\\.[0-9]++\\.[0-9]++\\.[0-9]+", 0.6, "ip|address|host|server|login"),
    Kind(
        "card",
        "[0-9]",
        "(?<![0-9])(?<![0-9][\\x20-])[0-9](?:[\\x20-]?[0-9]){11,18}(?![\\x20-]?[0-9])",
        0.8,
        "card|visa|credit|pay|karte|carte|tarjeta",
    ),
    Kind("phone", "\\+[0-9]", "\\+[0-9][\\x20().0-9-]+[0-9]", 0.7, "phone|call|tel|fax|mobile|telefon"),
    Kind(
        "iban",
        "[A-Z][A-Z][0-9][0-9]",
        "(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\\x20?[A-Z0-9]{4}){2,7}(?:\\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        0.9,
        "iban|account|bank|konto|compte|cuenta",
    ),
    # Without a country's code, only a word nearby tells a phone number from any other number.
    Kind(
        "local_phone",
        "0[0-9]",
        "(?<![A-Za-z0-9.+-])0[0-9]{1,4}[\\x20/-]?[0-9](?:[\\x20-]?[0-9]){5,8}(?![\\x20.-]?[0-9])",
        0.45,
        "phone|call|tel|fax|mobile|telefon",
    ),
]
#: Characters before a span that are searched for context words, and what such a word adds.
CONTEXT_CHARS, CONTEXT_SCORE = 40, 0.1
_PLACED = "array<struct<start:int,end:int,value:string,before:string>>"
_SPANS = "array<struct<start:int,order:int,kind:string,end:int,score:double>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check: from the right, every second digit counts double."""

    def counted(digit: Column, place: Column) -> Column:
        value = digit.cast("int") * (place % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    each = F.transform(F.split(F.reverse(digits), ""), counted)
    return F.aggregate(each, F.lit(0), lambda total, x: total + F.coalesce(x, F.lit(0))) % 10 == 0


def mod97(value: Column) -> Column:
    """Whether an account number leaves 1 modulo 97 with its first four characters last and letters as 10 to 35."""
    plain = F.regexp_replace(value, "\\x20", "")
    moved = F.split(F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4)), "")

    def step(rest: Column, sign: Column) -> Column:
        code = F.ascii(sign)
        letter = (rest * 100 + code - 55) % 97
        return F.when(sign == "", rest).when(code >= 65, letter).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(moved, F.lit(0), step) == 1


def _confirmed(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(f"^{_BYTE}(?:\\.{_BYTE}){{3}}$")
    if kind == "card":
        return luhn(_digits(value))
    if kind in ("phone", "local_phone"):
        return F.length(_digits(value)).between(9, 15)
    return mod97(value) if kind == "iban" else F.lit(True)


def _found(text: Column, kind: Kind) -> Column:
    """The confirmed spans of one kind, in order: array of (start, kind, end, score)."""
    order = next(i for i, k in enumerate(KINDS) if k.name == kind.name)
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    between = F.split(text, kind.pattern, -1)
    start = F.struct(F.lit(0).alias("end"), F.array().cast(_PLACED).alias("all"))

    # The last piece of text has no match after it.
    pairs = F.filter(
        F.zip_with(between, matches, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value"))),
        lambda p: p["value"].isNotNull(),
    )

    def place(so_far: Column, pair: Column) -> Column:
        first = so_far["end"] + F.length(pair["gap"])
        last = first + F.length(pair["value"])
        before = F.right(pair["gap"], F.lit(CONTEXT_CHARS))
        span = F.struct(first.alias("start"), last.alias("end"), pair["value"].alias("value"), before.alias("before"))
        return F.struct(last.alias("end"), F.concat(so_far["all"], F.array(span)).alias("all"))

    def scored(span: Column) -> Column:
        near = F.lower(span["before"]).rlike(f"\\b(?:{kind.context})")
        score = F.lit(kind.score) + F.when(near, F.lit(CONTEXT_SCORE)).otherwise(F.lit(0.0))
        return F.struct(
            span["start"].alias("start"),
            F.lit(order).alias("order"),
            F.lit(kind.name).alias("kind"),
            span["end"].alias("end"),
            score.alias("score"),
        )

    placed = F.aggregate(pairs, start, place, lambda s: s["all"])
    spans = F.transform(F.filter(placed, lambda s: _confirmed(kind.name, s["value"])), scored)
    return F.when(text.rlike(kind.needs), spans).otherwise(F.array().cast(_SPANS))


def personal_data(docs: DataFrame, text: str = "text", min_score: float = 0.5) -> DataFrame:
    """Add ``spans`` to ``docs``, replacing a column of that name: the personal data of each whole text.

    ``spans`` is an array of (start, order, kind, end, score) by start, then by the order of ``KINDS``;
    places count code points from 0 and ``end`` is exclusive. Spans of one kind never overlap; those of
    different kinds may. A match that its check refuses is dropped and not tried again in part. Spans
    scored below ``min_score`` are left out; by default, these are local phone numbers without a word such
    as "call" before them. A null or empty text has no spans.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    spans = F.array_sort(F.concat(*(_found(whole, kind) for kind in KINDS)))
    return docs.withColumn("spans", F.filter(spans, lambda s: s["score"] >= min_score))


def written(spans: Column, kinds: list[str] | None = None) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas; only those of ``kinds`` if given."""
    if kinds is not None:
        spans = F.filter(spans, lambda s: s["kind"].isin(kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def counted(spans: Column, kind: str) -> Column:
    """How many spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
