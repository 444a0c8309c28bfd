"""Byte-pair encoding as a streaming transducer, and decoding as a state machine.

Merges happen in the order of the merge list, so a token can only be changed by what follows it
within a bounded distance. That distance, the lookahead, is computed from the list. Tokens further
than the lookahead from the end of what has been read are final and are emitted, so that even a text
without any break is encoded in constant memory.
"""

from __future__ import annotations

import codecs
import json
import os
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NEVER = 1 << 40
#: Encoded pieces that a task remembers; beyond that it starts anew.
REMEMBERED = 200_000


def byte_signs() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes for those from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(spare)) for b in range(256)]


class Tokenizer:
    """A byte-level BPE tokenizer read from the JSON text of a tokenizer file.

    Supports what such files state with: NFC, white space and lower-case normalizers, one splitting
    pattern, a word-end suffix, and special tokens found in the raw text. Raises ValueError otherwise.
    """

    def __init__(self, content: str):
        parts = json.loads(content)
        model, steps = parts["model"], (parts["normalizer"] or {}).get("normalizers", [])
        splits = parts["pre_tokenizer"]["pretokenizers"]
        known = {"NFC", "Replace", "Lowercase"}
        if model["type"] != "BPE" or {s["type"] for s in steps} - known or [s["type"] for s in splits] != ["Split", "ByteLevel"]:
            raise ValueError("this kind of tokenizer file is not supported")
        self.steps = [s["type"] for s in steps]
        self.split = regex.compile(splits[0]["pattern"]["Regex"]).findall
        self.vocabulary: dict[str, int] = dict(model["vocab"])
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.tokens = {i: t for t, i in [*self.vocabulary.items(), *self.special.items()]}
        self.suffix = model["end_of_word_suffix"] or ""
        self.byte_decoder = (parts["decoder"] or {}).get("type") == "ByteLevel"
        signs = byte_signs()
        self.inner = [self.vocabulary[s] for s in signs]
        self.last = [self.vocabulary[s + self.suffix] for s in signs]
        merges = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        self.pairs = [(self.vocabulary[a], self.vocabulary[b]) for a, b in merges]
        self.made = [self.vocabulary[a + b] for a, b in merges]
        self.ranks = {a << 32 | b: rank for rank, (a, b) in reversed(list(enumerate(self.pairs)))}
        self.remembered = _Pieces(self.piece)

    @cached_property
    def lookahead(self) -> int:
        """How many bytes after a token can still change it.

        What follows a text changes its tokens from the right end on. Each merge that happens in one
        case and not in the other moves that change left by its left part, and the next such merge must
        come later in the list and have, at the left of its right part, the left part moved over before.
        The longest way along such merges is the lookahead.
        """
        length = {t: 1 for t in [*self.inner, *self.last]}
        left: dict[int, int] = {}
        furthest: dict[int, int] = {}
        most = 0
        for (a, b), made in zip(self.pairs, self.made, strict=True):
            length[made] = length[a] + length[b]
            left.setdefault(made, a)
            part, before = b, 0
            while part is not None:
                before, part = max(before, furthest.get(part, 0)), left.get(part)
            way = length[a] + before
            furthest[a] = max(furthest.get(a, 0), way)
            most = max(most, way)
        return most

    def merged(self, ids: list[int]) -> list[int]:
        """Apply the merge list to a list of tokens, in place: always the earliest merge first, from left to right."""
        rank, made = self.ranks.get, self.made
        ranks = [rank(a << 32 | b, _NEVER) for a, b in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) != _NEVER:
            i = ranks.index(best)
            ids[i : i + 2] = [made[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank(ids[i - 1] << 32 | ids[i], _NEVER)
            if i < len(ranks):
                ranks[i] = rank(ids[i] << 32 | ids[i + 1], _NEVER)
        return ids

    def stream(self, data: Iterable[int]) -> Iterator[int]:
        """Encode the bytes of one piece as they come, holding back only what may still change."""
        window = 4 * self.lookahead
        held: list[int] = []
        before = None
        for byte in data:
            if before is not None:
                held.append(self.inner[before])
            before = byte
            if len(held) >= window:
                held = yield from self._stable(held)
        if before is not None:
            yield from self.merged([*held, self.last[before]])

    def _stable(self, held: list[int]) -> Iterator[int]:
        """Emit the tokens that lie before the lookahead; return the bytes not yet emitted."""
        end = 0
        for token in self.merged(held.copy()):
            if end + self._length(token) > len(held) - self.lookahead:
                break
            end += self._length(token)
            yield token
        return held[end:]

    def _length(self, token: int) -> int:
        return len(self.tokens[token].removesuffix(self.suffix) if self.suffix else self.tokens[token])

    def piece(self, text: str) -> list[int]:
        """Tokens of one piece of text as the splitting pattern cuts it."""
        data = text.encode()
        if len(data) > 4 * self.lookahead:
            return list(self.stream(data))
        return self.merged([*map(self.inner.__getitem__, data[:-1]), self.last[data[-1]]])

    def normal(self, text: str) -> str:
        for step in self.steps:
            if step == "NFC":
                text = unicodedata.normalize("NFC", text)
            elif step == "Replace":
                text = regex.sub(r"\s+", " ", text) if not text.isascii() else text
            else:
                # Letter by letter: a sigma at the end of a word is lower-cased like any other.
                text = text.replace("Σ", "σ").lower()
        return text

    @cached_property
    def _specials(self) -> regex.Pattern:
        return regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text, as 32-bit integers."""
        if self.special and "<" in text and len(cut := self._specials.split(text)) > 1:
            parts = [[self.special[part]] if k % 2 else self.encode(part) for k, part in enumerate(cut)]
            return np.concatenate(parts).astype(np.int32)
        return np.frombuffer(b"".join(map(self.remembered.__getitem__, self.split(self.normal(text)))), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        return "".join(Decoder(self).feed(ids))


class _Pieces(dict):
    """Tokens by piece of text, as the bytes of 32-bit integers, encoded when first asked for.

    Forgets all when it holds too many.
    """

    def __init__(self, encode: Callable[[str], list[int]]):
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[piece] = array("i", self.encode(piece)).tobytes()
        return found


class Decoder:
    """Turns tokens into text as they come.

    A file with a byte-level decoder gives the bytes of its tokens, read as UTF-8: the state is the part
    of a character that the tokens so far have begun. A file without a decoder gives its tokens as they
    are written, with a space between two: the state is whether one has come.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.begun = tokenizer, False
        self.bytes = {s: b for b, s in enumerate(byte_signs())}
        self.utf8 = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], last: bool = True) -> Iterator[str]:
        written = map(self.tokenizer.tokens.__getitem__, ids)
        if self.tokenizer.byte_decoder:
            for token in written:
                yield self.utf8.decode(bytes(map(self.bytes.__getitem__, token)))
            yield self.utf8.decode(b"", final=last)
        elif text := " ".join(written):
            yield " " + text if self.begun else text
            self.begun = True


@lru_cache(maxsize=2)
def _loaded(content: str) -> Tokenizer:
    return Tokenizer(content)


def read(path: str | None = None) -> str:
    """The text of a tokenizer file; without a path, of the word-level one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def _lists(each: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, each)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(each) if each else [], pa.int32()))


def encode(docs: DataFrame, content: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``decoded`` to ``docs``, replacing columns of these names.

    ``token_ids`` are the whole text's tokens and ``decoded`` is what they stand for. Both are made in one
    pass, so each task has one Python worker. ``content`` is a tokenizer file's text (see :func:`read`),
    sent once to every executor. A null or empty text has no tokens and decodes to ''.
    """
    shared = docs.sparkSession.sparkContext.broadcast(content)

    def encoded(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _loaded(shared.value)
        for batch in texts:
            each = [tokenizer.encode(t.as_py() or "") for t in batch]
            read_back = pa.array([tokenizer.decode(ids.tolist()) for ids in each], pa.string())
            yield pa.StructArray.from_arrays([_lists(each), read_back], ["token_ids", "decoded"])

    coded = F.arrow_udf(encoded, "token_ids array<int>, decoded string")
    rows = docs.withColumn("_coded", coded(F.col(text).cast("string"))).drop("token_ids", "decoded")
    return rows.select("*", "_coded.token_ids", "_coded.decoded").drop("_coded")


def decode(docs: DataFrame, content: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded`` to ``docs``, replacing a column of that name: the text that ``ids`` stand for; none give ''."""
    shared = docs.sparkSession.sparkContext.broadcast(content)

    def decoded(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _loaded(shared.value)
        for batch in lists:
            yield pa.array([tokenizer.decode(own.as_py() or ()) for own in batch], pa.string())

    return docs.withColumn("decoded", F.arrow_udf(decoded, "string")(F.col(ids)))
