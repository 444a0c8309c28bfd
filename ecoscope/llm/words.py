"""Words of Arrow text columns as numpy arrays of 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return. Hashing works on the UTF-8 bytes of a whole block of texts at
once, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 22
_PIECE = 1 << 18
_ODD = 0x9E3779B97F4A7C15
_IS_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])


class Words(NamedTuple):
    """Hashes of all words of a block; those of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into slices of about ``size`` bytes, nulls as empty texts: (first row, slice).

    A text is never cut; one longer than ``size`` is a slice of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
        yield first, texts.slice(first, last - first)
        first = last


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column without nulls, and the offsets of its texts in them."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@lru_cache(maxsize=4)
def _byte_values(fold_case: bool) -> np.ndarray:
    """A random number for each byte; with ``fold_case``, A-Z have those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
    if fold_case:
        values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number modulo 2^64, and their inverses."""
    up, down = np.full(n, _ODD, np.uint64), np.full(n, pow(_ODD, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First bytes of the words, and the bytes after their last ones."""
    inside = ~_IS_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | cut[1:-1]
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """Hash the byte ranges ``starts`` to ``ends``, given in order, by their content."""
    values, out, i = _byte_values(fold_case), np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _PIECE, "right")))
        begin, end = int(starts[i]), int(ends[j - 1])
        # A prefix sum of byte value times power of the position; dividing by the first power makes it position-free.
        up, down = _powers(max(_PIECE, 1 << (end - begin).bit_length()))
        sums = np.zeros(end - begin + 1, np.uint64)
        np.cumsum(values[data[begin:end]] * up[: end - begin], out=sums[1:])
        first = starts[i:j] - begin
        out[i:j] = (sums[ends[i:j] - begin] - sums[first]) * down[first]
        i = j
    return mix(out)


def words(texts: pa.Array, fold_case: bool = True) -> Words:
    """Hash every word of ``texts`` (a slice from :func:`blocks`); A-Z count as a-z if ``fold_case``."""
    data, offsets = buffers(texts)
    starts, ends = spans(data, offsets)
    return Words(hash_spans(data, starts, ends, fold_case), np.searchsorted(starts, offsets))


def shingle_sets(block: Words, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``width`` words.

    A text of fewer words has its whole word sequence as its only shingle; one without words has none.
    """
    every = runs(block.hashes, width)
    for first, last in zip(block.bounds[:-1], block.bounds[1:], strict=True):
        n = last - first
        own = every[first : last - width + 1] if n >= width else runs(block.hashes[first:last], n)[: min(n, 1)]
        yield np.unique(own)


def runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` neighbouring words."""
    out = np.full(max(0, len(hashes) - width + 1), width, np.uint64)
    for k in range(width):
        out = mix(out * np.uint64(_ODD) + hashes[k : k + len(out)])
    return out
