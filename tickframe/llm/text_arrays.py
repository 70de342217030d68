"""Whole texts as flat numpy arrays: words, hashes and windows without a Python loop per word.

A batch of texts is taken as one byte array with the offset of each text. All
memory is a small multiple of ``CHUNK_BYTES`` or of the longest single text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
#: Enough where nothing is gained from seeing many texts together; larger chunks would only take more memory.
SMALL_CHUNK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

#: The white space that separates words: space and U+0009 to U+000D.
SEPARATORS = np.zeros(256, bool)
SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True

#: Byte to byte, with A-Z lower-cased.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def arrow_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null is empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    at = at.astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def text_chunks(
    batch: pa.RecordBatch, text: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Split a batch into runs of rows of at most ``limit`` bytes (or one longer text).

    Yields the rows' slice, their bytes and the offsets of each text.
    """
    data, at = arrow_bytes(batch.column(text))
    row = 0
    while row < len(at) - 1:
        end = max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1)
        yield slice(row, end), data[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _BASE_INVERSE):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


class SpanHasher:
    """Hashes any span of a sequence in constant time from one running sum."""

    def __init__(self, symbols: np.ndarray):
        size = 1 << max(10, int(len(symbols)).bit_length())
        up, self._down = _powers(size)
        self._sum = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * up[: len(symbols)], out=self._sum[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sum[end] - self._sum[start]) * self._down[start] + (end - start).astype(np.uint64))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def byte_symbols(data: np.ndarray) -> np.ndarray:
    """One well-mixed 64-bit value per byte."""
    return _BYTE_VALUES[data]


def word_spans(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the offsets of each text's words."""
    inside = ~SEPARATORS[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | edge[1:-1]
    start = np.flatnonzero(first)
    return start, np.flatnonzero(last) + 1, np.searchsorted(start, at)


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    return SpanHasher(byte_symbols(data))(start, end)


def starts_within(at: np.ndarray, width: int) -> np.ndarray:
    """Marks the positions where a window of ``width`` fits into its own text."""
    ok = np.zeros(int(at[-1]), bool)
    for a, b in zip(at[:-1], at[1:], strict=True):
        if b - a >= width:
            ok[a : b - width + 1] = True
    return ok


#: Byte to byte for matching by letters: A-Z lower-cased, ASCII punctuation and control characters as spaces.
PLAIN = LOWER.copy()
PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 32


def spaced(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts in ``PLAIN`` bytes with a space before, between and after them, and their new offsets.

    Text i lies between ``at[i]`` and ``at[i + 1] - 1``.
    """
    out = np.full(len(data) + len(at), 32, np.uint8)
    for i, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)):
        out[a + i + 1 : b + i + 1] = data[a:b]
    return PLAIN[out], at + np.arange(1, len(at) + 1)


_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


def spaced_words(texts: list[str]) -> tuple[list[list[str]], set[str]]:
    """Cut texts at each single space that has no white space beside it; returns their pieces and all different ones."""
    words = [t.split(" ") for t in texts]
    distinct = set().union(*words)
    # A piece with white space at its end shows that a text has more than single spaces.
    odd = {w for w in distinct if not w or w[0].isspace() or w[-1].isspace()}
    if odd:
        words = [w if odd.isdisjoint(w) else _BETWEEN_WORDS.split(t) for t, w in zip(texts, words, strict=True)]
        distinct = set().union(*words)
    return words, distinct
