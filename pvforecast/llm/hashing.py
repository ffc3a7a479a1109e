"""Vectorised hashing of words, word pairs and shingles over Arrow text columns.

A batch of texts is treated as one byte array. Word hashes come from one
running polynomial sum over the bytes, so the cost per byte is a few numpy
passes and no Python runs per word. Batches are cut into slices of whole texts
to bound memory; a text longer than a slice is a slice by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_STEP = np.uint64(0xD6E8FEB86659FD93)

_CODES = np.arange(256)
SPACE_SEPARATED = ~((_CODES == 32) | ((_CODES >= 9) & (_CODES <= 13)))
LETTERS_AND_DIGITS = (_CODES >= 128) | np.isin(_CODES, np.frombuffer(
    b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of the polynomial's base and of its inverse, extended on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            self.up, self.down = (
                np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, b, np.uint64)]), dtype=np.uint64)
                for b in (_BASE, _BASE_INVERSE))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


@dataclass
class Words:
    """Word hashes of several texts; text `i` has the words from `first[i]` to `first[i + 1]`."""

    hashes: np.ndarray
    first: np.ndarray


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into (first row, bytes, offsets of its texts); null counts as empty."""
    column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    at = np.frombuffer(offsets, wide)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[at[row]:at[end]], at[row:end + 1] - at[row]
        row = end


def words_of(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = SPACE_SEPARATED) -> Words:
    """Hash each run of `word_bytes`, A-Z read as a-z; a word never spans two texts."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word_bytes[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = offsets[1:-1]
    starts[edges] = inside[edges]
    begin = np.flatnonzero(starts)
    ends = ~inside
    ends[edges] = True
    stops = np.flatnonzero(ends)
    end = stops[np.searchsorted(stops, begin, "right")] if len(begin) else begin
    up, down = _POWERS.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:-1], out=total[1:])
    return Words(mix((total[end] - total[begin]) * down[begin]), np.searchsorted(begin, offsets))


def shingle_sets(words: Words, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes.

    A text with fewer than `size` words has its whole sequence as one shingle,
    and a text without words has none.
    """
    w, n = words.hashes, len(words.hashes)
    rolled = np.zeros(max(0, n - size + 1), np.uint64)
    for k in range(size):
        rolled = rolled * _STEP + w[k:k + len(rolled)]
    rolled = mix(rolled)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= size:
            yield np.unique(rolled[a:b - size + 1])
        elif b > a:
            short = np.uint64(b - a)
            for x in w[a:b]:
                short = np.uint64((int(short) * int(_STEP) + int(x)) & 0xFFFFFFFFFFFFFFFF)
            yield mix(np.array([short], np.uint64))
        else:
            yield np.zeros(0, np.uint64)


def column_shingles(column: pa.Array) -> Iterator[np.ndarray]:
    """Shingle sets of a text column, row by row."""
    for _, data, offsets in text_slices(column):
        yield from shingle_sets(words_of(data, offsets))
