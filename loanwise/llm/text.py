"""Words of whole Arrow columns as numpy arrays: bounds, 64-bit hashes and rolling window hashes.

A word is a maximal run of bytes other than the six ASCII white-space characters. UTF-8 never uses
those bytes inside a longer character, so words of bytes are words of text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"
#: Bytes of text that one numpy step works on; a longer row is a step of its own.
STEP_BYTES = 2 << 20

U64 = np.uint64
#: Odd multiplier of the rolling hashes, and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    x = (x ^ (x >> U64(33))) * U64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> U64(33))) * U64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> U64(33))


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=U64))
    if fold_case:
        values[65:91] = values[97:123]
    values[list(WHITE_SPACE)] = 0
    return values


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}
_IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE))
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2^64; kept and grown as longer inputs come."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=U64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps)
    return known[:n]


class Words(NamedTuple):
    """Words of consecutive rows: byte bounds in ``data``; row r has words first[r] to first[r + 1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    offsets: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The rows' bytes back to back, and where each row begins (NULL: an empty row)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array) -> Words:
    data, offsets = column_bytes(column)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(offsets), np.int64), offsets)
    solid = ~_IS_SPACE[data]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    before, after = np.zeros_like(solid), np.zeros_like(solid)
    before[1:], after[:-1] = solid[:-1], solid[1:]
    before[begins] = False
    after[begins[begins > 0] - 1] = False
    start = np.flatnonzero(solid & ~before)
    return Words(data, start, np.flatnonzero(solid & ~after) + 1, np.searchsorted(start, offsets), offsets)


def word_hashes(words: Words, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each word's bytes; ``fold_case`` reads A-Z as a-z."""
    values, out, at = _VALUES[fold_case], np.empty(len(words.start), U64), 0
    while at < len(out):
        to = max(at + 1, int(np.searchsorted(words.end, words.start[at] + STEP_BYTES)))
        piece = words.data[words.start[at] : words.end[to - 1]]
        start = words.start[at:to] - words.start[at]
        place = np.arange(len(piece)) - np.repeat(start, np.diff(start, append=len(piece)))
        out[at:to] = np.add.reduceat(values[piece] * powers(BASE, int(place.max()) + 1)[place], start)
        at = to
    return mix(out + (words.end - words.start).astype(U64))


class RollingHash:
    """Rabin-Karp hashes of any range of a sequence in constant time, from its prefix sums."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, U64)
        np.cumsum(values * powers(INVERSE, len(values)), out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        shifted = (self.sums[end] - self.sums[start]) * powers(BASE, len(self.sums))[start]
        return mix(shifted + (end - start).astype(U64))


def window_starts(words: Words, size: int) -> np.ndarray:
    """First words of all windows of ``size`` words that lie inside one row."""
    room = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(words.start))
    return np.flatnonzero(room >= size)


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` neighbours: result i covers values i to i + size - 1."""
    n = len(values)
    padded = np.full(-(-(n + size) // size) * size, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, size)
    from_left = np.minimum.accumulate(blocks, axis=1).ravel()
    from_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(from_right[:n], from_left[size - 1 : size - 1 + n])


def steps(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = STEP_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, so that memory does not depend on how
    many rows Spark sends at once."""
    for batch in batches:
        ends = np.cumsum(np.diff(column_bytes(batch.column(column))[1]))
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(at, to - at)
            at = to
