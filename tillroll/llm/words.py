"""Words and shingles of many texts at once, as arrays of 64-bit hashes.

Texts are taken from Arrow's own buffers, so no Python object is made per text
or word. A word is a longest run of bytes other than space and the control
characters 9 to 13; letters A-Z count as a-z. Texts are handled in slices of a
few hundred kilobytes, so memory follows the longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_SHINGLE_BASE = np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE_VALUES[_SPACE] = 0
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]


class _Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES * 2)
            grown = []
            for base in (self.base, self.inverse):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                grown.append(np.multiply.accumulate(steps))
            self.up, self.down = grown
        return self.up, self.down


_powers = _Powers(_BASE)


def text_slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of a text column: (index of the first text, bytes, offsets of its texts).

    A NULL text counts as an empty one. A slice ends after SLICE_BYTES or after
    a single longer text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    if not n:
        return
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, dtype=np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer and data_buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each text the index of its first word (with the total at the end)."""
    starts = word_starts(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    up, down = _powers.get(len(data))
    sums = np.add.reduceat(_BYTE_VALUES[data] * up[: len(data)], starts)
    return mix(sums * down[starts]), np.searchsorted(starts, offsets)


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where words begin; a word never spans two texts."""
    inside = (data != 32) & (data - np.uint8(9) > 4)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    return np.flatnonzero(begins)


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, in order, and each text's first index.

    A text with fewer words has one shingle, its whole sequence; one without
    words has none.
    """
    counts = np.diff(firsts)
    total = len(words)
    if not total:
        return words, firsts
    runs = words.copy()
    factor = np.uint64(1)
    with np.errstate(over="ignore"):
        for step in range(1, min(size, total)):
            factor = factor * _SHINGLE_BASE
            runs[: total - step] += words[step:] * factor
    n_shingles = np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))
    firsts_out = np.concatenate([[0], np.cumsum(n_shingles)])
    text_of = np.repeat(np.arange(len(counts)), n_shingles)
    within = np.arange(firsts_out[-1]) - firsts_out[text_of]
    out = runs[firsts[text_of] + within]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        value = np.uint64(counts[i])
        with np.errstate(over="ignore"):
            for w in words[firsts[i] : firsts[i + 1]]:
                value = value * _SHINGLE_BASE + w
        out[firsts_out[i]] = value
    return mix(out), firsts_out


def distinct_sets(values: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in ascending order, and each text's first index."""
    values = values.copy()
    for a, b in zip(firsts[:-1], firsts[1:], strict=True):
        values[a:b].sort()
    new = np.ones(len(values) + 1, dtype=bool)
    new[1:-1] = values[1:] != values[:-1]
    new[firsts] = True
    new = new[:-1]
    return values[new], np.concatenate([[0], np.cumsum(new)])[firsts]
