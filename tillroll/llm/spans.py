"""Runs of bytes of one class, such as words or search terms, in many texts at once.

Works on the slices that :func:`tillroll.llm.words.text_slices` takes from Arrow's
buffers. Every run gets a 64-bit hash, so runs are compared without making a
Python object of each; two different ones among a million are taken for equal
about once in 40 million texts.
"""

from __future__ import annotations

import numpy as np

from tillroll.llm.words import SLICE_BYTES, mix

_BASE = 0x9E3779B97F4A7C15


def byte_class(inside: np.ndarray, lower: bool = False) -> np.ndarray:
    """A value for each byte inside the class and 0 for the others; with ``lower``, A-Z count as a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if lower:
        values[65:91] = values[97:123]
    values[~inside] = 0
    return values


#: Everything but the space and the control characters 9 to 13.
WORDS = byte_class(~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32]))

#: ASCII letters and digits and all characters outside ASCII; case doesn't count.
TERMS = byte_class(np.array([b > 127 or chr(b).isalnum() for b in range(256)]), lower=True)


def spans(data: np.ndarray, offsets: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length in bytes of every longest run, and each text's first run (with the total at the end).

    A run never spans two texts.
    """
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = values[data] != 0
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[:-1]
    begins[edges] = inside[edges]
    after = edges[edges > 0]
    ends[after - 1] = inside[after - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1 - starts, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The hash of every run. Bytes between runs have the value 0 and don't count."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers(len(data))
    return mix(np.add.reduceat(values[data] * up, starts) * down[starts])


_tables: list[np.ndarray] = []


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd number modulo 2**64, and of its inverse."""
    if not _tables or len(_tables[0]) < size:
        grown = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(max(size, 2 * SLICE_BYTES), base, dtype=np.uint64)
            steps[0] = 1
            grown.append(np.multiply.accumulate(steps))
        _tables[:] = grown
    return _tables[0][:size], _tables[1][:size]
