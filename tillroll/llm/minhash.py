"""MinHash signatures of many sets at once."""

from __future__ import annotations

import numpy as np

from tillroll.llm.words import mix

CHUNK = 1 << 16


class MinHasher:
    """Minima of many universal hash functions, cut into bands.

    ``bands`` bands of ``rows`` minima each: two sets with Jaccard similarity s
    share at least one whole band with probability 1 - (1 - s**rows)**bands.
    """

    def __init__(self, bands: int, rows: int, seed: int = 1):
        self.bands, self.rows = bands, rows
        rng = np.random.default_rng(seed)
        self.factors = rng.integers(0, 1 << 32, bands * rows, dtype=np.uint32) | np.uint32(1)
        self.shifts = rng.integers(0, 1 << 32, bands * rows, dtype=np.uint32)
        self.weights = rng.integers(0, 1 << 63, (bands, rows), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def minima(self, values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """One row of minima for each set that has members; sets lie one after the other in ``values``."""
        starts = firsts[:-1][np.diff(firsts) > 0]
        out = np.empty((len(starts), len(self.factors)), dtype=np.uint32)
        keys = (values >> np.uint64(32)).astype(np.uint32)
        first = 0
        while first < len(starts):
            last = int(np.searchsorted(starts, starts[first] + CHUNK))
            last = max(last, first + 1)
            end = starts[last] if last < len(starts) else len(keys)
            part, at = keys[starts[first] : end], starts[first:last] - starts[first]
            hashed = np.empty_like(part)
            for k, (a, b) in enumerate(zip(self.factors, self.shifts, strict=True)):
                np.multiply(part, a, out=hashed)
                hashed += b
                out[first:last, k] = np.minimum.reduceat(hashed, at)
            first = last
        return out

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """A 64-bit key for each band of each row of minima."""
        parts = minima.reshape(len(minima), self.bands, self.rows).astype(np.uint64)
        keys = (parts * self.weights).sum(axis=2, dtype=np.uint64)
        return mix(keys + np.arange(self.bands, dtype=np.uint64)).view(np.int64)


def short_signature(minima: np.ndarray) -> np.ndarray:
    """The low byte of every minimum: enough to estimate similarity, a quarter of the size."""
    return (minima & np.uint32(255)).astype(np.uint8)
