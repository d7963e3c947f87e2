"""Hashes of words, and of any run of them in constant time."""

from __future__ import annotations

import numpy as np

_BASE = 0x9FB21C651E98DF25
_BYTES = np.random.default_rng(11).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads what differs in some bits over all of them."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class RollingHash:
    """Hashes of any part of a sequence of numbers."""

    up = down = np.ones(0, np.uint64)

    def __init__(self, values: np.ndarray):
        n = len(values) + 1
        if len(RollingHash.up) < n:
            size = 1 << n.bit_length()
            RollingHash.up = _powers(_BASE, size)
            RollingHash.down = _powers(pow(_BASE, -1, 2**64), size)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(values * self.up[: n - 1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Of the values from each start up to each end, which is left out."""
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])


def hash_words(words: list[bytes]) -> np.ndarray:
    """A hash of each word; words hold no blanks."""
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    ends = np.flatnonzero(data == 32)[: len(words)]
    return RollingHash(_BYTES[data]).of(np.r_[0, ends[:-1] + 1], ends)
