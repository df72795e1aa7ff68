"""A minimal perfect hash over pairs of 64-bit hashes, held in NumPy arrays.

``n`` keys get the positions 0 to n - 1. Each level is a bit array in which a key owns the
bit it hits alone; keys that collide move on to the next level. A key's position is the
number of set bits before its own. This takes about three bits a key beside the values.
"""

from __future__ import annotations

import numpy as np

_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _places(h1: np.ndarray, h2: np.ndarray, level: int, size: int) -> np.ndarray:
    x = (h1 + np.uint64((level + 1) * int(_M2) % (1 << 64))) * _M1
    x = (x ^ (x >> np.uint64(32)) ^ h2) * _M2
    return (x ^ (x >> np.uint64(29))) % np.uint64(size)


class PerfectHash:
    """Positions of the keys it was built from; other keys get -1 or any position."""

    def __init__(self, h1: np.ndarray, h2: np.ndarray):
        """The keys (h1[i], h2[i]) must be distinct."""
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        base = 0
        while len(h1):
            words = -(-2 * len(h1) // 64)
            places = _places(h1, h2, len(self.levels), 64 * words).astype(np.int64)
            alone = np.bincount(places, minlength=64 * words) == 1
            bits = np.packbits(alone, bitorder="little").view("<u8").astype(np.uint64)
            ranks = np.bitwise_count(bits).cumsum(dtype=np.int64)
            self.levels.append((bits, base + np.r_[0, ranks[:-1]]))
            base += int(ranks[-1])
            rest = ~alone[places]
            h1, h2 = h1[rest], h2[rest]
        self.size = base

    def __call__(self, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        found, open_ = np.full(len(h1), -1, np.int64), np.arange(len(h1))
        for level, (bits, ranks) in enumerate(self.levels):
            places = _places(h1[open_], h2[open_], level, 64 * len(bits))
            word, bit = (places >> np.uint64(6)).astype(np.int64), places & np.uint64(63)
            own = (bits[word] >> bit) & np.uint64(1) == 1
            before = bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[open_[own]] = (ranks[word] + np.bitwise_count(before))[own]
            open_ = open_[~own]
        return found
