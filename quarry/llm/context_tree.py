"""A trained context tree over bytes, held in NumPy arrays.

A byte is coded as eight binary decisions. Each decision is seen in contexts of 0 to ``depth``
preceding bytes, and each context keeps a Krichevsky-Trofimov estimate, (n1 + 1/2) / (n + 1).
Context-tree weighting mixes them: a context's weight against the longer ones behind it is the
share that its own estimate has in the probability the tree gave to the training text, with
equal shares to begin with. Contexts that training never saw hand over to the next shorter one.

A tree can be built in parts. All contexts that end in the same bytes make a subtree, whose
weights need nothing else; the shorter contexts need only the sums of the subtrees' totals.
"""

from __future__ import annotations

import numpy as np

_CACHE_BITS = 21
_NO_KEY = (1 << 64) - 1


def byte_keys(data: bytes, depth: int) -> np.ndarray:
    """For each byte from number ``depth`` on: itself and the ``depth`` bytes before, as a number."""
    b = np.frombuffer(data, np.uint8)
    n = max(0, len(b) - depth)
    keys = b[:n].astype(np.uint64)
    for i in range(1, depth + 1):
        keys = (keys << np.uint64(8)) | b[i:i + n]
    return keys


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """ln gamma by Stirling's series, after a shift by four; ``x`` from 1/2 on."""
    y = x + 4
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(x * (x + 1) * (x + 2) * (x + 3))


def _grouped(keys: np.ndarray, *sums: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct sorted keys with the sums of what stands beside them; the keys come sorted."""
    if not len(keys):
        return keys, *sums
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[starts], *(np.add.reduceat(x, starts) for x in sums)


class ContextTree:
    def __init__(self, keys: np.ndarray, counts: np.ndarray, depth: int, shorter: list | None = None, shortest: int = 0,
                 behind: list | None = None):
        """From the distinct ``byte_keys`` of the training text and how often each occurs.

        A subtree starts at contexts of ``shortest`` bytes; ``shorter`` has the levels before
        these. ``behind`` has, for each bit, nodes of longer contexts and their totals, if these
        are held elsewhere. Afterwards it has those of the shortest contexts here."""
        self.depth, self.levels = depth, [*(shorter or [None] * shortest), *([None] * 8 for _ in range(shortest, depth + 1))]
        counts = counts.astype(np.float64)
        self.behind = behind = list(behind or [None] * 8)
        for d in range(depth, shortest - 1, -1):
            keys = keys & np.uint64((1 << 8 * (d + 1)) - 1)
            order = np.argsort(keys)
            keys, counts = _grouped(keys[order], counts[order])
            for j in range(8):
                bit = ((keys >> np.uint64(7 - j)) & np.uint64(1)).astype(np.float64)
                nodes, ones, n = _grouped(keys >> np.uint64(8 - j), counts * bit, counts)
                own = _log_gamma(ones + 0.5) + _log_gamma(n - ones + 0.5) - _log_gamma(n + 1) - np.log(np.pi)
                total, weight = own, np.ones(len(nodes))
                if behind[j] is not None:
                    longer, inside = behind[j]
                    up = np.searchsorted(nodes, longer & np.uint64((1 << 8 * d + j) - 1))
                    total = np.logaddexp(own, np.bincount(up, inside, len(nodes))) - np.log(2)
                    weight = np.exp(own - np.log(2) - total)
                behind[j] = nodes, total
                self.levels[d][j] = nodes, ((ones + 0.5) / (n + 1)).astype(np.float32), weight.astype(np.float32)

    def log10_probability(self, keys: np.ndarray) -> np.ndarray:
        """log10 of each byte's probability after the bytes before it."""
        out = np.zeros(len(keys))
        for j in range(8):
            mixed, left, last = np.zeros(len(keys)), np.ones(len(keys)), np.full(len(keys), 0.5)
            for d in range(self.depth + 1):
                nodes, ones, weights = self.levels[d][j]
                if not len(nodes):
                    continue
                wanted = (keys & np.uint64((1 << 8 * (d + 1)) - 1)) >> np.uint64(8 - j)
                at = np.minimum(np.searchsorted(nodes, wanted), len(nodes) - 1)
                seen = nodes[at] == wanted
                last = np.where(seen, ones[at], last)
                weight = np.where(seen, weights[at], 0) * left
                mixed += weight * last
                left -= weight
            one = np.clip(mixed + left * last, 1e-9, 1 - 1e-9)
            bit = (keys >> np.uint64(7 - j)) & np.uint64(1) == 1
            out += np.log10(np.where(bit, one, 1 - one))
        return out


class KeyScores:
    """The scores of some keys, for many look-ups."""

    def __init__(self, keys: np.ndarray, scores: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.scores = keys[order], scores[order]

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Each key's score, or NaN if it has none.

        Results are kept in a table of fixed size, where a later key may take a place."""
        if not hasattr(self, "_kept"):
            self._kept = np.full(1 << _CACHE_BITS, _NO_KEY, np.uint64), np.full(1 << _CACHE_BITS, np.nan)
        known, values = self._kept
        place = ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _CACHE_BITS)).astype(np.int64)
        out = values[place]
        new = np.flatnonzero(known[place] != keys)
        if len(new):
            wanted, back = np.unique(keys[new], return_inverse=True)
            found = np.full(len(wanted), np.nan)
            if len(self.keys):
                at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
                found = np.where(self.keys[at] == wanted, self.scores[at], np.nan)
            out[new] = found[back]
            # Of several keys for one place, one is chosen here, so that key and value stay together.
            taken, chosen = np.unique(place[new], return_index=True)
            known[taken], values[taken] = keys[new[chosen]], out[new[chosen]]
        return out

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "_kept"}
