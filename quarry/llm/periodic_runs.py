"""Stretches of a text that repeat themselves, and the text with each of them said once.

A run is a longest stretch of words in which every word equals the word ``period`` places before
it, at least two periods long. Text generators and broken scrapers leave such runs; periods range
from one word to half a text.

Runs are found with string synchronising sets. At each scale t = 4, 8, 16, ... a hash picks
positions that depend only on the 2t words after them, so a run with a period of 3t to 6t words
repeats its picked positions one period later. Two picked positions with equal words after them,
3t to 6t apart, therefore propose their distance as a period. Only stretches that are themselves
periodic with at most t/3 words have no picked positions. Those are known from smaller scales, and
where two of them meet, they propose the remaining periods. Periods below 12 words are found by
comparing the text with itself moved by that many words. Every proposal is then extended to both
sides as far as it holds.

The texts of a task are handled together as one array of word numbers with a mark of its own
between two texts, longest text first, so that each scale only touches the texts it can apply to.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.common import unused_name

MIN_WORDS = 12
SMALLEST_SCALE = 4
#: Words handled together; a longer text is handled alone.
WORDS_AT_ONCE = 400_000
RUN = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])
_MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
_NEVER = np.uint64(2**64 - 1)


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of pairs of numbers."""
    h = (a ^ (a >> np.uint64(31))) * _MIX[1] + (b ^ (b >> np.uint64(29))) * _MIX[2]
    return (h ^ (h >> np.uint64(32))) * _MIX[0]


class _Stretches:
    """Compares stretches of an array in constant time by prefix sums modulo two primes."""

    PRIMES = (2_147_483_647, 2_147_483_629)
    BASES = (1_103_515_245, 1_664_525_013)

    def __init__(self, x: np.ndarray, longest: int):
        self.n, self.steps = len(x), [np.int64(1) << k for k in reversed(range(int(longest).bit_length()))]
        self.sums, self.powers = [], []
        for p, base in zip(self.PRIMES, self.BASES):
            powers = np.ones(self.n + 1, np.uint64)
            done, step = 1, base
            while done <= self.n:
                more = min(done, self.n + 1 - done)
                powers[done:done + more] = powers[:more] * np.uint64(step) % np.uint64(p)
                done, step = done * 2, step * step % p
            terms = _mixed(x, x) % np.uint64(p) * powers[:-1] % np.uint64(p)
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms) % np.uint64(p)]))
            self.powers.append(powers)

    def _equal(self, i: np.ndarray, q: np.ndarray, size: int) -> np.ndarray:
        """Whether the ``size`` items at i equal those at i + q."""
        same = np.ones(len(i), bool)
        for p, sums, powers in zip(map(np.uint64, self.PRIMES), self.sums, self.powers):
            here = (sums[i + size] + p - sums[i]) % p * powers[q] % p
            same &= here == (sums[i + q + size] + p - sums[i + q]) % p
        return same

    def extended(self, i: np.ndarray, q: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the longest stretch around i in which items q apart are equal."""
        right, left = i.copy(), i.copy()
        for size in self.steps:
            fits = np.flatnonzero(right + q + size <= self.n)
            fits = fits[self._equal(right[fits], q[fits], size)]
            right[fits] += size
            fits = np.flatnonzero(left >= size)
            fits = fits[self._equal(left[fits] - size, q[fits], size)]
            left[fits] -= size
        return left, right + q


def _once(runs: np.ndarray) -> np.ndarray:
    """Runs (start, end, period), each stretch once with its smallest period."""
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(1)]] if len(runs) else runs


def _short_periods(x: np.ndarray, below: int) -> np.ndarray:
    found = []
    for q in range(1, min(below, len(x))):
        same = np.flatnonzero(x[q:] == x[:-q])
        if len(same):
            cut = np.flatnonzero(np.diff(same) != 1)
            start, end = same[np.r_[0, cut + 1]], same[np.r_[cut, len(same) - 1]] + 1 + q
            long = end - start >= max(2 * q, SMALLEST_SCALE)
            found.append(np.stack([start[long], end[long], np.full(long.sum(), q)], 1))
    return np.concatenate(found) if found else np.empty((0, 3), np.int64)


def _least_in_window(x: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbouring items."""
    blocks = np.full(-(-len(x) // size) * size, _NEVER)
    blocks[:len(x)] = x
    ahead = np.minimum.accumulate(blocks.reshape(-1, size), 1).ravel()
    back = np.minimum.accumulate(blocks.reshape(-1, size)[:, ::-1], 1)[:, ::-1].ravel()
    n = len(x) - size + 1
    return np.minimum(back[:n], ahead[size - 1:size - 1 + n])


def _synchronised(h: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """The positions picked at a scale; ``h`` are hashes of the ``scale`` words from each position."""
    periodic = runs[(runs[:, 2] <= scale // 3) & (runs[:, 1] - runs[:, 0] >= scale) & (runs[:, 0] < len(h))]
    edges = np.bincount(periodic[:, 0], minlength=len(h) + 1)[:len(h) + 1]
    edges -= np.bincount(np.minimum(periodic[:, 1] - scale + 1, len(h)), minlength=len(h) + 1)
    key = np.where(np.cumsum(edges[:-1]) > 0, _NEVER, h)
    if len(key) <= scale:
        return np.empty(0, np.int64)
    least = _least_in_window(key, scale + 1)
    return np.flatnonzero((least != _NEVER) & ((key[:len(least)] == least) | (key[scale:] == least)))


def _equal_contexts(picked: np.ndarray, context: np.ndarray, scale: int) -> list[np.ndarray]:
    """Pairs (position, distance) of picked positions with equal words after them."""
    order = np.argsort(context, kind="stable")
    picked, context = picked[order], context[order]
    found, lag = [], 1
    while lag < len(picked):
        apart = np.where(context[lag:] == context[:-lag], picked[lag:] - picked[:-lag], 6 * scale)
        near = apart < 6 * scale
        if not near.any():
            break
        fits = np.flatnonzero(near & (apart >= 3 * scale))
        found.append(np.stack([picked[fits], apart[fits]], 1))
        lag += 1
    return found


def _meeting_regions(runs: np.ndarray, scale: int, n: int) -> list[np.ndarray]:
    """Pairs (position, distance) from highly periodic stretches that touch or overlap."""
    regions = runs[(runs[:, 2] <= scale // 3) & (runs[:, 1] - runs[:, 0] >= 3 * scale) & (runs[:, 1] <= n)]
    regions = regions[np.lexsort((regions[:, 0], regions[:, 2]))]
    meets = np.flatnonzero((regions[1:, 2] == regions[:-1, 2]) & (regions[1:, 0] <= regions[:-1, 1]))
    found = []
    for (start, end, _), (start2, end2, _) in zip(regions[meets].tolist(), regions[meets + 1].tolist()):
        q = np.arange(3 * scale, min(6 * scale, end - start + 1, end2 - start2 + 1))
        found.append(np.stack([np.maximum(start, start2 - q), q], 1))
    return found


def periodic_runs(x: np.ndarray, lengths: list[int] | None = None) -> np.ndarray:
    """Every run of an array as rows (start, end, smallest period), at least ``MIN_WORDS`` long.

    ``x`` may hold several texts, longest first, whose ``lengths`` count the mark after each; a
    mark occurs once in ``x``."""
    x = x.astype(np.uint64)
    lengths = np.array([len(x)] if lengths is None else lengths, np.int64)
    runs = _once(_short_periods(x, 3 * SMALLEST_SCALE))
    scale, ends, stretches = SMALLEST_SCALE, np.cumsum(lengths), None
    h = _mixed(x, x)
    for size in (1, 2):
        h = _mixed(h[:max(0, len(h) - size)], h[size:])
    while (texts := int((lengths >= 6 * scale).sum())):
        n = int(ends[texts - 1])
        h = h[:n - scale + 1]
        picked = _synchronised(h, scale, runs)
        double = _mixed(h[:max(0, len(h) - scale)], h[scale:])
        pairs = np.concatenate([np.empty((0, 2), np.int64), *_equal_contexts(picked, double[picked], scale),
                                *_meeting_regions(runs, scale, n)])
        i, q = pairs[x[pairs[:, 0]] == x[np.minimum(pairs.sum(1), len(x) - 1)]].T
        if len(i):
            stretches = stretches or _Stretches(x, lengths.max())
            start, end = stretches.extended(i, q)
            held = end - start >= 2 * q
            runs = _once(np.concatenate([runs, np.stack([start, end, q], 1)[held]]))
        h, scale = double, scale * 2
    return runs[runs[:, 1] - runs[:, 0] >= MIN_WORDS]


def text_runs(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text, given as its words."""
    number = defaultdict(count().__next__)
    order = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
    parts = []
    for k in order:
        parts.append(np.fromiter(map(number.__getitem__, texts[k]), np.int64, len(texts[k])))
        parts.append(np.array([-1 - k]))
    lengths = [len(texts[k]) + 1 for k in order]
    runs = periodic_runs(np.concatenate(parts), lengths) if parts else np.empty((0, 3), np.int64)
    starts = np.cumsum([0, *lengths])
    at = np.searchsorted(runs[:, 0], starts)
    out: list[np.ndarray] = [runs[:0]] * len(texts)
    for place, k in enumerate(order):
        out[k] = runs[at[place]:at[place + 1]] - [starts[place], starts[place], 0]
    return out


def _said_once(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words outside the repeats of all runs, joined by single spaces."""
    if len(runs):
        edges = np.bincount(runs[:, 0] + runs[:, 2], minlength=len(words) + 1) - np.bincount(runs[:, 1], minlength=len(words) + 1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
    return b" ".join(words)


def with_runs(docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """``docs`` with the runs of ``text`` and the text without their repeats.

    ``runs`` is an array of (start, length, period) in words, by start, then period; ``collapsed``
    holds the words that no run repeats, joined by single spaces. Words are cut at ASCII white
    space. A missing or empty text has no runs and collapses to an empty text. Columns of
    ``docs`` already named ``runs`` or ``collapsed`` are replaced. A text needs some 150 bytes of
    memory a word."""
    rest = [c for c in docs.columns if c not in (runs, collapsed)]
    at = len(rest)

    def done(some: pa.RecordBatch, texts: list[list[bytes]]) -> pa.RecordBatch:
        found = text_runs(texts)
        start, end, period = np.concatenate(found).T
        items = pa.StructArray.from_arrays([pa.array(c.copy()) for c in (start, end - start, period)], RUN.names)
        ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
        kept = pa.array([_said_once(w, r).decode() for w, r in zip(texts, found)], pa.string())
        return pa.RecordBatch.from_arrays([*some.columns[:at], pa.ListArray.from_arrays(ends, items), kept], [*rest, runs, collapsed])

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            first, texts, size = 0, [], 0
            for k in range(len(part)):
                texts.append((part.column(at)[k].as_py() or "").encode().split())
                size += len(texts[-1])
                if size >= WORDS_AT_ONCE or k + 1 == len(part):
                    yield done(part.slice(first, len(texts)), texts)
                    first, texts, size = k + 1, [], 0

    schema = T.StructType([*docs.select(*rest).schema.fields, T.StructField(runs, T.ArrayType(RUN)), T.StructField(collapsed, T.StringType())])
    return docs.select(*rest, F.col(text).cast("string").alias(unused_name(docs))).mapInArrow(run, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """For every document, the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    found = with_runs(docs.select("doc_id", "text")).drop("text")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    # The first longest run: arrays of structs compare field by field.
    top = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct((-r.length).alias("order"), r.start, r.length, r.period))), 1)
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.when(F.size("runs") > 0, top).alias("top"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                        F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
