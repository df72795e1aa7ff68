"""Tree fingerprints of texts: equal roots mean equal texts, differing branches locate edits.

A text is cut into small pieces, the leaves, and these are grouped into sections, and those into
larger ones, until one piece is left. All cuts depend only on the few characters before them, so
an edit changes the branches it touches and no others. Short texts have single words as leaves;
with more words the leaves grow up to some eight words and no further, so a longer text has more
leaves and more layers. Overlong words, as in scripts without spaces, are cut inside, and where
the content gives no cut for long, the distance from the last one does.

Two texts are compared in the finest layer that both have. A node's hash is a polynomial over its
bytes, so a parent's hash follows from those of its children and their lengths. A fingerprint is
written ``cut:root:leaves:sections:...``, from the finest layer to the coarsest.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from quarry.llm.common import documents

LEAVES = 32
#: The strength of a cut between leaves of long texts; a word in 2**LEAF has it.
LEAF = 3
#: Words of more bytes are cut inside, where a byte counts as an eighth of a word.
LONG_WORD = 128
#: So many bytes of such words, or an eighth as many words, are cut in any case.
LONGEST = 512
BLOCK = 1 << 16
_WRAP = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xC2B2AE3D27D4EB4F)
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: A random-looking number for each byte.
_BYTE = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) ** np.uint64(3)


def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(BLOCK, base, np.uint64)], dtype=np.uint64)


_UP, _DOWN = _powers(_BASE), _powers(_INVERSE)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def _prefixes(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The polynomial's value up to each cut, and what scales a piece from there to start at 0."""
    sums, scale = np.zeros(len(cuts), np.uint64), np.zeros(len(cuts), np.uint64)
    total, up, down = 0, 1, 1
    for start in range(0, len(data) + 1, BLOCK):
        block = data[start:start + BLOCK]
        running = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_BYTE[block] * _UP[:len(block)], out=running[1:])
        own = slice(*cuts.searchsorted((start, start + BLOCK)))
        at = cuts[own] - start
        sums[own] = running[at] * np.uint64(up) + np.uint64(total)
        scale[own] = _DOWN[at] * np.uint64(down)
        total = (total + int(running[-1]) * up) & _WRAP
        up, down = up * int(_UP[BLOCK]) & _WRAP, down * int(_DOWN[BLOCK]) & _WRAP
    return sums, scale


def _nodes(cuts: np.ndarray, sums: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """The hash of each piece between neighbouring cuts."""
    return _mixed((sums[1:] - sums[:-1]) * scale[:-1] + (cuts[1:] - cuts[:-1]).astype(np.uint64))


def _ending_zeros(x: np.ndarray) -> np.ndarray:
    return np.bitwise_count((x & (~x + np.uint64(1))) - np.uint64(1))


def _cuts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces may start, and how strong a cut each place is."""
    space = _SPACE[data]
    starts = (space[:-1] & ~space[1:]).nonzero()[0] + 1
    weight = np.full(len(starts), 8)
    lengths = np.diff(np.r_[0, starts, len(data)])
    if lengths.max() > LONG_WORD:
        everywhere = np.repeat(lengths > LONG_WORD, lengths)
        everywhere[0] = False
        inside = everywhere.copy()
        inside[starts] = False
        everywhere[starts] = True
        starts = everywhere.nonzero()[0]
        weight = np.where(inside[starts], 1, 8)
    # A place's strength is the number of zero bits that end a hash of the characters before it.
    before = np.zeros(len(starts), np.uint64)
    for back in range(1, 9):
        before = (before << np.uint64(8)) | data[np.maximum(starts - back, 0)]
    strength = _ending_zeros(_mixed(before * np.uint64(_BASE))).astype(np.int16)
    again = np.flatnonzero(before[1:] == before[:-1]) + 1
    if len(again):  # in a run of one repeated word, the place in the run decides instead
        place = np.arange(len(starts))
        first = place.copy()
        first[again] = 0
        place = (place - np.maximum.accumulate(first))[again]
        strength[again] = _ending_zeros(place.astype(np.uint64))
    strength[weight == 1] -= 3
    far = np.cumsum(weight)
    steps = (far - np.maximum.accumulate(np.where(strength >= LEAF, far, 0))) // LONGEST
    forced = np.flatnonzero(steps[1:] > steps[:-1]) + 1
    if len(forced):
        # Near there, the least content before a place decides, so that equal runs are cut alike.
        chosen = [max(0, i - 31) + int(before[max(0, i - 31):i + 1].argmin()) for i in forced.tolist()]
        strength[chosen] = LEAF + _ending_zeros(steps[forced].astype(np.uint64))
    kept = strength >= 0
    return starts[kept], strength[kept]


def fingerprint(text: str | None) -> str:
    """The text's tree; a missing text has that of an empty one."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    starts, strength = _cuts(data)
    cut = min(LEAF, max(0, (len(starts) // LEAVES).bit_length() - 1))
    inner = strength >= cut
    strength = strength[inner]
    cuts = np.empty(len(strength) + 2, np.int64)
    cuts[0], cuts[1:-1], cuts[-1] = 0, starts[inner], len(data)
    parts = cuts, *_prefixes(data, cuts)
    root = _nodes(*(x[[0, -1]] for x in parts))
    layers, level, own = [], cut, np.ones(len(cuts), bool)
    while not layers or len(layers[-1]) > 6:
        own[1:-1] = strength >= level
        hashes = _nodes(*(x[own] for x in parts))
        layers.append(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :3].tobytes().hex())
        level += 1 if level < LEAF else 3
    return f"{cut}:{root[0]:016x}:{':'.join(layers)}"


def _layer(hashes: str) -> list[str]:
    return [hashes[i:i + 6] for i in range(0, len(hashes), 6)]


def _common_layer(one: str, other: str) -> tuple[list[str], list[str]]:
    """The finest layer that both trees have; a text too short for it is one piece there."""
    (cut, _, *layers), (cut2, _, *layers2) = one.split(":"), other.split(":")
    level = max(int(cut), int(cut2))
    return tuple(_layer(x[min(level - int(c), len(x) - 1)]) for c, x in ((cut, layers), (cut2, layers2)))


def likeness(one: str, other: str) -> float:
    """The share of branches that two trees have in common, from 0 to 1; 1 only for equal roots."""
    if one == other:
        return 1.0
    a, b = _common_layer(one, other)
    return 2 * (Counter(a) & Counter(b)).total() / (len(a) + len(b) + 1)


def changed_branches(one: str, other: str) -> list[int]:
    """Which branches of the first tree's common layer the second lacks, in text order."""
    if one.split(":")[1] == other.split(":")[1]:
        return []
    a, b = _common_layer(one, other)
    there = set(b)
    return [i for i, x in enumerate(a) if x not in there]


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the beginning of ``following``."""
    n = len(text) // 4
    return text[:len(text) - n] + following[:n]


def compared_with_next(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text's fingerprint beside those of its edited text and of the next document.

    The next document is the one with the next larger id; the first follows the last. Missing
    ids come first; rows that share an id are ordered by a hash of their text. Returns one row
    per row of ``docs``: ``doc_id``, ``n_chars``, ``edited_text``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.

    Each text is shuffled once, into ranges of ids whose bounds are fixed beforehand from the
    ids alone. The first document of a range also goes to the range before it."""
    spark = docs.sparkSession
    key = F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63)))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = docs.select(key.alias("key"))
    bounds = keys.agg(F.percentile_approx("key", [i / n for i in range(1, n)] or [0.5])).first()[0] or []
    bounds = np.unique(np.array(bounds, np.int64))

    @F.pandas_udf("int")
    def range_of(k: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, k).astype("int32"))

    firsts = {r["range"]: r["first"] for r in keys.groupBy(range_of("key").alias("range")).agg(F.min("key").alias("first")).collect()}
    used = sorted(firsts)
    sent_back = {firsts[r]: used[i - 1] for i, r in enumerate(used)}

    @F.pandas_udf("int")
    def range_before(k: pd.Series) -> pd.Series:
        return k.map(sent_back).fillna(-1).astype("int32")

    def place(where, ahead):
        return F.struct(where.alias("range"), F.lit(ahead).alias("ahead"))

    rows = docs.select(F.col(doc_id).alias("doc_id"), key.alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("own", range_of("key")).withColumn("back", range_before("key"))
    places = F.when(F.col("back") < 0, F.array(place(F.col("own"), False))).otherwise(
        F.array(place(F.col("own"), False), place(F.col("back"), True)))
    rows = rows.withColumn("tie", F.xxhash64("text")).withColumn("at", F.explode(places))
    rows = rows.select("doc_id", "text", "at.ahead", "at.range", "key", "tie").repartitionById(len(bounds) + 1, "range")

    def compared(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for part in parts:
            out = []
            for i in range(len(part)):
                doc, body, ahead = (c[i].as_py() for c in part.columns[:3])
                own = fingerprint(body)
                if last:
                    changed = edited(last[1], body)
                    new = fingerprint(changed)
                    out.append((last[0], len(last[1]), changed, last[2], new, likeness(last[2], new), likeness(last[2], own)))
                last = None if ahead else (doc, body, own)
                if len(out) == 500 or i == len(part) - 1 and out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), fields)], schema=fields)
                    out = []

    schema = docs.select(F.col(doc_id).alias("doc_id"), *(F.lit(None).cast(kind).alias(name) for name, kind in (
        ("n_chars", "long"), ("edited_text", "string"), ("fingerprint", "string"), ("edited_fingerprint", "string"),
        ("near_edited", "double"), ("near_next", "double")))).schema
    fields = to_arrow_schema(schema)
    return rows.sortWithinPartitions("ahead", "key", "tie").mapInArrow(compared, schema)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree fingerprints of all documents and of their edited texts, with their likeness."""
    return compared_with_next(documents(spark, data_dir)).select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        "near_edited", "near_next")
