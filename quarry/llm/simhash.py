"""Near copies by SimHash fingerprints, searched with a pigeonring filter.

A document's fingerprint has 64 bits; two documents are linked when their fingerprints
differ in at most ``max_bits`` bits, and documents that links connect form one group.

**Filter.** Cut the 64 bits into ``max_bits + 1`` segments on a ring. If two fingerprints
differ in at most ``max_bits`` bits, then from some segment on, each chain of consecutive
segments stays within its share of the budget: the first segment has no difference, the
first two have at most one, the first three at most two, and so on. So the pair agrees on
one segment and on at least one half of the next. These bits are the bucket key; within a
bucket, pairs that break the budget of the two-segment chain are pruned before all 64 bits
are compared.

**Scale.** Equal fingerprints are one node, however many documents share it. A bucket emits
a spanning forest of its links, never all pairs. Buckets above ``max_bucket`` fingerprints
are not compared in one task: their members are matched through the fingerprints one and two
bit flips away, with work in proportion to the members, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import documents, split_words, written
from quarry.llm.components import connected_components
from quarry.operators.joins import broadcast_if_small

SHINGLE_WORDS = 3
MAX_BITS = 3
MAX_BUCKET = 20_000
#: Ids and text hashes of copies take some 80 bytes each when they are broadcast.
MAX_BROADCAST = 1_000_000
SEED = 42
#: For each byte value, which of its eight bits are set.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = split_words(text)
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _BITS for i in range(8)])
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(the other columns of ``docs``, ``fingerprint`` as a signed long); the text column goes."""
    rest = [c for c in docs.columns if c not in (text, "fingerprint")]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in part.column(0)), np.uint64, len(part))
            yield pa.RecordBatch.from_arrays(
                [*part.columns[1:], pa.array(prints.view(np.int64))], [*rest, "fingerprint"])

    schema = docs.select(*rest, F.lit(0).cast("long").alias("fingerprint")).schema
    return docs.select(text, *rest).mapInArrow(batches, schema)


def _segments(max_bits: int) -> list[tuple[int, int]]:
    edges = [round(i * 64 / (max_bits + 1)) for i in range(max_bits + 2)]
    return list(zip(edges, edges[1:]))


def _mask(start: int, end: int) -> int:
    return (1 << end) - (1 << start)


def _chains(max_bits: int) -> list[tuple[int, int]]:
    """For each bucket table: the mask of its key, and of the two-segment chain behind it."""
    ring, out = _segments(max_bits), []
    for i, (start, end) in enumerate(ring):
        after, until = ring[(i + 1) % len(ring)]
        middle = (after + until) // 2
        for half in ((after, middle), (middle, until)):
            out.append((_mask(start, end) | _mask(*half), _mask(start, end) | _mask(after, until)))
    return out


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def bucket_forest(prints: np.ndarray, chain: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that span the groups among the fingerprints of one bucket."""
    left, chain = prints, np.uint64(chain)
    one, other = [], []
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            x = reached.pop()
            apart = left ^ x
            near = np.flatnonzero(np.bitwise_count(apart & chain) <= 1)
            near = near[np.bitwise_count(apart[near]) <= max_bits]
            if len(near):
                found = left[near]
                one.append(np.full(len(found), x))
                other.append(found)
                reached.extend(found)
                left = np.delete(left, near)
    empty = np.empty(0, np.uint64)
    return np.concatenate([empty, *one]), np.concatenate([empty, *other])


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints at most ``max_bits`` bits apart.

    ``prints`` has one distinct ``fingerprint`` a row. Not every near pair has a row, but any
    two such fingerprints are connected through rows, and each row is such a pair."""
    if not 1 <= max_bits <= 3:
        raise ValueError("max_bits must be 1, 2 or 3")
    chains = _chains(max_bits)
    keys = F.array(*(F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(_signed(key))).alias("key"))
                     for i, (key, _) in enumerate(chains)))
    buckets = prints.select(F.explode(keys).alias("k"), "fingerprint").select("k.table", "k.key", "fingerprint")

    def links(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(a, b):
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), b], ["a", "b"])

        def closed(table, members):
            a, b = bucket_forest(members, chains[table][1], max_bits)
            return out(a, pa.array(b.view(np.int64)))

        def too_large(members):
            return out(members, pa.nulls(len(members), pa.int64()))

        held, at, large = np.empty(0, np.uint64), None, False
        for part in parts:
            if not len(part):
                continue
            table, key, own = (c.to_numpy(zero_copy_only=False) for c in part.columns)
            own = own.view(np.uint64)
            starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (table[1:] != table[:-1])])
            ends = np.r_[starts[1:], len(own)]
            # Buckets of one fingerprint have no link; the last bucket may go on in the next batch.
            for j in np.flatnonzero((ends - starts > 1) | (starts == 0) | (ends == len(own))):
                here, members = (int(table[starts[j]]), int(key[starts[j]])), own[starts[j]:ends[j]]
                if here != at:
                    if not large and len(held) > 1:
                        yield closed(at[0], held)
                    held, at, large = np.empty(0, np.uint64), here, False
                if large:
                    yield too_large(members)
                    continue
                held = np.concatenate([held, members])
                if len(held) > max_bucket:
                    yield too_large(held)
                    held, large = held[:0], True
        if at and not large and len(held) > 1:
            yield closed(at[0], held)

    found = written(buckets.repartition("table", "key").sortWithinPartitions("table", "key")
                    .mapInArrow(links, "a long, b long"), "fingerprint_links")
    crowded = found.where("b is null").select(F.col("a").alias("fingerprint")).distinct()
    close = found.where("b is not null")
    return close if crowded.isEmpty() else close.union(_links_by_flips(crowded, max_bits))


def _links_by_flips(prints: DataFrame, max_bits: int) -> DataFrame:
    """The links among ``prints`` through common neighbours instead of pairs.

    Fingerprints one flip or less away from a value are at most two bits apart; those two
    flips away are at most three bits from them. So all may be linked to the smallest of the
    first kind, which gives each fingerprint a fixed number of rows."""
    ones = [1 << i for i in range(64)]
    twos = [a | b for i, a in enumerate(ones) for b in ones[:i]]
    near, far = [0] + (ones if max_bits > 1 else []), {1: ones, 2: ones, 3: ones + twos}[max_bits]

    def flipped(masks):
        flips = F.array(*(F.lit(_signed(m)) for m in masks))
        return prints.select(F.col("fingerprint").alias("b"), F.explode(flips).alias("m")).select(
            "b", F.col("b").bitwiseXOR(F.col("m")).alias("value"))

    centres = flipped(near).groupBy("value").agg(F.min("b").alias("a"))
    return flipped(far).join(centres, "value").where("a <> b").select("a", "b").distinct()


def _grouped(docs: DataFrame, doc_id: str, text: str, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
             max_bucket: int = MAX_BUCKET) -> DataFrame:
    """Each row's ``doc_id``, ``text_hash``, ``fingerprint``, ``component`` and ``component_id``."""
    own = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    own = written(with_fingerprint(own, "text", shingle_words), "fingerprints")
    prints = own.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(fingerprint_links(prints.select("fingerprint"), max_bits, max_bucket))
    labelled = prints.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    firsts = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = written(labelled.join(firsts, "component").select("fingerprint", "component", "component_id"), "fingerprint_groups")
    return own.join(labels, "fingerprint")


def near_copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                     max_bucket: int = MAX_BUCKET) -> DataFrame:
    """The group of near copies each document belongs to.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (signed long) and
    ``component_id``, the smallest id in the group, its own included. Missing and empty texts
    have fingerprint zero and are linked like any other; missing ids are passed over for the
    smallest (null where a group has no other); repeated rows are in the same group."""
    return _grouped(docs, doc_id, text, shingle_words, max_bits, max_bucket).select("doc_id", "fingerprint", "component_id")


def _rows_to_judge(groups: DataFrame) -> DataFrame:
    """(``_id``, ``_hash``, ``_again``) of the rows that aren't simply kept.

    ``_again`` marks the kept row of a group if it is repeated; the others are to be dropped."""
    later = groups.where("not (doc_id <=> component_id)").select("doc_id", "text_hash").distinct()
    first = groups.where("doc_id <=> component_id").groupBy("component", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("rows"))
    first = written(first, "first_rows")
    # Only rows of one group that share an id, or have none, compete for its place.
    best = first.groupBy("component").agg(F.min("text_hash").alias("best"), F.count(F.lit(1)).alias("rivals")).where("rivals > 1")
    losers = first.join(best, "component").where("text_hash <> best").select("doc_id", "text_hash")
    again = first.where("rows > 1").join(losers, first["doc_id"].eqNullSafe(losers["doc_id"]) & (first["text_hash"] == losers["text_hash"]), "left_anti")
    dropped = later.union(losers).withColumn("_again", F.lit(False))
    return dropped.union(again.select("doc_id", "text_hash", F.lit(True))).toDF("_id", "_hash", "_again")


def without_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        max_broadcast: int = MAX_BROADCAST, **options) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Of a group's rows that share this id, the one with the smallest text hash stays. Documents of
    different groups stay even if they share an id or have none. Columns and texts are unchanged.
    Up to ``max_broadcast`` ids of copies go to the documents; more are joined to them, which
    shuffles each text once."""
    judged = written(_rows_to_judge(_grouped(docs, doc_id, text, **options)), "judged_rows")
    judged = broadcast_if_small(judged, max_broadcast)
    same = docs[doc_id].eqNullSafe(judged["_id"]) & (F.xxhash64(docs[text]) == judged["_hash"])
    once = docs.join(judged, same, "left_anti")
    again = judged.where("_again")
    if again.isEmpty():
        return once
    return once.union(docs.join(again, same, "left_semi").dropDuplicates([doc_id, text]))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-copy group of every document."""
    groups = near_copy_groups(documents(spark, data_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
