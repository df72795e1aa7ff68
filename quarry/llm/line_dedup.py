"""Lines that many documents share are dropped from all but one of them.

A line's key is the line without outer ASCII white space, its ASCII letters lower-cased. Keys
of at least ``min_chars`` characters that stand in at least ``min_docs`` documents keep their
lines only in the document with the largest id.

The keys to drop are counted once (a hash per line, deduplicated per document). They are then
split into shards by hash, and each shard becomes a minimal perfect hash with arrays of
fingerprints, document counts and keeping documents. Documents probe these arrays as they are
read: no line is joined and no text is shuffled. An index of more than ``max_indexed`` keys
is not broadcast; the keys to drop are then joined to the documents by id, with equal results.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import documents, written
from quarry.llm.perfect_hash import PerfectHash

MIN_CHARS = 20
MIN_DOCS = 3
#: A key takes about 21 bytes in the arrays, so this many take some 210 MB.
MAX_INDEXED = 10_000_000
SHARD_KEYS = 500_000
SPACES = b" \t\n\v\f\r"
#: Stands for a missing document id, which counts as the smallest.
NO_ID = -(1 << 63)


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The key of a UTF-8 line, or None if it is too short to count."""
    key = line.strip(SPACES).lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return key


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), ">u8").astype(np.uint64).reshape(-1, 2)


def _document_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(``h1``, ``h2``, ``doc``): each document's distinct keys, hashed."""

    def lines(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for start in range(0, len(part), 500):
                some, keys, counts = part.slice(start, 500), [], []
                for text in some.column(1):
                    own = {line_key(x, min_chars) for x in (text.as_py() or "").encode().split(b"\n")} - {None}
                    keys += own
                    counts.append(len(own))
                h = _hashes(keys).view(np.int64)
                ids = np.repeat(some.column(0).to_numpy(zero_copy_only=False), counts)
                yield pa.RecordBatch.from_arrays([pa.array(h[:, 0]), pa.array(h[:, 1]), pa.array(ids)], ["h1", "h2", "doc"])

    return docs.select("_doc", "_text").mapInArrow(lines, "h1 long, h2 long, doc long")


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """(``h1``, ``h2``, ``n_docs``, ``keeper``) of the keys that stand in enough documents."""
    once = _document_lines(docs, min_chars).distinct()
    return once.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc").alias("keeper")).where(
        F.col("n_docs") >= min_docs)


class LineIndex:
    """The shards' perfect hashes and arrays, probed with line hashes."""

    def __init__(self, shards: dict[int, bytes], n_shards: int):
        self.n_shards, self.shards = n_shards, {k: pickle.loads(v) for k, v in shards.items()}

    @staticmethod
    def shard(keys: pd.DataFrame) -> pd.DataFrame:
        h1, h2 = keys.h1.to_numpy().view(np.uint64), keys.h2.to_numpy().view(np.uint64)
        places = PerfectHash(h1, h2)
        order = np.argsort(places(h1, h2))
        arrays = h2[order], keys.n_docs.to_numpy(np.int32)[order], keys.keeper.to_numpy()[order]
        return pd.DataFrame({"shard": [int(keys.shard.iloc[0])], "index": [pickle.dumps((places, *arrays))]})

    def keepers(self, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each hash: whether its key is indexed, and the document that keeps it."""
        known, keeper = np.zeros(len(h), bool), np.zeros(len(h), np.int64)
        shard = h[:, 0] % np.uint64(self.n_shards)
        for k, (places, prints, _, keeps) in self.shards.items():
            own = np.flatnonzero(shard == k)
            at = places(h[own, 0], h[own, 1])
            hit = (at >= 0) & (prints[at] == h[own, 1])
            known[own[hit]], keeper[own[hit]] = True, keeps[at[hit]]
        return known, keeper


def _line_index(repeated: DataFrame, n_keys: int) -> LineIndex:
    n_shards = max(1, -(-n_keys // SHARD_KEYS))
    # pmod over the unsigned value: the high half and the low half, each below 2^32.
    shard = F.expr(f"pmod(shiftrightunsigned(h1, 32) * {(1 << 32) % n_shards} + (h1 & 4294967295), {n_shards})")
    shards = repeated.withColumn("shard", shard.cast("long")).groupBy("shard").applyInPandas(
        LineIndex.shard, "shard long, index binary")
    return LineIndex({r["shard"]: bytes(r["index"]) for r in shards.toLocalIterator()}, n_shards)


def without_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS,
                           min_docs: int = MIN_DOCS, max_indexed: int = MAX_INDEXED,
                           counts: tuple[str, str] = ("n_lines", "n_dropped")) -> DataFrame:
    """``docs`` with the repeated lines gone from ``text``, plus how many there were and how many went.

    Rows with the same id count as one document. A missing text is one empty line; a document
    that loses all lines keeps an empty text. A missing id counts as the smallest. Columns of
    ``docs`` named like the two ``counts`` are replaced."""
    rest = [c for c in docs.columns if c not in (text, *counts)]
    own = F.struct(*rest).alias("_own")
    keyed = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("_doc"), F.col(text).alias("_text"), own)
    repeated = written(repeated_lines(keyed, min_chars, min_docs), "repeated_lines")
    n_keys = repeated.count()
    indexed = n_keys <= max_indexed
    if indexed:
        index = docs.sparkSession.sparkContext.broadcast(_line_index(repeated, n_keys))
        keyed = keyed.withColumn("_drop", F.lit(None).cast("array<binary>"))
    else:
        drops = _document_lines(keyed, min_chars).join(repeated, ["h1", "h2"]).where("doc <> keeper").groupBy("doc").agg(
            F.collect_set(F.unhex(F.concat(*(F.lpad(F.hex(h), 16, "0") for h in ("h1", "h2"))))).alias("_drop"))
        keyed = keyed.join(drops.withColumnRenamed("doc", "_doc"), "_doc", "left")
    keyed = keyed.select("_doc", "_text", "_drop", "_own")

    def kept(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for start in range(0, len(part), 500):
                some = part.slice(start, 500)
                texts = [(t.as_py() or "").encode().split(b"\n") for t in some.column(1)]
                keys = [[line_key(x, min_chars) for x in lines] for lines in texts]
                flat = _hashes([k for own in keys for k in own if k is not None])
                if indexed:
                    known, keeper = index.value.keepers(flat)
                    owners = np.repeat(some.column(0).to_numpy(), [sum(k is not None for k in own) for own in keys])
                    drop = iter((known & (keeper != owners)).tolist())
                else:
                    sets = (set(d.as_py() or ()) for d in some.column(2))
                    drop = iter([xxhash.xxh3_128_digest(k) in s for own, s in zip(keys, sets) for k in own if k is not None])
                out = [[x for x, k in zip(lines, own) if k is None or not next(drop)] for lines, own in zip(texts, keys)]
                n = [len(x) for x in texts]
                yield pa.RecordBatch.from_arrays(
                    [some.column(3), pa.array([b"\n".join(x).decode() for x in out], pa.string()), pa.array(n, pa.int64()),
                     pa.array([a - len(x) for a, x in zip(n, out)], pa.int64())], ["_own", "_text", "_lines", "_dropped"])

    whole = keyed.select("_own", F.col("_text").cast("string"), *(F.lit(0).cast("long").alias(c) for c in ("_lines", "_dropped")))
    out = keyed.mapInArrow(kept, whole.schema)
    columns = (F.col("_text" if c == text else f"_own.`{c}`").alias(c) for c in docs.columns if c == text or c in rest)
    return out.select(*columns, *(F.col(c).alias(name) for c, name in zip(("_lines", "_dropped"), counts)))


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before, lines dropped and the SHA-256 of what stays, for every document."""
    docs = without_repeated_lines(documents(spark, data_dir).select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
