"""Scoring texts with a byte model by context-tree weighting, beside a word-count baseline.

Texts are read as their words, ASCII letters lower-cased, with one space between them and one
end mark. The tree (see ``context_tree``) gives the probability of each byte from up to
``depth`` bytes before it; a text's score is the log10 of their product, and divided by its
bytes it is the code length. The baseline is a smoothed count of whole words.

**Scale.** One pass counts byte contexts and words, per task first. The tree is never in one
place: contexts that end in the same ``NEAR`` bytes make a subtree, which one task builds, and
only shorter contexts, whose number is bounded whatever the corpus, are sent to all tasks. So
every text is scored with all contexts up to ``depth``. Each byte in context gets its
probability once. Those of the most frequent ones, and the counts of the ``frequent_words`` most
frequent words, are sent to the executors; the rest are joined. This also leaves no hot key in
these joins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import documents, split_words, written
from quarry.llm.context_tree import ContextTree, KeyScores, byte_keys

DEPTH = 5
NEAR = 3
FREQUENT_CONTEXTS = 3_000_000
FREQUENT_WORDS = 200_000
END = b"\n"
_PIECE = 1 << 20


def _byte_pieces(words: list[bytes], depth: int) -> Iterator[bytes]:
    """The text's bytes in pieces of bounded size, each behind its ``depth`` bytes of context."""
    data = END * depth + b" ".join(words) + END
    for start in range(0, len(data) - depth, _PIECE):
        yield data[start:start + _PIECE + depth]


def _context_scores(tokens: list[list[bytes]], scores: KeyScores, depth: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each text's summed scores, and its keys that have none; many short texts are looked up together."""
    out, rare, held, owners, size = np.zeros(len(tokens)), [[] for _ in tokens], [], [], 0

    def look_up():
        keys, ends = np.concatenate(held), np.cumsum([*map(len, held)])
        found = scores(keys)
        missing = np.flatnonzero(np.isnan(found))
        if len(missing):
            found[missing] = 0
            for owner, own in zip(owners, np.split(keys[missing], np.searchsorted(missing, ends[:-1]))):
                rare[owner].append(own)
        np.add.at(out, owners, np.add.reduceat(found, np.r_[0, ends[:-1]]))
        held.clear()
        owners.clear()

    for i, own in enumerate(tokens):
        for piece in _byte_pieces(own[:-1], depth):
            held.append(byte_keys(piece, depth))
            owners.append(i)
            size += len(held[-1])
            if size >= _PIECE:
                look_up()
                size = 0
    if held:
        look_up()
    return out, [np.concatenate(x) if x else np.zeros(0, np.uint64) for x in rare]


def _counts(docs: DataFrame, depth: int) -> DataFrame:
    """(``kind``, ``key``, ``n``, ``uses``): bytes in context (0) and hashed words (1).

    ``n`` counts them in the training texts, and ``uses`` the bytes in context in all texts."""

    def tables(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(kind, keys, n, uses):
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(keys), kind, np.int8)), pa.array(keys.view(np.int64)), pa.array(n), pa.array(uses)],
                ["kind", "key", "n", "uses"])

        def summed(tables):
            keys, *sums = (np.concatenate(x) for x in zip(*tables))
            order = np.argsort(keys)
            keys = keys[order]
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            return keys[starts], *(np.add.reduceat(x[order], starts) for x in sums)

        def context_table():
            for training, own in held.items():
                if own:
                    keys, n = np.unique(np.concatenate(own), return_counts=True)
                    contexts.append((keys, n * training, n))
                    own.clear()
            return summed(contexts)

        def word_table():
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
            n = np.fromiter(words.values(), np.int64, len(words))
            return out(1, hashes, n, n)

        words, contexts, held, size = Counter(), [], {True: [], False: []}, 0
        for part in parts:
            for text, training in zip(part.column(0), part.column(1).to_pylist()):
                own = split_words(text.as_py())
                if training:
                    words.update(own)
                    words[END] += 1
                for piece in _byte_pieces(own, depth):
                    held[training].append(byte_keys(piece, depth))
                    size += len(piece) - depth
                if size > 4 * _PIECE:
                    contexts, size = [context_table()], 0
                    if len(contexts[0][0]) > 2_000_000:
                        yield out(0, *contexts.pop())
                if len(words) > 500_000:
                    yield word_table()
                    words.clear()
        if size or contexts:
            yield out(0, *context_table())
        if words:
            yield word_table()

    counted = docs.select("text", "training").mapInArrow(tables, "kind byte, key long, n long, uses long")
    return counted.groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))


def _subtrees(parts: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of rows sorted by the first one, in pieces that never part equal values of it."""
    held, size = [], 0
    for part in parts:
        rows = [c.to_numpy() for c in part.columns]
        if size >= _PIECE // 2:
            same = int(np.searchsorted(rows[0], held[-1][0][-1], "right"))
            held.append([c[:same] for c in rows])
            rows = [c[same:] for c in rows]
            if len(rows[0]):
                yield [np.concatenate(c) for c in zip(*held)]
                held, size = [], 0
        if len(rows[0]):
            held.append(rows)
            size += len(rows[0])
    if held:
        yield [np.concatenate(c) for c in zip(*held)]


def _probabilities(contexts: DataFrame, depth: int) -> DataFrame:
    """(``key``, ``uses``, ``score``): the tree's log10 probability of each byte in context."""
    near = min(NEAR, depth)

    def ending(n_bits: int):
        return F.lit((1 << n_bits) - 1).cast("long")

    placed = contexts.select(F.shiftrightunsigned("key", 8).bitwiseAND(ending(8 * near)).alias("near"), "key", "n", "uses")
    placed = placed.repartition("near").sortWithinPartitions("near")

    def subtree(keys, n, shorter=None):
        return ContextTree(keys.view(np.uint64)[n > 0], n[n > 0], depth, shorter, near)

    def totals(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, keys, n, _ in _subtrees(parts):
            for j, (nodes, total) in enumerate(subtree(keys, n).behind):
                nodes, back = np.unique(nodes & np.uint64((1 << 8 * (near - 1) + j) - 1), return_inverse=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(nodes), j, np.int8)), pa.array(nodes.view(np.int64)),
                                                  pa.array(np.bincount(back, total, len(nodes)))], ["bit", "node", "total"])

    levels = []
    if near:
        sums = placed.mapInArrow(totals, "bit byte, node long, total double").groupBy("bit", "node").agg(F.sum("total").alias("total")).toArrow()
        bit, node, total = (sums[c].to_numpy() for c in sums.column_names)
        short = contexts.where("n > 0").groupBy(F.col("key").bitwiseAND(ending(8 * near)).alias("key")).agg(F.sum("n").alias("n")).toArrow()
        levels = ContextTree(short["key"].to_numpy().view(np.uint64), short["n"].to_numpy(), near - 1,
                             behind=[(node[bit == j].view(np.uint64), total[bit == j]) for j in range(8)]).levels
    shorter = contexts.sparkSession.sparkContext.broadcast(levels)

    def scores(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, keys, n, uses in _subtrees(parts):
            found = subtree(keys, n, shorter.value).log10_probability(keys.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(uses), pa.array(found)], ["key", "uses", "score"])

    return placed.mapInArrow(scores, "key long, uses long, score double")


def _most_used(scores: DataFrame, limit: int) -> KeyScores:
    """The scores of the most used keys, at most ``limit``; keys of about equal use stay together."""
    use, least, n = F.floor(4 * F.log2("uses")), None, 0
    for row in sorted(scores.groupBy(use.alias("use")).count().collect(), reverse=True):  # at most 256 rows
        n += row["count"]
        if n > limit:
            break
        least = row["use"]
    top = scores.where(F.lit(False) if least is None else use >= least).select("key", "score").toArrow()
    return KeyScores(top["key"].to_numpy().view(np.uint64), top["score"].to_numpy())


def scored(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text", depth: int = DEPTH,
           frequent_contexts: int = FREQUENT_CONTEXTS, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Score every text with models learnt from the rows where ``training`` is true.

    One row per row of ``docs``: ``doc_id``, ``training``, ``n_tokens`` (words and the end),
    ``n_bytes``, ``n_known`` tokens seen in training, ``train_tokens``, ``base_score``, ``score``
    (both log10 probabilities) and ``bits_per_byte``, the tree's code length. A missing text is
    an empty one, which has an end only. Without training texts, all estimates are even."""
    spark = docs.sparkSession
    own = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(training, F.lit(False)).alias("training"), F.col(text).alias("text"))
    counts = written(_counts(own, depth), "corpus_counts")
    contexts = written(_probabilities(counts.where("kind = 0"), depth), "context_scores")
    most_used = spark.sparkContext.broadcast(_most_used(contexts, frequent_contexts))
    words = counts.where("kind = 1")
    n, v = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    # Ties at the end of the list are settled by the hash, so that both sides of the split agree.
    top = words.orderBy(F.desc("n"), "key").limit(frequent_words).select("key", "n").toArrow()
    order = np.argsort(top["key"].to_numpy().view(np.uint64))
    frequent = spark.sparkContext.broadcast((top["key"].to_numpy().view(np.uint64)[order], top["n"].to_numpy()[order]))
    whole = n + 0.5 * (v + 1)

    def lists(arrays):
        return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum([*map(len, arrays)])].astype(np.int32)), pa.array(np.concatenate(arrays)))

    def scores(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, (keys, often) = most_used.value, frequent.value
        for part in parts:
            for start in range(0, len(part), 500):
                some = part.slice(start, 500)
                tokens = [split_words(t.as_py()) + [END] for t in some.column(3)]
                bytes_of = [sum(map(len, t)) + max(0, len(t) - 2) for t in tokens]
                score, rare_contexts = _context_scores(tokens, model, depth)
                known, base, rare = [], [], []
                for t in tokens:
                    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, t), np.uint64, len(t))
                    at = np.minimum(np.searchsorted(keys, hashes), max(0, len(keys) - 1))
                    hit = keys[at] == hashes if len(keys) else np.zeros(len(t), bool)
                    known.append(int(hit.sum()))
                    base.append(float(np.log10((often[at[hit]] + 0.5) / whole).sum()))
                    rare.append(hashes[~hit].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [*some.columns[:3], pa.array([len(t) for t in tokens]), pa.array(bytes_of), pa.array(score, pa.float64()), pa.array(known),
                     pa.array(base), lists(rare), lists([x.view(np.int64) for x in rare_contexts])], names)

    numbered = own.select(F.monotonically_increasing_id().alias("row"), "doc_id", "training", "text")
    schema = numbered.select("row", "doc_id", "training", *(F.lit(None).cast(kind).alias(name) for name, kind in (
        ("n_tokens", "long"), ("n_bytes", "long"), ("score", "double"), ("frequent", "long"), ("frequent_score", "double"),
        ("rare", "array<long>"), ("rare_contexts", "array<long>")))).schema
    names = schema.names
    out = written(numbered.mapInArrow(scores, schema), "text_scores")
    rare = out.select("row", F.explode("rare").alias("key")).join(words.select("key", "n"), "key").select(
        "row", F.lit(1).alias("known"), F.log10((F.col("n") + 0.5) / whole).alias("known_score"), F.lit(0.0).alias("context_score"))
    rare = rare.union(out.select("row", F.explode("rare_contexts").alias("key")).join(contexts.select("key", "score"), "key").select(
        "row", F.lit(0), F.lit(0.0), "score"))
    rare = rare.groupBy("row").agg(*(F.sum(c).alias(c) for c in ("known", "known_score", "context_score")))
    unseen = F.size("rare") - F.coalesce("known", F.lit(0))
    base = F.col("frequent_score") + F.coalesce("known_score", F.lit(0.0)) + unseen * F.log10(F.lit(0.5 / whole))
    score = F.col("score") + F.coalesce("context_score", F.lit(0.0))
    return out.join(rare, "row", "left").select(
        "doc_id", "training", "n_tokens", "n_bytes", (F.col("frequent") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"), base.alias("base_score"), score.alias("score"),
        (-score / F.col("n_bytes") / F.log10(F.lit(2.0))).alias("bits_per_byte"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a fifth of them, chosen by a checksum of the id, is held out."""
    fold = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)), F.lit(0))
    return scored(documents(spark, data_dir), fold != 1).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
