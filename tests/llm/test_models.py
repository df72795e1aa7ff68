import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import language_model, pii, toxicity
from quarry.llm.context_tree import ContextTree, byte_keys


def test_tree_probabilities_sum_to_one():
    data = b"\n\n\nabracadabra abracadabra\n"
    keys, n = np.unique(byte_keys(data, 3), return_counts=True)
    tree = ContextTree(keys, n, 3)
    for context in (b"abr", b"zzz", b"\n\n\n"):
        every = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        assert (10 ** tree.log10_probability(every)).sum() == pytest.approx(1, abs=1e-6)
    empty = ContextTree(keys[:0], n[:0], 3)
    assert empty.log10_probability(keys) == pytest.approx(np.full(len(keys), -math.log10(256)))


def test_scores_and_baseline(spark):
    train = [(i, "the cat sat on the mat and The dog ran") for i in range(30)]
    rows = [*train, (100, "the dog sat on the mat"), (101, "zqx jjkv wwpf"), (102, None), (102, None), (None, "the cat")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for frequent in (200_000, 2):
        got = language_model.scored(docs, F.col("doc_id") < 100, frequent_words=frequent).collect()
        assert len(got) == len(rows)
        counts = Counter(w for _, t in train for w in [*t.lower().split(), "\n"])
        n, v = sum(counts.values()), len(counts)
        texts = dict(rows)
        for r in got:
            words = [*(texts[r["doc_id"]] or "").lower().split(), "\n"]
            assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), n)
            assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words))
        by_id = {r["doc_id"]: r for r in got}
        assert by_id[100]["bits_per_byte"] < 2 < 5 < by_id[101]["bits_per_byte"]
    nothing = language_model.scored(docs, F.lit(False)).collect()
    assert all(r["n_known"] == 0 and r["train_tokens"] == 0 for r in nothing)


@pytest.mark.parametrize("depth, frequent", [(5, 10**6), (5, 40), (5, 0), (2, 40), (0, 0)])
def test_scores_use_all_contexts_however_many(spark, depth, frequent):
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(["the", "cat", "sat", "mat", "éa", f"w{i}"], 30)) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    keys = [byte_keys(b"\n" * depth + t.encode() + b"\n", depth) for t in texts]
    tree = ContextTree(*np.unique(np.concatenate(keys[:30]), return_counts=True), depth)
    got = language_model.scored(docs, F.col("doc_id") < 30, depth=depth, frequent_contexts=frequent).collect()
    assert {r["doc_id"]: r["score"] for r in got} == pytest.approx({i: tree.log10_probability(k).sum() for i, k in enumerate(keys)}, rel=1e-5)


@pytest.fixture
def mid_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_held_out_texts_score_above_the_baseline(spark):
    out = language_model.document_scores(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert out[0] > out[1]


def test_toxicity_of_held_out_documents(spark, mid_dir):
    scores = {r["doc_id"]: r for r in toxicity.document_toxicity(spark, mid_dir).collect()}
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{mid_dir}/labels.parquet").collect()}
    held = [i for i in labels if zlib.crc32(str(i).encode()) % 5 == 0 and i in scores]
    assert all(scores[i]["held_out"] for i in held)
    assert np.mean([scores[i]["predicted"] == labels[i] for i in held]) >= 0.9
    assert all(0 <= r["score"] <= 1 for r in scores.values())


def test_toxicity_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "x " * 9000, None), (3, "x", None)], "doc_id long, text string, toxicity string")
    models = toxicity.fit(spark.createDataFrame([], "text string, toxic int"))
    out = toxicity.with_toxicity(docs, models).collect()
    assert len(out) == 4 and all(r["toxicity"] < 0.5 for r in out)


def test_copies_leave_room_for_other_labelled_texts(spark):
    rows = [(f"{'awful nasty' if i % 2 else 'kind gentle'} words number {i}", i % 2) for i in range(60)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    first = labelled.orderBy(F.xxhash64("text")).limit(1)
    crowded = labelled.union(first.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(100)))).drop("n"))
    docs = spark.createDataFrame([("nasty awful",), ("gentle kind",)], "text string")
    even, got = ([r["toxicity"] for r in toxicity.with_toxicity(docs, toxicity.fit(x, max_training=60)).collect()] for x in (labelled, crowded))
    assert got == pytest.approx(even) and got[0] > 0.5 > got[1]


# The addresses and numbers below are made up for the test.
def test_patterns():
    text = "write to jo.doe+x@mail.example.org or 10.0.0.255, not 10.0.0.256; card 4539 5787 6362 1486, call +1 (487) 555-7209."
    assert [text[a:b] for a, _, b in pii.patterns(text)] == [
        "jo.doe+x@mail.example.org", "10.0.0.255", "4539 5787 6362 1486", "+1 (487) 555-7209"]
    assert pii.patterns("a" * 200_000 + "1" * 200_000) == [] == pii.patterns("")


def test_field_labels_later_mentions_alike(spark):
    rows = [(i, f"call +1 (48{i % 10}) 555-72{i:02d} or a{i}@mail.example.com, card 4539578763621486, seen 10.0.0.{i} in 20{i:02d} by {i} people")
            for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    field = pii.fit(docs)
    odd = spark.createDataFrame([(1, "at +1 (487) 555-7209, later (487) 555-7209"), (2, None), (3, "in 1999 there were 35")], "doc_id long, text string")
    out = {r["doc_id"]: r for r in pii.with_personal_data(odd, field).collect()}
    assert [tuple(s) for s in out[1]["base_spans"]] == [(3, "phone", 20)]
    assert (28, "phone", 42) in [tuple(s) for s in out[1]["spans"]]
    assert out[2]["spans"] == [] == out[3]["spans"]
    assert pii.with_personal_data(odd.limit(0), pii.fit(docs.limit(0))).count() == 0
