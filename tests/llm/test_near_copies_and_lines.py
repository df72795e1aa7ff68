import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from quarry.llm import line_dedup, simhash
from quarry.llm.components import connected_components
from quarry.llm.perfect_hash import PerfectHash


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n\t ", "One", "One two", "a b c", "É é A b c D e f g", "x " * 5000])
def test_fingerprint_equals_the_plain_count(text):
    assert simhash.fingerprint(text) == _plain_fingerprint(text)


def _groups(values, max_bits=3):
    parent = {v: v for v in values}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= max_bits:
                parent[root(a)] = root(b)
    return {frozenset(v for v in values if root(v) == root(x)) for x in values}


@pytest.mark.parametrize("max_bucket", [20_000, 4])
def test_links_connect_all_near_fingerprints(spark, max_bucket):
    rng = random.Random(7)
    values = set()
    for _ in range(40):
        x = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 12])):
            values.add(x)
            for _ in range(rng.randint(1, 4)):
                x ^= 1 << rng.randrange(64)
    df = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fingerprint long")
    found = simhash.fingerprint_links(df, max_bucket=max_bucket)
    pairs = [(r["a"] % (1 << 64), r["b"] % (1 << 64)) for r in found.collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in pairs)
    labels = {r["node"] % (1 << 64): r["component"] for r in connected_components(found).collect()}
    got = {frozenset(v for v in values if labels.get(v, v) == labels.get(x, x)) for x in values}
    assert got == _groups(sorted(values))


def test_components_of_a_long_path(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    links = links.union(spark.createDataFrame([(900, 901), (901, 901)], "a long, b long"))
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(301)} | {900: 900, 901: 900}
    assert connected_components(links.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"word{i}" for i in range(400))
    rows = [(5, long, "x"), (3, long + " end", "y"), (9, "something else entirely here", "z"), (3, long + " end", "y"),
            (None, "", "n"), (7, None, "m"), (8, "SOMETHING else\nentirely here", "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    groups = {(r["doc_id"], r["component_id"]) for r in simhash.near_copy_groups(docs).collect()}
    assert groups == {(5, 3), (3, 3), (9, 8), (8, 8), (None, 7), (7, 7)}
    kept = simhash.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], r["fingerprint"]) for r in kept.collect()) == [(3, "y"), (7, "m"), (8, "q")]
    assert simhash.near_copy_groups(docs.limit(0)).count() == 0


def test_different_documents_that_share_an_id_stay(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(50)) for w in ("sun", "moon", "star"))
    rows = [(1, one), (1, two), (1, two), (None, three), (None, "quite another text"), (2, one), (None, two)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for max_broadcast in (1000, 0):
        kept = simhash.without_near_copies(docs, max_broadcast=max_broadcast).collect()
        assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted([(1, one), (1, two), (0, three), (0, "quite another text")])


def test_perfect_hash_gives_each_key_its_own_place():
    rng = np.random.default_rng(1)
    h1, h2 = rng.integers(0, 50, 20_000).astype(np.uint64), np.arange(20_000, dtype=np.uint64)
    assert sorted(PerfectHash(h1, h2)(h1, h2)) == list(range(20_000))
    assert PerfectHash(h1[:0], h2[:0])(h1[:3], h2[:3]).tolist() == [-1] * 3


@pytest.mark.parametrize("max_indexed", [1000, 0])
def test_repeated_lines_stay_in_the_last_document(spark, max_indexed):
    shared, short = "This line is shared by many documents", "short line"
    rows = [(1, f"{shared}\nown one\n{short}", "a"), (2, f"  {shared.upper()}\t\n{short}\n{shared}", "b"), (3, f"{short}\n{shared}", "c"),
            (4, None, "d"), (5, "", "e"), (3, f"{short}\n{shared}", "c"), (None, "only here, and long enough\n\n", "f"),
            (6, "é" * 19, "g"), (7, "é" * 19, "g"), (8, "é" * 19, "g"), (1, "twice in one document only\ntwice in one document only", "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines string")
    out = line_dedup.without_repeated_lines(docs, max_indexed=max_indexed)
    got = sorted(((r["doc_id"] or 0, r["text"], r["n_lines"], r["n_dropped"]) for r in out.collect()))
    kept = {1: f"own one\n{short}", 2: short, 3: f"{short}\n{shared}"}
    want = [(i or 0, kept.get(i, text or "") if "twice" not in (text or "") else text, (text or "").count("\n") + 1,
             {1: 1, 2: 2}.get(i, 0) if "twice" not in (text or "") else 0) for i, text, _ in rows]
    assert got == sorted(want)
    assert line_dedup.without_repeated_lines(docs.limit(0), max_indexed=max_indexed).count() == 0


def test_line_dedup_query_equals_a_plain_pass(spark, odd_dir):
    docs = {r["doc_id"]: (r["text"] or "").split("\n") for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    holders = {}
    for i, lines in docs.items():
        for line in lines:
            holders.setdefault(_lower(line.strip(" \t\n\v\f\r")), set()).add(i)
    last = {k: max(v) for k, v in holders.items() if len(k) >= 20 and len(v) >= 3}
    for r in line_dedup.document_line_dedup(spark, odd_dir).collect():
        lines = docs[r["doc_id"]]
        kept = [x for x in lines if last.get(_lower(x.strip(" \t\n\v\f\r")), r["doc_id"]) == r["doc_id"]]
        assert (r["n_lines"], r["n_dropped"]) == (len(lines), len(lines) - len(kept))
        assert r["kept_sha256"] == hashlib.sha256("\n".join(kept).encode()).hexdigest()
