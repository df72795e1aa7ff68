"""Periodic runs, spelling variants and byte-level BPE against plain versions."""

import os
import random

import pytest
import tiktoken

from quarry.llm import byte_bpe, periodic_runs, spelling

DOCS = "doc_id long, text string"


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i > start and i + q - start >= max(12, 2 * q):
                found.setdefault((start, i + q), q)
            i += i == start
    return sorted((start, end, q) for (start, end), q in found.items())


def repetitive_words(rng):
    letters, words = rng.choice("2 3 5 40".split()), []
    while len(words) < 250:
        unit = [rng.randrange(int(letters)) for _ in range(rng.randrange(1, rng.choice([3, 8, 60])))]
        if words and rng.random() < 0.3:
            unit = words[-rng.randrange(1, len(words) + 1):]
        words += (unit * 30)[:rng.randrange(len(unit), 6 * len(unit) + 30)]
    return [b"%d" % w for w in words[:rng.randrange(400)]]


def test_runs_equal_a_plain_search():
    rng = random.Random(5)
    fibonacci = [b"a"], [b"a", b"b"]
    while len(fibonacci[1]) < 300:
        fibonacci = fibonacci[1], fibonacci[1] + fibonacci[0]
    for _ in range(60):
        texts = [repetitive_words(rng) for _ in range(5)] + [fibonacci[1], [], [b"once"]]
        for words, runs in zip(texts, periodic_runs.text_runs(texts)):
            assert [tuple(r) for r in runs.tolist()] == plain_runs(words)


def test_runs_of_odd_rows(spark):
    rows = [(1, "x " + "a b c\t" * 5 + "d"), (1, None), (None, ""), (4, "one word"), (5, "z " * 100_000)]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "'mine' runs", "'mine' collapsed", "7 _text")
    got = {r.doc_id if r.text else str(r.text): r for r in periodic_runs.with_runs(docs).collect()}
    assert [tuple(r) for r in got[1].runs] == [(1, 15, 3)] and got[1].collapsed == "x a b c d" and got[1]._text == 7
    assert got["None"].runs == got[""].runs == got[4].runs == [] and got["None"].collapsed == got[""].collapsed == ""
    assert [tuple(r) for r in got[5].runs] == [(0, 100_000, 1)] and got[5].collapsed == "z"
    assert periodic_runs.run_report(docs.where("false")).count() == 0
    report = {r.doc_id: r for r in periodic_runs.run_report(docs.where("text <> ''")).collect()}
    assert (report[1].start, report[1].length, report[1].period, report[1].exponent_milli) == (1, 15, 3, 5000)
    assert report[4].n_runs == 0 and report[4].start is None


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("frequent", [2, 200])
def test_near_words_equal_all_comparisons(spark, frequent):
    """With a small limit nearly all lists are those of frequent grams."""
    rng = random.Random(frequent)
    words = {"".join(rng.choice("abé") for _ in range(rng.choice([5, 5, 6, 7, 9]))) for _ in range(400)}
    words |= {w[:3] + w for w in list(words)[:100]} | {"a" * 3000, "a" * 3001}
    counts = {w: rng.randrange(3, 60) for w in words}
    near = {w: {v for v in words if one_edit(w, v)} for w in words}
    form = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in words if near[w]}
    form = {w: v for w, v in form.items() if counts[v] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    got = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"), frequent)
    assert {tuple(r) for r in got.select("word", "form", "root", "n", "n_near", "form_n").collect()} == {
        (w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_spellings_of_odd_rows(spark):
    texts = ["Über über ÜBER", "house House, HOUSE house housé house", "hause hause-hause", None, "", "tiny tiny tiny"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).selectExpr("*", "1 word", "2 n")
    got = {r.word: (r.form, r.root, r.n) for r in spelling.text_spellings(docs).collect()}
    assert got == {"house": (None, "house", 5), "hause": (None, "hause", 3)}
    assert spelling.text_spellings(docs.where("false")).count() == 0


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY))


def test_tokens_equal_the_reference_encoder(spark, ranks):
    texts = ["", None, "I'll  see\n\n you 'd \t\n", "naïve 東京 \U0001f600 x  y", "<|endoftext|> <unk> ▁a", "a" * 5000,
             " " * 3000, "x\x1cy\x85z \x00", "1234567 ½ ²", "Āš ǿ", " leading", "trailing "]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).selectExpr("*", "'mine' token_ids", "'mine' decoded", "1 _ids")
    vocabulary = byte_bpe.Vocabulary.of(ranks)
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.decoded(byte_bpe.encoded(docs, vocabulary), vocabulary).collect():
        assert row.token_ids == plain.encode_ordinary(row.text or "")
        assert row.decoded.decode() == (row.text or "") and row._ids == 1


def test_pieces_no_merge_leads_to():
    """A made-up vocabulary in which nothing merges to 'abc', and one rank is free."""
    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 300}
    coder = byte_bpe.Vocabulary.of(ranks).coder()
    assert [list(memoryview(ids).cast("i")) for ids in coder.encode(["abc", "abcd"])] == [[300], [97, 98, 99, 100]]
    assert coder.pieces()[300] == b"abc"
