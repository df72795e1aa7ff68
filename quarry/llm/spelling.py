"""Words that differ in one letter, grouped under the commonest spelling.

The words of a table of texts are counted, and every word is compared with those one inserted,
deleted or replaced character away, found through an index of variable-length grams (VGRAM):

* The gram dictionary holds the frequent grams of the words with their counts. It is pruned by
  frequency: a gram that few words have is not looked into further.
* A word, with a mark at both ends, is decomposed from every position into the shortest gram
  that isn't frequent, up to a longest size. Whether a gram is taken depends on its own
  characters only, so an edit affects just the grams that cover it. The longest size is about
  half a word; so at least one gram survives any edit.
* The largest number of grams that one edit can affect bounds the merging of lists: of two near
  words, each has at most that many grams that the other lacks. It is enough to list a word under
  its rarest grams, one more than the bound.
* Lists of frequent grams are split by the word with one character outside the gram left out,
  which near words have in common, so no list grows with the number of words.

Pairs from the same list that pass the bound are verified by their edit distance.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import written

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_CHARS = 5
MIN_COUNT = 3
#: Sizes of grams, end marks included.
SHORTEST, LONGEST = 2, 8
#: Characters from which a word counts as long.
LONG = 32
#: Words whose comparison makes one task. Few bytes take long here, so tasks can't go by size.
WORDS_PER_TASK = 10_000
#: Words a list may hold before its gram counts as frequent, unless the dictionary would outgrow MAX_GRAMS.
FREQUENT = 200
MAX_GRAMS = 1_000_000


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(``word``, ``n``): the runs of letters in all texts, A to Z lower-cased, with their number."""
    lower = F.translate(F.col(text).cast("string"), string.ascii_uppercase, string.ascii_lowercase)
    words = F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), 0)).alias("word")
    return docs.select(words).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def _marked(word: str) -> str:
    return f"^{word}$"


def frequent_grams(words: DataFrame, frequent: int = FREQUENT, max_grams: int = MAX_GRAMS) -> dict[str, int]:
    """The gram dictionary: grams that more than ``frequent`` words have, with their counts.

    All grams of one size together occur at most as often as the words have characters, so a
    limit of that number times the sizes over ``max_grams`` keeps the dictionary below
    ``max_grams`` entries. With very many words the limit therefore rises."""

    def grams(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found: Counter[str] = Counter()
            for word in map(_marked, part.column(0).to_pylist()):
                for size in range(SHORTEST, LONGEST + 1):
                    found.update([word[i:i + size] for i in range(len(word) - size + 1)])
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["gram", "n"])

    places = words.agg(F.sum(F.char_length("word") + 1)).first()[0] or 0
    limit = max(frequent, -(-places * (LONGEST - SHORTEST + 1) // max_grams))
    counts = words.select("word").mapInArrow(grams, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return {r["gram"]: r["n"] for r in counts.where(F.col("n") > limit).toLocalIterator()}


def decompose(word: str, frequent: dict[str, int], longest: int) -> list[tuple[int, int]]:
    """The variable grams of a marked word as (first, end) places.

    From each place the gram grows to the right until it isn't frequent or has the longest size.
    Grams that reach the end of the word while still frequent give way to one that grows from
    the end to the left."""
    n, out = len(word), []
    for i in range(n - 1):
        j = i + SHORTEST
        while j < n and j - i < longest and word[i:j] in frequent:
            j += 1
        if j == n and j - i < longest and word[i:] in frequent:
            break
        out.append((i, j))
    i = n - SHORTEST
    while n - i < longest and word[i:] in frequent:
        i -= 1
    return out if (i, n) in out else [*out, (i, n)]


def _shared_with_near(word: str, shorter: int, first: int, end: int) -> Iterator[str]:
    """Strings of which any near word has one too, if places ``first`` to ``end`` are the same in both.

    They are the word without one character. Long words give their two halves instead: one of
    them is free of the edit, and hardly any other word has it."""
    if shorter >= LONG:
        yield f"{word[:shorter // 2]}-"
        yield f"-{word[-(shorter // 2):]}"
        return
    if len(word) == shorter:
        yield word
    for k in range(len(word)):
        if not first <= k + 1 < end:
            yield word[:k] + word[k + 1:]


def signature(word: str, shorter: int, frequent: dict[str, int]) -> tuple[set[int], int, int]:
    """How to find the words near ``word`` if the shorter of both has ``shorter`` characters.

    Returns the hashed keys of the lists the word stands in, the most grams that one edit
    affects, and its grams as bits."""
    marked = _marked(word)
    grams = decompose(marked, frequent, min(LONGEST, 1 + shorter // 2))
    change = [0] * (len(marked) + 1)
    for i, j in grams:
        change[i] += 1
        change[j] -= 1
    affected = max(list(accumulate(change))[1:-2])
    rarest = sorted((frequent.get(marked[i:j], 0), marked[i:j], i, j) for i, j in grams)
    bits = 0
    for _, gram, _, _ in rarest:
        bits |= 1 << crc32(gram.encode()) % 64
    listed = {gram for _, gram, _, _ in rarest[:affected + 1]}
    keys = {f"{shorter} {gram}" for n, gram, _, _ in rarest if not n and gram in listed}
    if frequents := [(i, j) for n, gram, i, j in rarest if n and gram in listed]:
        keys.update(f"{shorter}:{k}" for k in _shared_with_near(word, shorter, max(i for i, _ in frequents), min(j for _, j in frequents)))
    return {xxhash.xxh3_64_intdigest(k) - (1 << 63) for k in keys}, affected, bits - (bits >> 63 << 64)


def near_words(words: DataFrame, frequent: int = FREQUENT, min_chars: int = MIN_CHARS) -> DataFrame:
    """(``word``, ``n``, ``near``, ``near_n``): all pairs of ``words`` one edit apart, both ways round.

    ``words`` has each ``word`` once, of at least ``min_chars`` characters (4 or more), with
    its count ``n``."""
    tasks = 1 + words.count() // WORDS_PER_TASK
    words = words.select("word", "n").repartition(tasks, "word")
    shared = words.sparkSession.sparkContext.broadcast(frequent_grams(words, frequent))

    def entries(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for start in range(0, len(part), 2000):
                some = part.slice(start, 2000)
                rows = []
                for word, n in zip(some.column(0).to_pylist(), some.column(1).to_pylist()):
                    for shorter in range(max(min_chars, len(word) - 1), len(word) + 1):
                        keys, affected, bits = signature(word, shorter, shared.value)
                        rows += [(key, word, n, shorter == len(word), affected, bits) for key in keys]
                columns = zip(*rows) if rows else [[]] * 6
                types = [pa.int64(), pa.string(), pa.int64(), pa.bool_(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["key", "word", "n", "shorter", "affected", "bits"]
    lists = written(words.mapInArrow(entries, "key long, word string, n long, shorter boolean, affected int, bits long"), "gram_lists")
    lists = lists.repartition(tasks, "key")
    a, b = lists.where("shorter").alias("a"), lists.alias("b")
    merged = a.join(b, F.expr("""
        a.key = b.key and (not b.shorter or a.word < b.word)
        and bit_count(a.bits & ~b.bits) <= a.affected and bit_count(b.bits & ~a.bits) <= b.affected
        and levenshtein(a.word, b.word, 1) = 1"""))
    pairs = merged.select(F.col("a.word"), F.col("a.n"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n")).distinct()
    both = F.explode(F.array(F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return pairs.select(both.alias("pair")).select("pair.*")


def _with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` (``word``, ``form``) with the last form that can be reached in ``root``.

    Each round doubles the steps taken. A form occurs at least twice as often as its word, so
    chains have no circles and are no longer than the logarithm of the largest count."""
    roots = written(forms.select("word", F.col("form").alias("root")), "word_roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word_roots")
        if roots.where("moved").isEmpty():
            return forms.join(roots.drop("moved"), "word")
        roots = roots.drop("moved")


def spelling_variants(words: DataFrame, frequent: int = FREQUENT, min_chars: int = MIN_CHARS) -> DataFrame:
    """Each word with the spelling it is probably a variant of.

    ``form`` is the near word with the largest count (ties: the first in code-point order) if
    that is at least twice the word's own, else null; ``root`` follows forms to the last one;
    ``n_near`` counts near words, ``form_n`` is the form's count. An empty table gives an empty
    result."""
    near = near_words(words, frequent, min_chars).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("top"))
    linked = written(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("top.order") >= 2 * F.col("n"), F.struct("top.form", (-F.col("top.order")).alias("n"))).alias("top")), "near_words")
    forms = linked.where("top is not null").select("word", "top.form")
    return linked.join(_with_roots(forms).select("word", "root"), "word", "left").select(
        "word", F.col("top.form").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near", F.col("top.n").alias("form_n"))


def text_spellings(docs: DataFrame, text: str = "text") -> DataFrame:
    """The spelling variants among the words of a table of texts that occur often enough to tell."""
    words = count_words(docs, text).where((F.char_length("word") >= MIN_CHARS) & (F.col("n") >= MIN_COUNT))
    return spelling_variants(written(words, "word_counts"))
