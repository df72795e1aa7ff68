"""Ranked full-text search with BM25 relevance."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.apply import apply_table
from quarry.workspace import fresh_dir

TERM = re.compile(r"[^\W_]+")


def counted_terms(text: str | None) -> Iterator[tuple[str, int]]:
    """The distinct runs of letters or digits in a text, in lower case, with their counts."""
    yield from Counter(t.lower() for t in TERM.findall(text or "")).items()


def ranked_search(docs: DataFrame, key: str, text: str, words: list[str], terms: Callable = counted_terms,
                  k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """Rows of ``docs`` whose ``text`` has any of ``words``, with ``n_matched`` and a ``score``.

    ``terms`` is the caller's function that splits a text into (term, count) pairs. A word's
    weight falls with the number of texts that have it; its count in a text is damped, the more so
    the longer the text is next to the mean length. Texts without a term don't count.

    Texts are split once. What is kept of each is one row with its length and the counts of the
    searched words; the corpus statistics are a single row over these."""
    words = sorted({w.lower() for w in words})
    found = apply_table(docs, terms, [text], "term string, f int", [key])
    counts = found.groupBy(key).agg(F.sum("f").alias("length"), *[
        F.coalesce(F.sum(F.when(F.col("term") == w, F.col("f"))), F.lit(0)).alias(f"f{i}") for i, w in enumerate(words)])
    path = fresh_dir(docs.sparkSession, "search_terms")
    counts.write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    corpus = counts.agg(F.count(F.lit(1)).alias("texts"), F.avg("length").alias("mean_length"), *[
        F.count_if(F.col(f"f{i}") > 0).alias(f"n{i}") for i in range(len(words))])
    hits = counts.where(" or ".join(f"f{i} > 0" for i in range(len(words))) or "false").crossJoin(F.broadcast(corpus))
    damping = k1 * (1 - b + b * F.col("length") / F.col("mean_length"))
    score, matched = F.lit(0.0), F.lit(0)
    for i in range(len(words)):
        f, n = F.col(f"f{i}"), F.col(f"n{i}")
        score += F.log1p((F.col("texts") - n + 0.5) / (n + 0.5)) * (k1 + 1) * f / (f + damping)
        matched += (f > 0).cast("int")
    return docs.join(hits.select(key, matched.alias("n_matched"), score.alias("score")), key)
