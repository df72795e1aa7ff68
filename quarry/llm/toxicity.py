"""Toxic texts found by class-conditional Kneser-Ney models of how words are spelt.

Each class, toxic and ordinary, has a model of the next character of a word after up to
``order - 1`` characters before it, from interpolated Kneser-Ney smoothing. Both models back off
to the same lower-order counts. So a spelling that neither class has shown is equally likely in
both, and a rare one differs only as far as its own counts say.

A text's evidence has two parts, both log-likelihoods in the toxic model less those in the
ordinary one, normalised for length: that of its most toxic passage per word, so that a long
text hides nothing; and the sum over its telling words over the root of its length, by which a
sum of chance differences grows. A logistic curve, fitted on texts that the models haven't
seen, turns evidence into a score from 0 to 1.

Training takes at most ``max_training`` distinct labelled texts, those with the smallest
hash. Everything else covers all rows.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import documents, split_words, unused_name, written
from quarry.sources.tables import read_table

ORDER = 5
PASSAGE_WORDS = 2
MAX_TRAINING = 16_000
DISCOUNT = 0.75
#: A word tells if it is this much likelier in one class, as a natural logarithm.
TELLING = 3.0
_EDGES = bytes(c for c in range(33, 127) if not chr(c).isalnum())


def _words(text: str | None) -> list[bytes]:
    return [w for w in (x.strip(_EDGES) for x in split_words(text)) if w]


def spelling(word: bytes, order: int) -> list[bytes]:
    """Each character of a word behind the characters that its model looks at."""
    marked = b"\x02" + word + b"\x03"
    return [marked[max(0, i - order + 1):i + 1] for i in range(1, len(marked))]


class SpellingModels:
    """The log ratio of both classes' probabilities, toxic over ordinary, for any word."""

    def __init__(self, counts: dict[bytes, tuple[float, float]], order: int):
        """``counts``: how often each spelling occurs in (ordinary, toxic) texts."""
        self.order, self.curve, self.words = order, (-1.0, 0.0, 0.0), {}
        # Below the highest order, a spelling counts once for each character it follows, in either class.
        lower = Counter(g[1:] for g in counts if len(g) == order)
        levels = {order - 1: lower}
        for n in range(order - 2, 0, -1):
            levels[n] = Counter(g[1:] for g in levels[n + 1])
        seen = {n: (Counter(), Counter()) for n in levels}
        for n, level in levels.items():
            for g, times in level.items():
                seen[n][0][g[:-1]] += times
                seen[n][1][g[:-1]] += 1
        smooth = {b"": 1 / 256}

        def shared(g: bytes) -> float:
            if g not in smooth:
                total, kinds = (c[g[:-1]] for c in seen[len(g)])
                below = shared(g[1:])
                smooth[g] = (max(levels[len(g)][g] - DISCOUNT, 0) + DISCOUNT * kinds * below) / total if total else below
            return smooth[g]

        totals = defaultdict(lambda: [0.0, 0.0, 0, 0])
        for g, pair in counts.items():
            own = totals[g[:-1]]
            for c in (0, 1):
                own[c] += pair[c]
                own[2 + c] += pair[c] > 0
        rest = {h: [DISCOUNT * own[2 + c] / own[c] if own[c] else 1.0 for c in (0, 1)] for h, own in totals.items()}
        self.unseen = {h: math.log(b / a) for h, (a, b) in rest.items()}
        self.ratio = {}
        for g, pair in counts.items():
            h, below = g[:-1], shared(g[1:])
            a, b = ((max(pair[c] - DISCOUNT, 0) / totals[h][c] if totals[h][c] else 0) + rest[h][c] * below for c in (0, 1))
            self.ratio[g] = math.log(b / a)

    def word(self, word: bytes) -> float:
        found = self.words.get(word)
        if found is None:
            if len(self.words) > 300_000:
                self.words.clear()
            found = 0.0
            for g in spelling(word, self.order):
                own = self.ratio.get(g)
                found += self.unseen.get(g[:-1], 0.0) if own is None else own
            self.words[word] = found
        return found

    def evidence(self, text: str | None, passage_words: int = PASSAGE_WORDS) -> tuple[float, float]:
        """Of the most toxic passage, and of all telling words; zeros for a text without words."""
        words = _words(text)
        if not words:
            return 0.0, 0.0
        own = np.fromiter(map(self.word, words), float, len(words))
        sums = np.r_[0.0, np.cumsum(own)]
        n = min(passage_words, len(words))
        return float((sums[n:] - sums[:-n]).max() / n), float(own[own > TELLING].sum() / math.sqrt(len(own)))

    def fit_curve(self, evidence: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic regression by Newton's method, with a weak pull towards slopes of 0.

        Without texts of both classes the curve stays as it is, below one half everywhere."""
        if not 0 < toxic.sum() < len(toxic):
            return
        mean, spread = evidence.mean(axis=0), evidence.std(axis=0) + 1e-9
        x = np.c_[np.ones(len(evidence)), (evidence - mean) / spread]
        w, pull = np.zeros(3), np.diag([1e-6, 0.1, 0.1])
        for _ in range(100):
            p = 1 / (1 + np.exp(-x @ w))
            step = np.linalg.solve((x.T * (p * (1 - p))) @ x + pull, x.T @ (toxic - p) - pull @ w)
            w += np.clip(step, -1, 1)
        slopes = w[1:] / spread
        self.curve = float(w[0] - slopes @ mean), *slopes.tolist()

    def score(self, evidence: tuple[float, float]) -> float:
        start, passage, telling = self.curve
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, start + passage * evidence[0] + telling * evidence[1]))))

    def __getstate__(self):
        return self.__dict__ | {"words": {}}


def _spelling_counts(texts: DataFrame, order: int) -> dict[bytes, tuple[float, float]]:
    """How often each spelling occurs in ordinary and toxic texts; a text counts a word once."""

    def tables(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter()
        for part in parts:
            words = Counter(), Counter()
            for toxic, text in zip(part.column(0).to_pylist(), part.column(1)):
                words[toxic].update(set(_words(text.as_py())))
            for own, found in zip(counts, words):
                for word, n in found.items():
                    for g in spelling(word, order):
                        own[g] += n
        for toxic, own in enumerate(counts):
            if own:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(own), pa.binary()), pa.array([toxic] * len(own), pa.int32()), pa.array(list(own.values()), pa.int64())],
                    ["spelling", "toxic", "n"])

    found = texts.select("toxic", "text").mapInArrow(tables, "spelling binary, toxic int, n long").groupBy("spelling").agg(
        *(F.sum(F.when(F.col("toxic") == c, F.col("n")).otherwise(0)).alias(f"n{c}") for c in (0, 1)))
    table = found.toArrow()  # bounded by the words of max_training texts
    return {g: pair for g, *pair in zip(*(table[c].to_pylist() for c in ("spelling", "n0", "n1")))}


def fit(labelled: DataFrame, text: str = "text", toxic: str = "toxic", order: int = ORDER, max_training: int = MAX_TRAINING) -> SpellingModels:
    """Models from texts labelled 1 (toxic) or 0; rows with other labels are left out.

    Copies of a text count once. A fifth of the texts fits the curve, the others the spellings. Without texts of both
    classes nothing is called toxic."""
    rows = labelled.select(F.col(toxic).cast("int").alias("toxic"), F.col(text).alias("text"), F.xxhash64(text).alias("order"))
    rows = rows.where("toxic in (0, 1)")
    chosen = rows.select("order", "toxic").distinct().orderBy("order", "toxic").limit(max_training)
    sample = rows.join(F.broadcast(chosen), ["order", "toxic"], "left_semi").groupBy("order", "toxic").agg(F.min("text").alias("text"))
    sample = written(sample, "toxicity_training")
    models = SpellingModels(_spelling_counts(sample.where("pmod(order, 5) <> 0"), order), order)

    def evidence(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            passage, telling = zip(*(models.evidence(t.as_py()) for t in part.column(1))) if len(part) else ((), ())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(passage, pa.float64()), pa.array(telling, pa.float64())], ["toxic", "passage", "telling"])

    seen = sample.where("pmod(order, 5) = 0").select("toxic", "text").mapInArrow(
        evidence, "toxic int, passage double, telling double").toArrow()
    models.fit_curve(np.c_[seen["passage"].to_numpy(), seen["telling"].to_numpy()], seen["toxic"].to_numpy())
    return models


def with_toxicity(docs: DataFrame, models: SpellingModels, text: str = "text", score: str = "toxicity") -> DataFrame:
    """``docs`` with the column ``score``, from 0 to 1; a missing text scores as an empty one.

    A column of ``docs`` with that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(models)
    rest = [c for c in docs.columns if c != score]
    at = rest.index(text)

    def scores(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in parts:
            found = pa.array([model.score(model.evidence(t.as_py())) for t in part.column(at)], pa.float64())
            yield pa.RecordBatch.from_arrays([*part.columns, found], [*rest, score])

    return docs.select(*rest).mapInArrow(scores, docs.select(*rest, F.lit(0.0).cast("double").alias(score)).schema)


def labelled_texts(docs: DataFrame, labels: DataFrame, max_training: int = MAX_TRAINING) -> DataFrame:
    """(``doc_id``, ``text``, ``toxic``): the ``max_training`` distinct labelled texts with the smallest hash.

    They are chosen by id, label and text hash alone; only the texts chosen leave their scan.
    An id with several labels has the largest; documents without an id or a label of 0 or 1 are left out."""
    own = labels.select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    own = own.groupBy("_id").agg(F.max("toxic").alias("toxic"))
    hashed = docs.select("doc_id", F.xxhash64("text").alias("_order"))
    chosen = hashed.join(own, hashed["doc_id"] == own["_id"]).groupBy("_order", "toxic").agg(F.min("_id").alias("_id"))
    chosen = written(chosen.orderBy("_order", "toxic").limit(max_training), "toxicity_choice")
    texts = docs.select("doc_id", "text").join(
        F.broadcast(chosen), (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_order")))
    return written(texts.select("doc_id", "text", "toxic"), "labelled_texts")


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents; labels of a fifth of them, chosen by id, are never learnt from."""
    docs = documents(spark, data_dir)
    labelled = labelled_texts(docs.where(~_held_out(F.col("doc_id"))), read_table(spark, data_dir, "labels"))
    scores = with_toxicity(docs.select("doc_id", "text"), fit(labelled))
    return scores.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those called toxic by models that learn from their labels."""
    score = unused_name(docs)
    return with_toxicity(docs, fit(labelled_texts(docs, labels)), score=score).where(F.col(score) < 0.5).select(*docs.columns)
