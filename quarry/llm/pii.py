"""Personal data in texts: patterns, and a skip-chain random field for what they miss.

**Patterns** find e-mail addresses, IP addresses, card numbers and phone numbers. Their spans are
always kept.

**The field** labels the words that contain a digit or an ``@``. Each has potentials from its
shape and its neighbours' shapes, and shares one with the next such word beside it. Skip edges
join a word to the last one before it, however far, that has the same digits or letters, so that
a number written out once and cut short or spelt differently later gets one label. Loopy message
passing runs over all texts of a batch at once. Words that get a label with a probability of at
least ``MIN_PROBABILITY``, and lie in no pattern's span, become spans of that kind.

The potentials are learnt from what the patterns label in at most ``max_training`` texts, those
with the smallest hash. An edge joins a word to one other, so repeats cost no pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import documents

KINDS = ("email", "ip", "card", "phone")
MAX_TRAINING = 5_000
MIN_PROBABILITY = 0.95
ROUNDS = 10
_LOCAL = "[A-Za-z0-9._%+-]"
_DOMAIN = r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
# An address can only start where a run of its characters starts, or where the last match ended.
_EMAIL = re.compile(rf"(?<!{_LOCAL}){_LOCAL}++{_DOMAIN}")
_EMAIL_HERE = re.compile(rf"{_LOCAL}++{_DOMAIN}")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+")
_NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[int, int, int]  # start, kind, end


def luhn(digits: str) -> bool:
    """Whether a number's last digit checks the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def patterns(text: str) -> list[Span]:
    """The spans of all four kinds, by start and kind; kinds may overlap each other."""
    out, at = [], 0
    while "@" in text:
        m = _EMAIL_HERE.match(text, at) if at else None
        m = m or _EMAIL.search(text, at)
        if not m:
            break
        out.append((m.start(), 0, m.end()))
        at = m.end()
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
            out.append((m.start(), 1, m.end()))
    for kind, pattern, least, most in ((2, _CARD, 14, 19), (3, _PHONE, 10, 15)):
        for m in pattern.finditer(text) if kind == 2 or "+" in text else ():
            digits = _NOT_DIGIT.sub("", m[0])
            if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                out.append((m.start(), kind, m.end()))
    return sorted(out)


def written_spans(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


_N_SHAPE = 14


def _shape(word: str) -> list[float]:
    digits = _NOT_DIGIT.sub("", word)
    n = len(digits)
    letters = sum(c.isalpha() for c in word)
    return [1.0, "@" in word, word.count(".") == 3, word[0] == "+", "(" in word, "-" in word, letters > 0, letters > n,
            n <= 2, 3 <= n <= 4, 5 <= n <= 9, 10 <= n <= 13, 14 <= n <= 19, n > 19]


class Words:
    """The words of some texts that may be personal data, as nodes and edges."""

    def __init__(self, texts: list[str], spans: list[list[Span]]):
        self.text, self.start, self.end, self.label, shapes, chain, skip = [], [], [], [], [], [], []
        for i, (text, own) in enumerate(zip(texts, spans)):
            last_with: dict[str, int] = {}
            at = 0
            for m in _TOKEN.finditer(text):
                node, start, end = len(self.text), m.start(), m.end()
                while at < len(own) and own[at][2] <= start:
                    at += 1
                covering = [k + 1 for s, k, e in own[at:at + 4] if s < end and e > start]
                if node and self.text[-1] == i and start - self.end[-1] <= 1:
                    chain.append((node - 1, node))
                key = _NOT_DIGIT.sub("", m[0]) if "@" not in m[0] else m[0].lower().strip(".,;:!?()<>\"'")
                if len(key) > 4:
                    if key in last_with:
                        skip.append((last_with[key], node))
                    last_with[key] = node
                self.text.append(i)
                self.start.append(start)
                self.end.append(end)
                self.label.append(covering[0] if covering else 0)
                shapes.append(_shape(m[0]))
        own = np.array(shapes, float).reshape(-1, _N_SHAPE)
        before, after = np.zeros_like(own), np.zeros_like(own)
        self.chain, self.skip = (np.array(e, int).reshape(-1, 2) for e in (chain, skip))
        before[self.chain[:, 1]] = own[self.chain[:, 0]]
        after[self.chain[:, 0]] = own[self.chain[:, 1]]
        self.features = np.hstack([own, before, after])


class SkipChainField:
    def __init__(self, words: Words, steps: int = 300, pull: float = 1e-3):
        """Fit to the words' labels: node potentials by logistic regression, and edge
        potentials from how much more often than by chance two labels meet on an edge."""
        x, y, n = words.features, np.array(words.label, int), len(KINDS) + 1
        self.node = np.zeros((x.shape[1], n))
        wanted, speed = np.eye(n)[y], np.zeros_like(self.node)
        for _ in range(steps if len(y) else 0):
            z = x @ self.node
            p = np.exp(z - z.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            speed = 0.9 * speed + x.T @ (wanted - p) / len(y) - pull * self.node
            self.node += 0.5 * speed
        self.edges = []
        for edge in (words.chain, words.skip):
            together = np.full((n, n), 0.5) + 2 * np.eye(n)
            np.add.at(together, (y[edge[:, 0]], y[edge[:, 1]]), 1)
            share = together / together.sum()
            self.edges.append(np.log(share / (share.sum(axis=1, keepdims=True) * share.sum(axis=0))))

    def probabilities(self, words: Words, rounds: int = ROUNDS) -> np.ndarray:
        """Each word's label probabilities by loopy belief propagation, damped by one half."""
        node = words.features @ self.node
        src = np.r_[words.chain[:, 0], words.skip[:, 0], words.chain[:, 1], words.skip[:, 1]]
        dst = np.r_[words.chain[:, 1], words.skip[:, 1], words.chain[:, 0], words.skip[:, 0]]
        kind = np.r_[np.zeros(len(words.chain), int), np.ones(len(words.skip), int)]
        both = np.stack(self.edges)[kind]
        pair = np.concatenate([both, both.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(src)), len(src) // 2)
        sent = np.zeros((len(src), node.shape[1]))
        belief = node
        for _ in range(rounds if len(src) else 0):
            inner = (belief[src] - sent[back])[:, :, None] + pair
            top = inner.max(axis=1)
            new = top + np.log(np.exp(inner - top[:, None]).sum(axis=1))
            sent = 0.5 * sent + 0.5 * (new - new.max(axis=1, keepdims=True))
            belief = node.copy()
            np.add.at(belief, dst, sent)
        p = np.exp(belief - belief.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)

    def more_spans(self, texts: list[str], spans: list[list[Span]]) -> list[list[Span]]:
        """What the field adds to each text's pattern spans."""
        out: list[list[Span]] = [[] for _ in texts]
        words = Words(texts, spans)
        if not words.text:
            return out
        p = self.probabilities(words)
        for node in np.flatnonzero((p[:, 1:].max(axis=1) >= MIN_PROBABILITY) & (np.array(words.label) == 0)).tolist():
            i, start, end, kind = words.text[node], words.start[node], words.end[node], int(p[node, 1:].argmax())
            raw = texts[i][start:end]
            start += len(raw) - len(raw.lstrip(".,;:!?<>[]\"'*|"))
            end -= len(raw) - len(raw.rstrip(".,;:!?<>[]\"'*|#$%&"))
            if out[i] and out[i][-1][1] == kind and start - out[i][-1][2] <= 1 and kind == 3:
                start = out[i].pop()[0]  # the parts of one phone number
            out[i].append((start, kind, end))
        return out


def fit(docs: DataFrame, text: str = "text", max_training: int = MAX_TRAINING) -> SkipChainField:
    """Learn the potentials from texts that have words with a digit or an ``@``."""
    rows = docs.select(F.col(text).alias("text")).where(F.col("text").rlike("[0-9@]"))
    # Long texts are left to the end of the order, so that the sample stays small.
    sample = rows.orderBy(F.char_length("text") > 20_000, F.xxhash64("text")).limit(max_training)

    types = pa.float64(), pa.int64(), pa.int64(), pa.int64()

    def found(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for text in part.column(0).to_pylist():
                words = Words([text], [patterns(text)])
                row = words.features.ravel().tolist(), words.label, words.chain.ravel().tolist(), words.skip.ravel().tolist()
                yield pa.RecordBatch.from_arrays([pa.array([x], pa.list_(t)) for x, t in zip(row, types)], ["x", "y", "chain", "skip"])

    table = sample.mapInArrow(found, "x array<double>, y array<long>, chain array<long>, skip array<long>").toArrow().to_pylist()
    total, sizes = Words([], []), np.cumsum([0, *(len(r["y"]) for r in table)])
    total.features = np.array([v for r in table for v in r["x"]], float).reshape(-1, 3 * _N_SHAPE)
    total.label = [v for r in table for v in r["y"]]
    for name in ("chain", "skip"):
        setattr(total, name, np.array([v + n for r, n in zip(table, sizes) for v in r[name]], int).reshape(-1, 2))
    return SkipChainField(total)


def with_personal_data(docs: DataFrame, field: SkipChainField, text: str = "text") -> DataFrame:
    """``docs`` with ``base_spans`` and ``spans``: arrays of (start, kind, end) by start and kind.

    Offsets are code points, the end exclusive. ``base_spans`` are the patterns' own; ``spans``
    has those of the field too. A missing text has none. The text column is dropped."""
    shared = docs.sparkSession.sparkContext.broadcast(field)
    rest = [c for c in docs.columns if c not in (text, "base_spans", "spans")]
    kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))

    def found(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def listed(spans):
            return pa.array([[{"start": s, "kind": KINDS[k], "end": e} for s, k, e in own] for own in spans], kind)

        for part in parts:
            for start in range(0, len(part), 500):
                some = part.slice(start, 500)
                texts = [t.as_py() or "" for t in some.column(0)]
                base = [patterns(t) for t in texts]
                more = shared.value.more_spans(texts, base)
                yield pa.RecordBatch.from_arrays(
                    [*some.columns[1:], listed(base), listed([sorted(a + b) for a, b in zip(base, more)])], [*rest, "base_spans", "spans"])

    spans = F.lit(None).cast("array<struct<start: bigint, kind: string, end: bigint>>")
    return docs.select(text, *rest).mapInArrow(found, docs.select(*rest, spans.alias("base_spans"), spans.alias("spans")).schema)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data of each kind every document has, and where."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    spans = with_personal_data(docs, fit(docs))

    def joined(column):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return spans.select("doc_id", *map(count, KINDS), F.sha2(joined("base_spans"), 256).alias("base_sha256"), joined("spans").alias("spans"))
