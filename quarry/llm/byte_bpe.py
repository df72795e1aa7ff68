"""Byte-level BPE: texts to token ids and back.

A vocabulary of byte strings and their ranks becomes a sentencepiece BPE model without any
training: every byte is written as one character, each piece scores its negative rank, and the
normaliser leaves text as it is. The model then merges the same pairs in the same order as the
ranks say. Texts are cut into pre-tokens by the vocabulary's split pattern, and each pre-token
is encoded on its own. Decoding looks up the pieces and turns their characters back into bytes.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.common import documents, unused_name

#: How texts are cut before merging: English contractions, letters, digits, other signs, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Byte b is written as the character FIRST + b; none of them means anything to the model.
FIRST = 0x100
#: A word with the white space before it, or white space that ends a text. White space is as in
#: Unicode. No match of a split pattern may run from other characters into white space.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+").findall
#: Words remembered by a task, and the longest one worth remembering.
REMEMBERED, SHORT = 500_000, 64
#: Piece and model kinds of the serialised model.
NORMAL, UNKNOWN, UNUSED, BPE = 1, 2, 5, 2


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _bytes(field: int, value: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(value)) + value


def _mapped(data: bytes) -> str:
    return data.decode("latin-1").translate(_TO_CHARACTERS)


_TO_CHARACTERS = {b: FIRST + b for b in range(256)}
_TO_BYTES = {FIRST + b: b for b in range(256)}


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: on each line a piece in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def model_bytes(ranks: dict[bytes, int]) -> bytes:
    """The vocabulary as a serialised sentencepiece model whose ids are the ranks.

    Ranks that no piece has become unused pieces. The unknown piece, which the format needs and
    no text can give, comes last."""
    by_rank = {rank: piece for piece, rank in ranks.items()}
    out = []
    for rank in range(max(by_rank) + 1):
        piece, kind = (_mapped(by_rank[rank]), NORMAL) if rank in by_rank else (f"<unused {rank}>", UNUSED)
        out.append(_bytes(1, _bytes(1, piece.encode()) + b"\x15" + struct.pack("<f", -rank) + _number(3, kind)))
    out.append(_bytes(1, _bytes(1, b"<unk>") + b"\x15" + struct.pack("<f", 0) + _number(3, UNKNOWN)))
    trainer = _number(3, BPE) + _number(4, len(out)) + _number(40, len(out) - 1)
    normalizer = _bytes(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join(out) + _bytes(2, trainer) + _bytes(3, normalizer)


@dataclass(frozen=True)
class Vocabulary:
    """The serialised model, the split pattern, and the pieces that merging alone can't reach.

    A pre-token that is itself a piece is always that one token, so the few pieces to which no
    chain of merges leads are kept in ``whole``."""

    model: bytes
    split: str
    whole: dict[bytes, int]

    @classmethod
    def of(cls, ranks: dict[bytes, int], split: str = SPLIT) -> Vocabulary:
        model = model_bytes(ranks)
        pieces = list(ranks)
        merged = sentencepiece.SentencePieceProcessor(model_proto=model).encode([_mapped(p) for p in pieces], num_threads=1)
        return cls(model, split, {p: ranks[p] for p, ids in zip(pieces, merged) if ids != [ranks[p]]})

    def coder(self) -> Coder:
        return Coder(self)


class Coder:
    """Encodes texts and decodes ids within one task."""

    def __init__(self, vocabulary: Vocabulary):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.model)
        self.split = regex.compile(vocabulary.split).findall
        self.whole, self.known = vocabulary.whole, {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as four-byte integers.

        Texts are looked up word by word, a word with the white space before it; words new to
        this task are cut into pre-tokens, which go to the model together."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        words, known = [WORDS(text) for text in texts], self.known
        new = list(set(chain.from_iterable(words)).difference(known))
        parts = [self.split(word) for word in new]
        distinct = list(set(chain.from_iterable(parts)))
        data = [p.encode() for p in distinct]
        found = self.model.encode([_mapped(d) for d in data], num_threads=1)
        ids = {p: array("i", [self.whole[d]] if d in self.whole else i).tobytes() for p, d, i in zip(distinct, data, found)}
        for word, own in zip(new, parts):
            known[word] = b"".join(map(ids.__getitem__, own))
        out = [b"".join(map(known.__getitem__, own)) for own in words]
        for word in new:
            if len(word) > SHORT:
                del known[word]
        return out

    def pieces(self) -> list[bytes]:
        """The bytes of every id."""
        ids = range(self.model.get_piece_size())
        return [p.translate(_TO_BYTES).encode("latin-1", "ignore") for p in map(self.model.id_to_piece, ids)]


def _slices(parts: Iterator[pa.RecordBatch], rows: int = 200) -> Iterator[pa.RecordBatch]:
    for part in parts:
        for start in range(0, len(part), rows):
            yield part.slice(start, rows)


def encoded(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` in ``ids``, an array of integers.

    A missing or empty text has no tokens: an empty array. A column of ``docs`` already named
    ``ids`` is replaced. Special tokens are never produced; their names are ordinary text."""
    rest = [c for c in docs.columns if c != ids]
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    at = len(rest)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared.value.coder()
        for some in _slices(parts):
            found = coder.encode([t or "" for t in some.column(at).to_pylist()])
            ends = np.cumsum([0, *map(len, found)]) // 4
            flat = np.frombuffer(b"".join(found), np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
            yield pa.RecordBatch.from_arrays([*some.columns[:at], tokens], [*rest, ids])

    schema = T.StructType([*docs.select(*rest).schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))])
    return docs.select(*rest, F.col(text).cast("string").alias(unused_name(docs))).mapInArrow(run, schema)


def decoded(docs: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids", data: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the token ids stand for in ``data``.

    Missing ids give no bytes: an empty value. A column of ``docs`` already named ``data`` is
    replaced."""
    rest = [c for c in docs.columns if c != data]
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    at = len(rest)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = shared.value.coder().pieces().__getitem__
        for some in _slices(parts):
            own = some.column(at)
            ends = np.cumsum([0, *own.value_lengths().fill_null(0).to_pylist()]).tolist()
            found = list(map(piece, own.flatten().to_numpy().tolist()))
            texts = [b"".join(found[i:j]) for i, j in pairwise(ends)]
            yield pa.RecordBatch.from_arrays([*some.columns[:at], pa.array(texts, pa.binary())], [*rest, data])

    schema = T.StructType([*docs.select(*rest).schema.fields, T.StructField(data, T.BinaryType())])
    return docs.select(*rest, F.col(ids).alias(unused_name(docs))).mapInArrow(run, schema)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text decoded again."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = Vocabulary.of(read_ranks(os.path.join(folder, VOCABULARY)))
    tokens = decoded(encoded(documents(spark, data_dir).select("doc_id", "text"), vocabulary).drop("text"), vocabulary)
    return tokens.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
