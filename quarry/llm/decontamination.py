"""Benchmark items found again in documents, even with other numbers, names or units.

**Templates.** Text is cut into words without outer punctuation. Numbers, units after numbers
and names become typed placeholders, so a question asked again with other values has the same
template. A name is a capitalised word inside a sentence.

**Search.** Windows of ``window`` template words are joined by hash. A filter of fixed size,
made from the benchmark, first drops the document windows that no item has, so what is
shuffled follows the matches and not the corpus. A document may hold an item if it has at
least ``min_share`` of the item's windows. It then also has one of the item's rarest windows,
if just one more is picked than it may lack. Only those are joined to find pairs, so a common
phrase doesn't pair every document that has it with every item that has it; the pairs found
are then compared window by window.

**Slots.** A template alone would also match unrelated text with the same frame. So the values
must be consistent: what stands in the item's placeholders has to map to one value each. A
document may hold several variants of one item, such as a worksheet, so this is asked of each
occurrence: the windows that stand in the document about as they do in the item. It is also
asked of the whole document, for a variant with other text in between. Windows that contradict
the most common replacement don't count, and windows made of placeholders alone prove nothing
and are left out. Windows with the item's own words count wherever they stand.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import documents, written
from quarry.sources.tables import read_table

WINDOW = 5
MIN_SHARE = 0.8
FILTER_BITS = 1 << 23
_TEXT_BITS = 32
_EDGES = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_NUMBER = re.compile(rb"[0-9][0-9.,:/-]*(?:%|st|nd|rd|th)?")
NUMBER_WORDS = frozenset(b"two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty "
                         b"sixty seventy eighty ninety hundred thousand million billion".split())
UNITS = frozenset(
    b"mm cm m km inch inches foot feet yard yards mile miles metre metres meter meters kilometre kilometres kilometer "
    b"kilometers mg g kg gram grams kilogram kilograms ounce ounces pound pounds ton tons tonne tonnes ml l litre litres "
    b"liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
    b"cent cents dollar dollars euro euros degree degrees kb mb gb tb watt watts volt volts".split())
NUMBER, UNIT, NAME = b"<number>", b"<unit>", b"<name>"
_TYPES = {NUMBER: 1, UNIT: 2, NAME: 3}


def template(text: str | None) -> tuple[list[bytes], list[bytes]]:
    """The template words of a text, and the plain lower-case words behind them."""
    slots, plain, begins = [], [], True
    text = text or ""
    for raw, lowered in zip(text.encode().split(), text.lower().encode().split()):
        low = slot = lowered.strip(_EDGES)
        if low:
            if low[0] < 58 and _NUMBER.fullmatch(low) or low in NUMBER_WORDS:
                slot = NUMBER
            elif not begins and lowered != raw:
                slot = NAME
            elif low in UNITS and slots and slots[-1] is NUMBER:
                slot = UNIT
            slots.append(slot)
            plain.append(low)
            begins = raw[-1] in b".!?:"
    return slots, plain


def _window_hashes(words: np.ndarray, window: int) -> np.ndarray:
    """A hash for each window of word hashes."""
    n = len(words) - window + 1
    total = np.zeros(n, np.uint64)
    for i in range(window):
        total = (total ^ words[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def _windows(table: DataFrame, key: str, window: int, known=None, spans: tuple[int, ...] = ()) -> DataFrame:
    """(``key``, ``hash``, ``place``, ``values``, ``span``) of the windows, or of those that ``known`` may hold.

    Each place has a window of plain words, and one of template words if placeholders stand
    there among other words. The latter's ``values`` are the words in the placeholders, with an
    empty string for each other word. A text shorter than ``window`` is one window of plain words.
    With ``known``, windows have the lengths ``spans``, and places of different texts are far apart."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            keys, hashes, places, values, lengths = [], [], [], [], []
            for k, text in zip(part.column(0), part.column(1)):
                slots, plain = template(text.as_py())
                first = 0 if known is None else (xxhash.xxh3_64_intdigest(text.as_py() or "") >> 33) << _TEXT_BITS
                words = np.fromiter(map(xxhash.xxh3_64_intdigest, plain), np.uint64, len(plain))
                marks = np.fromiter((_TYPES.get(s, 0) for s in slots), np.uint64, len(slots))
                for span in spans if known is not None else [min(window, len(plain))]:
                    if not 0 < span <= len(plain):
                        continue
                    plain_windows = _window_hashes(words, span)
                    kinds = [(plain_windows, np.ones(len(plain_windows), bool))]
                    if span == window:
                        typed = np.cumsum(np.r_[0, marks != 0])
                        typed = typed[span:] - typed[:-span]
                        kinds.append((_window_hashes(np.where(marks, marks, words), span), (typed > 0) & (typed < span)))
                    for own, wanted in kinds:
                        if known is not None:
                            bit = own % np.uint64(FILTER_BITS)
                            wanted = wanted & ((known.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1)
                        hit = np.flatnonzero(wanted)
                        keys += [k.as_py()] * len(hit)
                        places += (hit + first).tolist()
                        lengths += [span] * len(hit)
                        hashes.append(own[hit].view(np.int64))
                        values += [[b""] if own is plain_windows else [
                            p if s in _TYPES else b"" for s, p in zip(slots[i:i + span], plain[i:i + span])] for i in hit.tolist()]
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, part.column(0).type), pa.array(np.concatenate(hashes)), pa.array(places, pa.int64()),
                     pa.array(values, pa.list_(pa.binary())), pa.array(lengths, pa.int32())], [key, "hash", "place", "values", "span"])

    schema = table.select(F.col(key), F.lit(0).cast("long").alias("hash"), F.lit(0).cast("long").alias("place"),
                          F.array(F.lit(b"")).alias("values"), F.lit(0).alias("span")).schema
    return table.mapInArrow(batches, schema)


def _filter(items: DataFrame) -> np.ndarray:
    """A bit for each window hash of the benchmark, folded to a fixed size."""
    bits = np.zeros(FILTER_BITS, bool)
    places = items.select(F.expr(f"cast(hash & {FILTER_BITS - 1} as int)").alias("bit")).distinct()
    for row in places.toLocalIterator():  # at most one row a bit
        bits[row["bit"]] = True
    return np.packbits(bits, bitorder="little")


def _consistent(matches: list[tuple]) -> set[int]:
    """The item places whose values are replaced as each value most often is in these matches."""
    uses = defaultdict(Counter)
    for _, _, asked, values in matches:
        for a, v in zip(asked, values):
            uses[a][v] += 1
    usual = {a: min(c, key=lambda v: (-c[v], v)) for a, c in uses.items()}
    return {i for _, i, asked, values in matches if all(usual[a] == v for a, v in zip(asked, values))}


def held_windows(own: set[int], matches: list[tuple], n_windows: int, min_share: float) -> int:
    """How many of an item's windows its best occurrence in a document has.

    ``own`` are the item places found word for word, and ``matches`` the template windows found:
    (shift from the item place to the document's, item place, asked values, values)."""
    if len(own) == n_windows or not matches:
        return len(own)
    best = len(own | _consistent(matches))
    matches = sorted(matches, key=lambda m: m[:2])
    # Words put in or left out shift the rest; the next variant is further away than this.
    reach, first, end = n_windows // 2, 0, 0
    inside, last = Counter(), None
    for shift in [m[0] for m in matches]:
        if best == n_windows:
            break
        if shift == last:
            continue
        last = shift
        while end < len(matches) and matches[end][0] <= shift + reach:
            inside[matches[end][1]] += 1
            end += 1
        while matches[first][0] < shift - reach:
            inside[matches[first][1]] -= 1
            if not inside[matches[first][1]]:
                del inside[matches[first][1]]
            first += 1
        if len(own | inside.keys()) < max(best + 1, min_share * n_windows):
            continue
        nearest = {}
        for m in matches[first:end]:  # a place of the item stands once in an occurrence
            if m[1] not in nearest or abs(m[0] - shift) < abs(nearest[m[1]][0] - shift):
                nearest[m[1]] = m
        best = max(best, len(own | _consistent(list(nearest.values()))))
    return best


def _rarest(items: DataFrame, found: DataFrame, min_share: float) -> DataFrame:
    """(``item_id``, ``hash``, ``n_windows``): so many of each item's rarest windows that a document
    with ``min_share`` of all its windows has at least one of them."""
    counts = found.groupBy("hash").agg(F.count(F.lit(1)).alias("n"))
    places = items.join(counts, "hash").groupBy("item_id", "place").agg(F.sum("n").alias("n"), F.collect_set("hash").alias("hashes"))
    sizes = items.groupBy(F.col("item_id").alias("_item")).agg(F.countDistinct("place").alias("n_windows"))
    places = places.join(sizes, F.col("item_id").eqNullSafe(F.col("_item")))
    # Places that no document has are the rarest, and need no row.
    own = Window.partitionBy("item_id")
    absent = F.col("n_windows") - F.count(F.lit(1)).over(own)
    rank = absent + F.row_number().over(own.orderBy("n", "place"))
    return places.withColumn("rank", rank).where(F.col("rank") <= F.col("n_windows") - F.ceil(min_share * F.col("n_windows")) + 1).select(
        "item_id", F.explode("hashes").alias("hash"), "n_windows")


def contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 item_id: str = "item_id", item_text: str = "text", window: int = WINDOW,
                 min_share: float = MIN_SHARE) -> DataFrame:
    """Which documents hold which benchmark items.

    One row per pair found: ``doc_id``, ``item_id``, ``share`` of the item's distinct windows
    that the document has with consistent values, and ``exact``: whether all values are the
    item's own. Items without a word match nothing, and items shorter than a window are found
    anywhere in a document, but only word for word. Rows that share an id count as one document; each
    row without an id is one of its own. Documents or items without an id are reported under null."""
    spark = docs.sparkSession
    items = written(_windows(benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")), "item_id", window),
                    "benchmark_windows")
    known = spark.sparkContext.broadcast(_filter(items))
    spans = tuple(sorted(r["span"] for r in items.select("span").distinct().collect()))  # at most ``window`` lengths
    found = written(_windows(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "doc_id", window, known, spans),
                    "possible_windows").withColumn("alone", F.when(F.col("doc_id").isNull(), F.shiftright("place", _TEXT_BITS)))
    picked = _rarest(items, found, min_share)
    pairs = found.join(picked, "hash").select(
        F.col("doc_id").alias("_doc"), F.col("alone").alias("_alone"), F.col("item_id").alias("_item"), "n_windows").distinct()
    items = items.select("item_id", F.col("hash").alias("_hash"), F.col("place").alias("item_place"), F.col("values").alias("asked"))
    asked = pairs.join(items, F.col("_item").eqNullSafe(F.col("item_id")))
    same = F.col("_doc").eqNullSafe(F.col("doc_id")) & F.col("_alone").eqNullSafe(F.col("alone")) & (F.col("_hash") == F.col("hash"))
    plain = F.col("asked") == F.array(F.lit(b""))
    match = F.struct((F.col("place") - F.col("item_place")).alias("shift"), "item_place", "asked", "values")
    pairs = asked.join(found, same).groupBy("doc_id", "alone", "item_id", "n_windows").agg(
        F.collect_set(F.when(plain, F.col("item_place"))).alias("own"), F.collect_list(F.when(~plain, match)).alias("matches"))
    pairs = pairs.where(F.size(F.array_union("own", F.col("matches.item_place"))) >= min_share * F.col("n_windows"))

    def counted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            n, exact = [], []
            for own, matches, n_windows in zip(*(part.column(i) for i in (2, 3, 4))):
                own = set(own.as_py())
                n.append(held_windows(own, [tuple(m.values()) for m in matches.as_py()], n_windows.as_py(), min_share))
                exact.append(n[-1] == len(own))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(np.array(n) / part.column(4).to_numpy()), pa.array(exact)],
                ["doc_id", "item_id", "share", "exact"])

    schema = pairs.select("doc_id", "item_id", F.lit(0.0).alias("share"), F.lit(True).alias("exact")).schema
    held = pairs.select("doc_id", "item_id", "own", "matches", "n_windows").mapInArrow(counted, schema).where(F.col("share") >= min_share)
    return held.groupBy("doc_id", "item_id").agg(F.max(F.struct("share", "exact")).alias("best")).select("doc_id", "item_id", "best.*")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = contaminated(docs, benchmark, doc_id, text, **options).select(F.col("doc_id").alias("_found")).distinct()
    found = written(found, "contaminated_ids")
    return docs.join(found, docs[doc_id].eqNullSafe(found["_found"]), "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item it holds."""
    return contaminated(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
