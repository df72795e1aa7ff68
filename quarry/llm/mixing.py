"""Sampling documents so that each source takes its target share of all words.

**Targets.** Sources share the size of the whole corpus by weight. A source takes at most
``max_repeats`` times what it has; what it cannot take goes to the others by weight, until
no source is above its limit.

**Sampling.** A source that takes 2.3 times its words gets two certain copies of every
document. The rest, here 0.3 of its words, is drawn by Pareto order sampling. A document's chance
of one more copy grows with the root of its size, so that longer texts are repeated first. Each
document gets a random number ``u``, and documents are ranked by the odds of ``u`` over the odds of
their chance. Those ranked first are taken up to the source's remaining words. One document closes
the gap if that brings the total nearer.

The random numbers are hashes of the rows, so repeated runs agree whatever the partitioning.
The cut in the ranking is found from sums over bins, then exactly within one bin; no source is
sorted as a whole. Each row's copies then follow from its own hash and size and its source's cut,
so the documents are joined to one row a source and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import documents, written

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BINS = 4096


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(``source``, ``source_size``, ``target``) from one row (``source``, ``source_size``) a source.

    Weights go round in the order of the sources' code points, a missing source last. With
    limits ordered by limit over weight, the common level is the largest one that leaves the
    sources behind it below their limits. The windows see one row a source."""
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
    weighted = weighted.withColumn("most", F.col("source_size") * float(max_repeats)).withColumn("reach", F.col("most") / F.col("weight"))
    before = everything.orderBy("reach", "source").rowsBetween(Window.unboundedPreceding, -1)
    onward = everything.orderBy("reach", "source").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = weighted.withColumn("level", left / F.sum("weight").over(onward))
    common = F.max(F.when(F.col("level") <= F.col("reach"), F.col("level"))).over(everything)
    return level.withColumn("common", common).select(
        "source", "source_size", F.least("most", F.coalesce(F.col("common") * F.col("weight"), "most")).alias("target"))


def _with_source(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """``rows`` with the columns their source has in a table of one row a source."""
    columns = columns.withColumnRenamed("source", "_source")
    return rows.join(columns, rows["source"].eqNullSafe(columns["_source"]), "left").drop("_source")


def _rank(size: Column, row_hash: Column, unit: Column) -> Column:
    """A document's place among those of its source, from 0 to 1: r / (1 + r) for a ratio of odds r."""
    u = (F.shiftrightunsigned(row_hash, 11) + 0.5) / float(1 << 53)
    chance = F.least(F.lit(1.0), unit * F.sqrt(F.greatest(size, F.lit(1))))
    return u * (1 - chance) / (u * (1 - chance) + (1 - u) * chance)


def _source_cuts(rows: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """One row a source: its target, certain copies, and where its ranking is cut.

    Rows ranked before (``cut_rank``, ``cut_hash``) get one more copy, as do ``cut_rows`` of the equal
    rows at the cut and one row with ``closing_hash``."""
    # Whole numbers, so that the sums don't depend on the order of the rows.
    pull = F.floor(F.pow("size", F.lit(1.5))).cast("decimal(20,0)")
    sizes = written(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(pull).cast("double").alias("pull")), "source_sizes")
    targets = source_targets(sizes.select("source", "source_size"), weights, max_repeats)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("certain", F.floor(ratio)).withColumn("rest", F.col("target") - F.col("certain") * F.col("source_size"))
    targets = _with_source(targets, sizes.select("source", "pull")).withColumn(
        "unit", F.when(F.col("pull") > 0, F.col("rest") / F.col("pull")).otherwise(0.0))
    targets = written(targets.drop("pull"), "source_targets")

    ranked = _with_source(rows, targets.select("source", "rest", "unit").where("unit > 0")).where("unit is not null")
    ranked = ranked.withColumn("rank", _rank(F.col("size"), F.col("row_hash"), F.col("unit"))).withColumn("bin", F.floor(F.col("rank") * BINS))
    bins = ranked.groupBy("source", "bin", "rest").agg(F.sum("size").alias("words"))
    bins = bins.withColumn("before", F.sum("words").over(Window.partitionBy("source").orderBy("bin")) - F.col("words"))
    cut_bins = written(bins.where("before <= rest").groupBy("source").agg(
        F.max("bin").alias("cut_bin"), F.max("before").alias("cut_before")), "sampling_bins")
    inside = _with_source(ranked, cut_bins).where("bin = cut_bin").groupBy("source", "rank", "row_hash", "size", "rest", "cut_before").agg(
        (F.count(F.lit(1)) * F.col("size")).alias("words"))
    along = Window.partitionBy("source").orderBy("rank", "row_hash").rowsBetween(Window.unboundedPreceding, -1)
    inside = inside.withColumn("left", F.col("rest") - F.col("cut_before") - F.coalesce(F.sum("words").over(along), F.lit(0)))
    cuts = inside.where("words > left").groupBy("source").agg(F.min(F.struct("rank", "row_hash", "size", "left")).alias("cut"))
    cut_rows = F.floor(F.greatest(F.col("cut.left"), F.lit(0.0)) / F.col("cut.size"))
    cuts = written(cuts.select("source", F.col("cut.rank").alias("cut_rank"), F.col("cut.row_hash").alias("cut_hash"), cut_rows.alias("cut_rows"),
                               (F.col("cut.left") - cut_rows * F.col("cut.size")).alias("gap")), "sampling_cuts")

    behind = _with_source(ranked, cuts).where("(rank, row_hash) > (cut_rank, cut_hash) and abs(gap - size) < gap")
    closing = behind.groupBy("source").agg(F.min(F.struct(F.abs(F.col("gap") - F.col("size")), "rank", "row_hash")).alias("closing"))
    cuts = _with_source(cuts, closing.select("source", F.col("closing.row_hash").alias("closing_hash")))
    return written(_with_source(targets, cuts.drop("gap")), "source_cuts")


def _with_copies(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """``rows`` (``row_hash``, ``source``, ``size`` and others) with their source's columns and ``copies``."""
    rows = _with_source(rows, cuts)
    at_cut, closes = (F.coalesce(F.col("row_hash") == F.col(c), F.lit(False)) for c in ("cut_hash", "closing_hash"))
    before = F.struct(_rank(F.col("size"), F.col("row_hash"), F.col("unit")), "row_hash") < F.struct("cut_rank", "cut_hash")
    more = F.when(F.col("unit") == 0, F.lit(False)).when(F.col("cut_hash").isNull(), F.lit(True)).otherwise(before)
    # Only equal rows at the cut, or equal to the closing one, have to be numbered; others are told apart by their hash.
    alike = F.row_number().over(Window.partitionBy("source", "row_hash").orderBy(F.lit(0)))
    taken = F.when(at_cut, F.col("cut_rows")).otherwise(F.lit(0)) + closes.cast("long")
    ordinary = rows.where(~(at_cut | closes)).withColumn("copies", F.col("certain") + more.cast("long"))
    return ordinary.union(rows.where(at_cut | closes).withColumn("copies", F.col("certain") + (alike <= taken).cast("long")))


def _sized(docs: DataFrame, doc_id: str, text: str, source: str, *others: Column) -> DataFrame:
    return docs.select(F.xxhash64(doc_id, source, text).alias("row_hash"), F.col(source).alias("source"),
                       word_count(F.col(text)).alias("size"), *others)


def mixture(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
            weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often the mix takes each document.

    One row per row of ``docs``: ``row_hash`` (of id, source and text), ``doc_id``, ``source``,
    ``size`` in words, ``source_size``, ``target``, ``copies`` and ``taken`` words. Documents
    without words take part with size 0; a missing source is a source. Rows that are repeated
    are separate documents."""
    rows = written(_sized(docs, doc_id, text, source, F.col(doc_id).alias("doc_id")), "document_sizes")
    return _with_copies(rows, _source_cuts(rows, weights, max_repeats)).select(
        "row_hash", "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
          weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the mix takes it, numbered by ``copy``.

    A column of ``docs`` named ``copy`` is replaced; all others stay as they are."""
    cuts = _source_cuts(written(_sized(docs, doc_id, text, source), "document_sizes"), weights, max_repeats)
    whole = F.struct(*(c for c in docs.columns if c != "copy")).alias("document")
    out = _with_copies(_sized(docs, doc_id, text, source, whole), cuts).where("copies > 0")
    return out.select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).select("document.*", "copy")


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, target and taken words of every document in the mix of all sources."""
    return mixture(documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source")
