"""From raw documents to a training mix.

``STAGES`` names the steps in order. Each takes (spark, docs, data_dir) and returns the
documents it keeps, with their columns; the last returns the mix, in which a document may occur
several times, numbered by ``copy``. ``run`` applies them to a folder's documents and writes
each step's result under the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontamination, line_dedup, mixing, simhash, toxicity
from quarry.llm.common import documents, unused_name, written
from quarry.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return toxicity.without_toxic(docs, read_table(spark, data_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    name = unused_name(docs)
    kept = line_dedup.without_repeated_lines(docs, counts=(name + "lines", name + "dropped"))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontamination.without_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mixed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix of a folder's documents."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
