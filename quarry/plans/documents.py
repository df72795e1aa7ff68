"""Jobs over the free-text ``documents`` corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import simple_tokens
from quarry.sources.tables import read_table


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every token of the simple tokenizer over the whole corpus. Tokens
    are exploded and counted with partial aggregation, so even the commonest word is
    reduced inside each task before the shuffle."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select(F.explode(simple_tokens(F.col("text"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")
    )


WORD_COUNT_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(string_split(translate(lower(text), ',.-''\\', '     '), ' ')) AS word FROM documents WHERE text IS NOT NULL)
GROUP BY word
"""
