"""Connected components of a link table, found with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.workspace import shared_root


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns ``a`` and ``b`` of one orderable type, one row per link in
    either direction; links of a node to itself say nothing and are ignored. The result has
    one row per linked node: ``node`` and ``component``.

    Two alternating steps turn each component into a star around its smallest node: first
    every node passes its smallest neighbour to its larger neighbours, then to its smaller
    ones. The number of links never grows, and the rounds needed grow with the logarithm of
    the longest path. Each round is checkpointed in the shared folder, so neither lineage
    nor a lost executor brings earlier rounds back.
    """
    shared_root(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = links.checkpoint()
    before = None
    for _ in range(max_rounds):
        around = _both_ways(links)
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Here b < a in every row, so a's smallest neighbour is the smallest b.
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.col("b").alias("x"), "m").where("x <> m").toDF("a", "b")
        links = small.union(low.toDF("a", "b")).distinct().checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = now
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
