"""Join helpers: broadcasting only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.workspace import shared_root

# Dimension tables at or below this many rows are broadcast into joins.
BROADCAST_MAX_ROWS = 100_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, materialize: bool = False) -> DataFrame:
    """Mark ``df`` for broadcast when it is proven small; otherwise leave the join to the
    planner (sort-merge, or AQE's runtime switch to broadcast).

    With ``materialize`` the rows are first checkpointed into the shared checkpoint
    folder, so a side that is expensive to derive (a distinct key set, an aggregate) is
    computed once for both the size check and the join."""
    if materialize:
        shared_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    return F.broadcast(df) if has_at_most(df, max_rows) else df
