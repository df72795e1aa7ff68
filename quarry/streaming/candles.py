"""Streaming upsert of exchange candles: the latest valid fetch of each candle.

Each micro-batch quarantines invalid rows and reduces its valid fetches to the latest per
candle; those deltas are appended through an exactly-once batch log. Reading the table
merges the deltas with the same latest-fetch rule (ties: the kline text that sorts
last), so arrival order, batching and restarts cannot change the result; ``compact``
writes that merge as a snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.latest import latest_per_key
from quarry.sources.candles import CANDLE_COLUMNS, CANDLE_KEY, latest_fetches, split_candles
from quarry.sources.tables import stream_path
from quarry.streaming.batchlog import BATCH_BYTES, BatchLog
from quarry.workspace import fresh_dir

RAW_SCHEMA = "symbol string, interval string, fetched_at timestamp, kline array<string>"


def upsert_candles(spark: SparkSession, landing: str, out: str, checkpoint: str,
                   bytes_per_batch: int = BATCH_BYTES) -> BatchLog:
    deltas, quarantine = BatchLog(spark, f"{out}/deltas"), BatchLog(spark, f"{out}/quarantine")
    reader = spark.readStream.schema(RAW_SCHEMA).option("maxBytesPerTrigger", bytes_per_batch)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        valid, bad = split_candles(batch)
        quarantine.write(bad, batch_id)
        deltas.write(latest_fetches(valid), batch_id)

    q = (reader.parquet(landing).writeStream.foreachBatch(each_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return deltas


def current_candles(deltas: BatchLog) -> DataFrame:
    """The table as of now: one row per candle, the latest fetch across all deltas."""
    schema = (
        "symbol string, interval string, open_time timestamp, open double, high double, low double, close double, "
        "volume double, close_time timestamp, quote_volume double, n_trades bigint, taker_base_volume double, "
        "taker_quote_volume double, fetched_at timestamp, _kline_text string"
    )
    d = deltas.read(schema).drop("batch")
    return latest_per_key(d, CANDLE_KEY, ["fetched_at", "_kline_text"]).select(*CANDLE_COLUMNS)


def compact(spark: SparkSession, deltas: BatchLog, out: str) -> DataFrame:
    """Write the merged table (one row per candle) as a new snapshot folder and return it;
    readers can use the snapshot instead of merging every delta."""
    current_candles(deltas).write.parquet(out)
    return spark.read.parquet(out)


def candle_stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw candle fetches, upsert them, and return the compacted candle table."""
    base = fresh_dir(spark, "candle_stream_latest")
    deltas = upsert_candles(spark, stream_path(data_dir, "candles"), f"{base}/table", f"{base}/checkpoint")
    return compact(spark, deltas, f"{base}/snapshot")
