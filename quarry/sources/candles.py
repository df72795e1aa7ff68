"""Exchange candles delivered as positional text arrays.

A raw row is ``(symbol, interval, fetched_at, kline)`` where ``kline`` holds, by position:
open time and close time (epoch milliseconds), open, high, low, close, volume, quote volume,
trade count, taker buy base volume, taker buy quote volume, and an ignored last item.
Overlapping fetch windows deliver the same candle more than once, first with provisional
values; the latest fetch is the truth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KLINE_ITEMS = 12
CANDLE_KEY = ["symbol", "interval", "open_time"]
CANDLE_COLUMNS = [
    "symbol", "interval", "open_time", "open", "high", "low", "close", "volume", "close_time",
    "quote_volume", "n_trades", "taker_base_volume", "taker_quote_volume", "fetched_at",
]
# Positions of the numeric kline items that must parse as finite numbers.
NUMERIC_ITEMS = list(range(11))


def _item(i: int) -> Column:
    return F.get(F.col("kline"), i).try_cast("double")


def _time(i: int) -> Column:
    return F.timestamp_millis(_item(i).cast("long"))


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def invalid_reason(kline: str = "kline") -> Column:
    """Why a raw candle row is unusable, or null when it is valid."""
    n = F.size(F.col(kline))
    all_numeric = F.lit(True)
    for i in NUMERIC_ITEMS:
        all_numeric = all_numeric & F.coalesce(_finite(_item(i)), F.lit(False))
    return (
        F.when(F.col(kline).isNull(), F.lit("missing kline"))
        .when(n != KLINE_ITEMS, F.concat(F.lit("expected 12 items, got "), n.cast("string")))
        .when(~all_numeric, F.lit("non-numeric or non-finite item"))
    )


def latest_fetches(valid: DataFrame) -> DataFrame:
    """The latest fetch of each candle among valid raw rows, typed by position.

    The fetch is chosen by its raw text, so only that is shuffled, and the columns are typed
    once per candle. ``_kline_text`` settles ties between fetches of one time."""
    raw = valid.select("symbol", "interval", _time(0).alias("open_time"), "fetched_at", F.array_join("kline", ",").alias("_kline_text"))
    best = raw.groupBy(*CANDLE_KEY).agg(F.max(F.struct("fetched_at", "_kline_text")).alias("_best")).select(*CANDLE_KEY, "_best.*")
    # The items before the last are numbers, so no comma is part of one.
    return best.withColumn("kline", F.split("_kline_text", ",")).select(
        *CANDLE_KEY,
        _item(1).alias("open"), _item(2).alias("high"), _item(3).alias("low"), _item(4).alias("close"),
        _item(5).alias("volume"),
        _time(6).alias("close_time"),
        _item(7).alias("quote_volume"),
        _item(8).cast("long").alias("n_trades"),
        _item(9).alias("taker_base_volume"), _item(10).alias("taker_quote_volume"),
        "fetched_at", "_kline_text",
    )


def tag_candles(raw: DataFrame) -> DataFrame:
    """Raw rows with the ``reason`` why one is unusable, else null."""
    return raw.withColumn("reason", invalid_reason())


def split_candles(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid raw rows, quarantined rows with a ``reason``)."""
    tagged = tag_candles(raw)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def latest_candles(raw: DataFrame) -> DataFrame:
    """One typed row per (symbol, interval, open time): the valid fetch with the latest
    ``fetched_at``; on a tie, the one whose comma-joined kline sorts last."""
    valid, _ = split_candles(raw)
    return latest_fetches(valid).select(*CANDLE_COLUMNS)

