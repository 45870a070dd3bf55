"""Candlesticks: opening, highest, lowest and closing price of a period.

Candles merge: those of a longer period follow from the shorter ones within it,
so ticks are read once, for the shortest period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions import floor_time
from barsmith.operators.bars import total_size

CANDLE_COLUMNS = ("symbol", "start", "open", "high", "low", "close", "size", "trades")


def candles(ticks: DataFrame, width="1 minute", order: str = "arrival") -> DataFrame:
    """One candle per symbol (null symbol is its own group) and ``width`` bucket
    of event time that holds a tick with a price. The first and last tick go by
    event time, then by arrival. ``size`` is null when no tick has one."""
    at = F.struct(F.col("time"), F.col(order))
    priced = ticks.where(F.col("time").isNotNull() & F.col("price").isNotNull())
    agg = priced.groupBy("symbol", floor_time(F.col("time"), width).alias("start")).agg(
        F.min_by("price", at).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", at).alias("close"), total_size(F.col("size")).alias("size"), F.count("*").alias("trades"))
    return agg.select(*CANDLE_COLUMNS)


def merge_candles(shorter: DataFrame, width) -> DataFrame:
    """Candles of ``width`` from candles of a width that divides it."""
    at = F.unix_micros("start")
    agg = shorter.groupBy("symbol", floor_time(F.col("start"), width).alias("_start")).agg(
        F.min_by("open", at).alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", at).alias("close"), total_size(F.col("size")).alias("size"), F.sum("trades").alias("trades"))
    return agg.withColumnRenamed("_start", "start").select(*CANDLE_COLUMNS)
