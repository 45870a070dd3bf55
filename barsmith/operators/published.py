"""The published bar topic: publications, merging partial bars, upserts.

A per-batch bar job publishes one partial bar per micro-batch for a second
whose ticks span batches, and a replayed batch publishes copies. A
*publication* is a distinct set of bar figures (every decoded field but the
publication stamp); its first record in arrival order stands for it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions import duration_micros, floor_time, last_by, last_non_null
from barsmith.functions.order import split_arrival
from barsmith.operators.bars import add_micros, ratio, total_size, traded_value
from barsmith.schemas import BAR_COLUMNS

IDENTITY = tuple(c for c in BAR_COLUMNS if c != "current_time")
DECODED = ("partition", "offset", "broker_time", "key") + BAR_COLUMNS


def publications(decoded: DataFrame, order: str = "arrival") -> DataFrame:
    """One row per publication: the decoded columns of its earliest record,
    ``copies`` (the number of its records) and ``first_stamp`` /
    ``last_stamp`` (least and greatest publication stamp of its copies).

    A replayed batch may copy one publication very many times, so copies are
    folded by a two-stage hash aggregate (map-side combine first), not by a
    window over the publication; the earliest record's position comes back
    out of its packed arrival key."""
    per_key = decoded.groupBy(*IDENTITY, "key").agg(
        F.count(F.lit(1)).alias("_n"), F.min(order).alias("_first"),
        F.min_by("current_time", order).alias("_stamp"),
        F.min("current_time").alias("_fs"), F.max("current_time").alias("_ls"))
    agg = per_key.groupBy(*IDENTITY).agg(
        F.sum("_n").alias("copies"), F.min("_first").alias(order), F.min_by("key", "_first").alias("key"),
        F.min_by("_stamp", "_first").alias("current_time"),
        F.min("_fs").alias("first_stamp"), F.max("_ls").alias("last_stamp"))
    ts, part, offset = split_arrival(F.col(order))
    return agg.select(part.alias("partition"), offset.alias("offset"), ts.alias("broker_time"), "key",
                      *BAR_COLUMNS, "copies", "first_stamp", "last_stamp", order)


def consolidate(pubs: DataFrame, order: str = "arrival") -> DataFrame:
    """Merge the publications of each (symbol, start) into one final bar.

    Sizes add up; the price is the size-weighted mean of the partial prices;
    running volume and flag are the latest non-null values in publication
    order (publication stamp, then arrival); the last tick time and stamp
    come from the latest publication. Publications are first ranked inside
    their (symbol, start) group, so the merge itself is a hash aggregate on
    the same partitioning."""
    parts = pubs.where(F.col("start").isNotNull())
    rank = F.row_number().over(Window.partitionBy("symbol", "start").orderBy("current_time", order))
    ranked = parts.withColumn("_rank", rank)
    r = F.col("_rank")
    weighted = traded_value(F.col("vwap_price_per_sec"), F.col("size_per_sec"))
    agg = ranked.groupBy("symbol", "start").agg(
        weighted.alias("_weighted"),
        total_size(F.col("size_per_sec")).alias("size_per_sec"),
        last_non_null(F.col("volume_till_now"), r).alias("volume_till_now"),
        last_by(F.col("last_data_time"), r).alias("last_data_time"),
        last_non_null(F.col("isContinuous"), r).alias("isContinuous"),
        last_by(F.col("current_time"), r).alias("current_time"),
        F.count(F.lit(1)).alias("parts"),
    )
    return agg.select(
        "symbol", "start", add_micros(F.col("start"), 1_000_000).alias("end"),
        ratio(F.col("_weighted"), F.col("size_per_sec")).alias("vwap_price_per_sec"),
        "volume_till_now", "size_per_sec", "last_data_time", "isContinuous", "current_time", "parts")


def rollup(bars: DataFrame, width="1 minute") -> DataFrame:
    """Roll final bars up into wider bars per symbol (start floored to
    ``width``); sizes add up, prices are size-weighted, running values are
    the latest non-null by bar start."""
    w = duration_micros(width)
    keyed = bars.withColumn("_bucket", floor_time(F.col("start"), w)).withColumn("_o", F.unix_micros("start"))
    o = F.col("_o")
    weighted = traded_value(F.col("vwap_price_per_sec"), F.col("size_per_sec"))
    agg = keyed.groupBy("symbol", "_bucket").agg(
        weighted.alias("_weighted"),
        total_size(F.col("size_per_sec")).alias("size_per_sec"),
        last_non_null(F.col("volume_till_now"), o).alias("volume_till_now"),
        last_by(F.col("last_data_time"), o).alias("last_data_time"),
        last_non_null(F.col("isContinuous"), o).alias("isContinuous"),
    )
    return agg.select(
        "symbol", ratio(F.col("_weighted"), F.col("size_per_sec")).alias("vwap_price_per_sec"),
        "volume_till_now", "size_per_sec", "last_data_time", "isContinuous",
        F.col("_bucket").alias("start"), add_micros(F.col("_bucket"), w).alias("end"),
        F.current_timestamp().alias("current_time"))


def upsert_last_write(decoded: DataFrame, order: str = "arrival") -> DataFrame:
    """Apply records as upserts keyed by (symbol, start), last write wins:
    the latest record per key in arrival order, with its position."""
    keyed = decoded.where(F.col("symbol").isNotNull() & F.col("start").isNotNull())
    cols = ("end", "vwap_price_per_sec", "volume_till_now", "size_per_sec", "last_data_time",
            "isContinuous", "current_time", "partition", "offset")
    return keyed.groupBy("symbol", "start").agg(*[last_by(F.col(c), F.col(order)).alias(c) for c in cols])
