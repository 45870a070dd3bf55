"""Bars from the raw trade topic: VWAP bars of any width, totals, encoded
publications, moving averages and bar-series reports."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.functions import seconds_between, utc_day
from barsmith.operators.averages import trailing_mean
from barsmith.operators.bars import encode_bars as encode_bar_records
from barsmith.operators.bars import latest_bars, vwap_bars, window_totals
from barsmith.operators.dedupe import first_copies
from barsmith.operators.ticks import parse_ticks, with_record_arrival
from barsmith.plans.common import BAR_FIELDS, load_ticks, materialize, output_folder, sub
from barsmith.sources import read_table, write_keyed_records

# Publication stamp used when bars are encoded for a fixed, reproducible run.
ENCODE_AS_OF = dt.datetime(2025, 9, 12, tzinfo=dt.timezone.utc)


def tick_bars(spark: SparkSession, data_dir: str, width="1 second") -> DataFrame:
    """VWAP bars of ``width`` over every record of the raw trade topic."""
    ticks = load_ticks(spark, data_dir, BAR_FIELDS, with_arrival=True)
    return vwap_bars(ticks, width)


def publish_bars(bars: DataFrame, path: str) -> None:
    """Write bars as keyed JSON records, hash-partitioned by key."""
    write_keyed_records(encode_bar_records(bars), path)


def vwap_bars_1s(spark: SparkSession, data_dir: str, out_dir: str | None = None, *,
                 kafka_servers: str | None = None, bar_topic: str = "bars_out") -> DataFrame:
    """One-second bars per symbol, landed as a bar table and published as
    keyed JSON records (key = symbol, value = bar JSON), to a folder and,
    with ``kafka_servers``, to ``bar_topic``."""
    out = output_folder(spark, "vwap_bars_1s", out_dir)
    bars = materialize(tick_bars(spark, data_dir, "1 second"), sub(out, "bars"))
    publish_bars(bars, sub(out, "records"))
    if kafka_servers:
        write_keyed_records(encode_bar_records(bars), kafka={"kafka.bootstrap.servers": kafka_servers},
                            topic=bar_topic)
    return bars


def vwap_bars_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute bars per symbol (same rules as the one-second bars)."""
    return tick_bars(spark, data_dir, "1 minute")


def vwap_bars_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly bars per symbol (same rules as the one-second bars)."""
    return tick_bars(spark, data_dir, "1 hour")


def window_totals_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly traded value and size per symbol."""
    ticks = load_ticks(spark, data_dir, ("symbol", "price", "size", "time"))
    return window_totals(ticks, "1 hour")


def encode_bars(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One-second bars in their wire form (key, value), stamped with a fixed
    publication time, written as records partitioned by key."""
    ticks = load_ticks(spark, data_dir, BAR_FIELDS, with_arrival=True)
    bars = vwap_bars(ticks, "1 second", as_of=F.lit(ENCODE_AS_OF).cast("timestamp"))
    out = output_folder(spark, "encode_bars", out_dir)
    encoded = materialize(encode_bar_records(bars), sub(out, "encoded"))
    write_keyed_records(encoded, sub(out, "records"))
    return encoded


def dedup_vwap_bars_1s(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-second bars where a re-sent record (same value bytes as an earlier
    record) counts once; the first copy defines arrival order."""
    records = with_record_arrival(read_table(spark, data_dir, "tick_records"))
    first = first_copies(records.select("key", "value", "timestamp", "partition", "offset", "arrival"))
    ticks = parse_ticks(first, BAR_FIELDS, with_arrival=True)
    return vwap_bars(ticks, "1 second")


def latest_bar_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-null symbol's bar with the greatest start."""
    return latest_bars(tick_bars(spark, data_dir, "1 second"))


def moving_average_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing five-second mean of one-second bar prices per symbol."""
    bars = tick_bars(spark, data_dir, "1 second")
    return trailing_mean(bars, "5 seconds", "1 second", chunk="1 hour")


def moving_average_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing five-hour mean of hourly bar prices per symbol."""
    bars = tick_bars(spark, data_dir, "1 hour")
    return trailing_mean(bars, "5 hours", "1 hour", chunk="1 day")


def bar_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and day: bars, quiet stretches between consecutive bars
    and the longest one in whole seconds."""
    bars = tick_bars(spark, data_dir, "1 second").where(F.col("symbol").isNotNull())
    return bar_gaps(bars)


def bar_gaps(bars: DataFrame) -> DataFrame:
    day = bars.select("symbol", "start", "end", utc_day(F.col("start")).alias("day"))
    w = Window.partitionBy("symbol", "day").orderBy("start")
    gap = seconds_between(F.col("start"), F.lag("end").over(w))
    steps = day.select("symbol", "day", gap.alias("gap"))
    return steps.groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count(F.when(F.col("gap") > 0, 1)).alias("gaps"),
        F.coalesce(F.max(F.when(F.col("gap") > 0, F.floor("gap"))), F.lit(0)).cast("bigint").alias("longest_gap_s"),
    )


# DuckDB SQL for bars of width {width_us} microseconds over a decoded
# ticks view {source}; arrival order is (broker_time, partition, offset).
VWAP_BARS_SQL = """
SELECT symbol,
       CAST(sum(CAST(price AS DECIMAL(18,4)) * size) AS DOUBLE) / nullif(sum(size), 0) AS vwap_price_per_sec,
       last(volume ORDER BY broker_time, "partition", "offset") FILTER (WHERE volume IS NOT NULL) AS volume_till_now,
       CAST(sum(size) AS BIGINT) AS size_per_sec,
       last(time ORDER BY broker_time, "partition", "offset") AS last_data_time,
       last("isContinuous" ORDER BY broker_time, "partition", "offset") FILTER (WHERE "isContinuous" IS NOT NULL) AS "isContinuous",
       make_timestamp(b) AS start, make_timestamp(b + {width_us}) AS "end",
       TIMESTAMP '2025-09-12 00:00:00' AS "current_time"
FROM (SELECT *, epoch_us(time) - epoch_us(time) % {width_us} AS b FROM {source} WHERE time IS NOT NULL)
GROUP BY {group}symbol, b
"""

# DuckDB SQL for the trailing mean over the bars view `bars`.
TRAILING_MEAN_SQL = """
SELECT symbol, start, vwap_price_per_sec,
       round(avg(vwap_price_per_sec) OVER f, 6) AS ma_price,
       count(vwap_price_per_sec) OVER f AS ma_points
FROM bars
WINDOW f AS (PARTITION BY symbol ORDER BY start RANGE BETWEEN INTERVAL {lookback} PRECEDING AND CURRENT ROW)
"""

WINDOW_TOTALS_SQL = """
SELECT symbol, make_timestamp(b) AS start, make_timestamp(b + 3600000000) AS "end",
       CAST(sum(CAST(price AS DECIMAL(18,4)) * size) AS DOUBLE) AS notional, sum(size) AS size_total
FROM (SELECT *, epoch_us(time) - epoch_us(time) % 3600000000 AS b FROM ticks WHERE time IS NOT NULL)
GROUP BY symbol, b
"""

LATEST_BAR_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY start DESC) AS rn FROM bars WHERE symbol IS NOT NULL)
WHERE rn = 1
"""

BAR_GAPS_SQL = """
SELECT symbol, day, count(*) AS bars, count(*) FILTER (WHERE g > 0) AS gaps,
       CAST(coalesce(max(floor(g)) FILTER (WHERE g > 0), 0) AS BIGINT) AS longest_gap_s
FROM (SELECT symbol, CAST(start AS DATE) AS day,
             (epoch_us(start) - epoch_us(lag("end") OVER (PARTITION BY symbol, CAST(start AS DATE) ORDER BY start))) / 1e6 AS g
      FROM bars WHERE symbol IS NOT NULL)
GROUP BY ALL
"""

FIRST_COPY_TICKS_SQL = """
SELECT t.* FROM ticks t JOIN (
  SELECT "partition", "offset" FROM (
    SELECT "partition", "offset", row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS rn
    FROM tick_records) WHERE rn = 1) f USING ("partition", "offset")
"""
