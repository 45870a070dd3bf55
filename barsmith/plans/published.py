"""Jobs over the published one-second bar topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions import arrival_key, seconds_between, utc_day
from barsmith.operators.averages import trailing_mean
from barsmith.operators.bars import decode_bars
from barsmith.operators.published import DECODED, consolidate, publications, rollup, upsert_last_write
from barsmith.plans.bars import tick_bars
from barsmith.plans.common import materialize, output_folder
from barsmith.schemas import BAR_COLUMNS
from barsmith.sources import read_table


def decoded_bar_records(spark: SparkSession, data_dir: str, with_arrival: bool = False) -> DataFrame:
    """Decoded published bars, optionally with their arrival-order key."""
    out = decode_bars(read_table(spark, data_dir, "bar_records"))
    if with_arrival:
        out = out.withColumn("arrival", arrival_key(F.col("broker_time"), F.col("partition"), F.col("offset")))
    return out


def read_published_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published record decoded into a typed bar."""
    return decode_bars(read_table(spark, data_dir, "bar_records"))


def _publications(spark, data_dir) -> DataFrame:
    return publications(decoded_bar_records(spark, data_dir, with_arrival=True))


def dedupe_replayed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct publication (its earliest record) with the
    number of copies; replays and re-sends fold into it."""
    return _publications(spark, data_dir).select(*DECODED, "copies")


def consolidated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return consolidate(_publications(spark, data_dir))


def consolidate_published_bars(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge partial bars into one final bar per symbol and second, landed
    as the consolidated bar table."""
    out = output_folder(spark, "consolidate_published_bars", out_dir)
    return materialize(consolidated_bars(spark, data_dir), out)


def published_bar_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds published as two or more partial bars: publications, records
    (copies included) and the first and last publication stamps over all
    those records."""
    pubs = _publications(spark, data_dir)
    agg = pubs.groupBy("symbol", "start").agg(
        F.count(F.lit(1)).alias("publications"), F.sum("copies").alias("records"),
        F.min("first_stamp").alias("first_published"), F.max("last_stamp").alias("last_published"))
    return agg.where(F.col("publications") >= 2)


def upsert_published_bars(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The bars table after applying every record as an upsert by (symbol,
    start) in arrival order; later partial bars overwrite earlier ones."""
    table = upsert_last_write(decoded_bar_records(spark, data_dir, with_arrival=True))
    out = output_folder(spark, "upsert_published_bars", out_dir)
    return materialize(table.select("symbol", "start", "end", "vwap_price_per_sec", "volume_till_now",
                                    "size_per_sec", "last_data_time", "isContinuous", "current_time",
                                    "partition", "offset"), out)


def published_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing five-second mean over the merged published bars."""
    return trailing_mean(consolidated_bars(spark, data_dir), "5 seconds", "1 second", chunk="1 hour")


def published_bars_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged published bars rolled up to one-minute bars per symbol."""
    return rollup(consolidated_bars(spark, data_dir), "1 minute")


def publish_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and day of the bar: how long after its end each bar was
    published (first record of each publication)."""
    pubs = _publications(spark, data_dir).where(F.col("current_time").isNotNull() & F.col("end").isNotNull())
    lat = pubs.withColumn("latency", seconds_between(F.col("current_time"), F.col("end")))
    return lat.groupBy("symbol", utc_day(F.col("start")).alias("day")).agg(
        F.count(F.lit(1)).alias("publications"), F.avg("latency").alias("avg_latency_s"),
        F.max("latency").alias("max_latency_s"), F.count(F.when(F.col("latency") > 1, 1)).alias("over_1s"))


def backfill_bar_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild one-second bars from the whole raw topic and merge them into
    the published history: a recomputed second replaces the published one.

    The merge is one aggregate over the union keyed by (symbol, start),
    preferring the recomputed row, so neither side is joined to the other."""
    fresh = tick_bars(spark, data_dir, "1 second").withColumn("source", F.lit("ticks"))
    published = consolidated_bars(spark, data_dir).select(*BAR_COLUMNS).withColumn("source", F.lit("published"))
    both = fresh.unionByName(published).withColumn("_prefer", F.when(F.col("source") == "ticks", 0).otherwise(1))
    cols = [c for c in BAR_COLUMNS if c not in ("symbol", "start")] + ["source"]
    merged = both.groupBy("symbol", "start").agg(*[F.min_by(c, "_prefer").alias(c) for c in cols])
    out = output_folder(spark, "backfill_bar_table", out_dir)
    return materialize(merged.select(*BAR_COLUMNS, "source"), out)


# DuckDB SQL over the decoded bars view `decoded`, to test the plans above.
PUBLICATIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY symbol, vwap_price_per_sec, volume_till_now,
         size_per_sec, last_data_time, "isContinuous", start, "end") AS copies
  FROM decoded
  WINDOW w AS (PARTITION BY symbol, vwap_price_per_sec, volume_till_now, size_per_sec, last_data_time,
               "isContinuous", start, "end" ORDER BY broker_time, "partition", "offset"))
WHERE rn = 1
"""

CONSOLIDATED_SQL = """
SELECT symbol, start, start + INTERVAL 1 SECOND AS "end",
       CAST(sum(CAST(vwap_price_per_sec AS DECIMAL(24,8)) * size_per_sec) FILTER (WHERE vwap_price_per_sec IS NOT NULL AND size_per_sec IS NOT NULL) AS DOUBLE)
           / nullif(sum(size_per_sec), 0) AS vwap_price_per_sec,
       last(volume_till_now ORDER BY "current_time" NULLS FIRST, broker_time, "partition", "offset")
           FILTER (WHERE volume_till_now IS NOT NULL) AS volume_till_now,
       sum(size_per_sec) AS size_per_sec,
       last(last_data_time ORDER BY "current_time" NULLS FIRST, broker_time, "partition", "offset") AS last_data_time,
       last("isContinuous" ORDER BY "current_time" NULLS FIRST, broker_time, "partition", "offset")
           FILTER (WHERE "isContinuous" IS NOT NULL) AS "isContinuous",
       last("current_time" ORDER BY "current_time" NULLS FIRST, broker_time, "partition", "offset") AS "current_time",
       count(*) AS parts
FROM pubs WHERE start IS NOT NULL GROUP BY symbol, start
"""

BAR_SPLITS_SQL = """
SELECT p.symbol, p.start, p.publications, r.records, r.first_published, r.last_published
FROM (SELECT symbol, start, count(*) AS publications FROM pubs GROUP BY ALL HAVING count(*) >= 2) p
JOIN (SELECT symbol, start, count(*) AS records, min("current_time") AS first_published,
             max("current_time") AS last_published FROM decoded GROUP BY ALL) r
  ON p.symbol IS NOT DISTINCT FROM r.symbol AND p.start IS NOT DISTINCT FROM r.start
"""

UPSERTED_BARS_SQL = """
SELECT symbol, start, "end", vwap_price_per_sec, volume_till_now, size_per_sec, last_data_time, "isContinuous",
       "current_time", "partition", "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, start ORDER BY broker_time DESC, "partition" DESC, "offset" DESC) AS rn
  FROM decoded WHERE symbol IS NOT NULL AND start IS NOT NULL) WHERE rn = 1
"""

PUBLISHED_1M_SQL = """
SELECT symbol,
       CAST(sum(CAST(vwap_price_per_sec AS DECIMAL(24,8)) * size_per_sec) FILTER (WHERE vwap_price_per_sec IS NOT NULL AND size_per_sec IS NOT NULL) AS DOUBLE)
           / nullif(sum(size_per_sec), 0) AS vwap_price_per_sec,
       last(volume_till_now ORDER BY start) FILTER (WHERE volume_till_now IS NOT NULL) AS volume_till_now,
       sum(size_per_sec) AS size_per_sec, last(last_data_time ORDER BY start) AS last_data_time,
       last("isContinuous" ORDER BY start) FILTER (WHERE "isContinuous" IS NOT NULL) AS "isContinuous",
       date_trunc('minute', start) AS start, date_trunc('minute', start) + INTERVAL 1 MINUTE AS "end",
       TIMESTAMP '2025-09-12 00:00:00' AS "current_time"
FROM merged GROUP BY symbol, date_trunc('minute', start)
"""

PUBLISH_LATENCY_SQL = """
SELECT symbol, CAST(start AS DATE) AS day, count(*) AS publications,
       avg((epoch_us("current_time") - epoch_us("end")) / 1e6) AS avg_latency_s,
       max((epoch_us("current_time") - epoch_us("end")) / 1e6) AS max_latency_s,
       count(*) FILTER (WHERE epoch_us("current_time") - epoch_us("end") > 1000000) AS over_1s
FROM pubs WHERE "current_time" IS NOT NULL AND "end" IS NOT NULL GROUP BY ALL
"""

BACKFILL_SQL = """
SELECT symbol, vwap_price_per_sec, volume_till_now, size_per_sec, last_data_time, "isContinuous", start, "end",
       "current_time", 'ticks' AS source FROM bars
UNION ALL
SELECT m.symbol, m.vwap_price_per_sec, m.volume_till_now, m.size_per_sec, m.last_data_time, m."isContinuous",
       m.start, m."end", m."current_time", 'published' AS source
FROM merged m ANTI JOIN bars b ON m.symbol IS NOT DISTINCT FROM b.symbol AND m.start = b.start
"""
