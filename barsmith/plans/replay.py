"""Final tables of the streaming jobs, computed in one batch pass.

The live jobs in ``barsmith.streaming`` read the raw topic as a stream; when
it is replayed one micro-batch per second of broker time they leave exactly
these tables. Computing them directly serves backfills after an outage and
audits of a live run (see ``operators.replay`` for the watermark rule)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions import seconds_between
from barsmith.operators.averages import trailing_mean
from barsmith.operators.dedupe import first_copies
from barsmith.operators.bars import vwap_bars
from barsmith.operators.replay import closed_by, final_watermark_micros, kept, mark_late, with_batch
from barsmith.operators.ticks import with_payload, with_record_arrival
from barsmith.operators.bars import latest_bars
from barsmith.plans.common import BAR_FIELDS, load_ticks
from barsmith.plans.feed import feed_ticks, ingest
from barsmith.sources import read_table
from barsmith.schemas import BAR_COLUMNS

DELAY = "1 minute"


def _marked_ticks(spark, data_dir, fields=BAR_FIELDS, delay=DELAY):
    t = with_batch(load_ticks(spark, data_dir, fields, with_arrival=True), "broker_time")
    return mark_late(t, delay)


def final_bars(spark: SparkSession, data_dir: str, width="1 second", delay=DELAY) -> DataFrame:
    """Bars the watermarked append stream publishes: kept ticks only, bars
    whose end is at or before the final watermark."""
    marked, wm = _marked_ticks(spark, data_dir, delay=delay)
    return closed_by(vwap_bars(kept(marked), width), final_watermark_micros(wm, delay))


def stream_final_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final one-second bars of the watermarked stream (1 minute delay)."""
    return final_bars(spark, data_dir, "1 second")


def stream_bars_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final-bar stream across a stop and restart on one checkpoint: the
    watermark and open bars survive, so the table equals one run's."""
    return final_bars(spark, data_dir, "1 second")


def stream_vwap_bars_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final one-minute bars of the watermarked stream."""
    return final_bars(spark, data_dir, "1 minute")


def stream_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-second moving average over the final one-second bars."""
    return trailing_mean(final_bars(spark, data_dir, "1 second"), "5 seconds", "1 second", chunk="1 hour")


def live_bars(spark: SparkSession, data_dir: str, delay=DELAY) -> DataFrame:
    """Bars of all kept ticks, open ones included (update-mode table)."""
    marked, _ = _marked_ticks(spark, data_dir, delay=delay)
    return vwap_bars(kept(marked), "1 second")


def stream_live_bars_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bars table an update-mode stream keeps fresh by upsert."""
    return live_bars(spark, data_dir)


def stream_latest_bar_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol latest bar table of the update-mode stream."""
    return latest_bars(live_bars(spark, data_dir))


def stream_late_tick_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks the watermarked stream drops as late, with their batch watermark."""
    marked, _ = _marked_ticks(spark, data_dir, ("symbol", "time"))
    late = marked.where("late")
    return late.select("partition", "offset", "symbol", "time", "broker_time",
                       seconds_between(F.col("broker_time"), F.col("time")).alias("lag_seconds"), "watermark")


def stream_dedupe_ticks(spark: SparkSession, data_dir: str, delay=DELAY) -> DataFrame:
    """Records kept by the watermarked dedupe stream: timed, not late, first
    of their value bytes among kept records; ``copies`` counts the value over
    the whole topic. One pass of two-stage aggregation on the value; the
    watermark join is a broadcast of per-second rows."""
    rec = with_record_arrival(read_table(spark, data_dir, "tick_records"))
    rec = with_payload(rec, F.col("value").cast("string"), ("time",))
    marked, _ = mark_late(with_batch(rec, "timestamp"), delay)
    first = first_copies(marked, only=F.col("time").isNotNull() & ~F.col("late"))
    return first.select("partition", "offset", "key", "value", F.col("timestamp").alias("broker_time"), "copies")


def stream_partial_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-batch job as written: each one-second broker batch reduced on
    its own, so a second spread over batches yields several partial bars."""
    t = with_batch(load_ticks(spark, data_dir, BAR_FIELDS, with_arrival=True), "broker_time")
    return vwap_bars(t, "1 second", group_by=("batch",)).select(*BAR_COLUMNS)


def stream_feed_to_bars(spark: SparkSession, data_dir: str, delay=DELAY) -> DataFrame:
    """Final one-second bars of the streaming service: frames filtered by
    subscription, batches by second of receipt, one-minute watermark."""
    records = ingest(read_table(spark, data_dir, "feed_frames"), read_table(spark, data_dir, "subscriptions"))
    marked, wm = mark_late(with_batch(feed_ticks(records), "received_at"), delay)
    return closed_by(vwap_bars(kept(marked), "1 second"), final_watermark_micros(wm, delay))


# DuckDB SQL: decoded ticks view `ticks` with each tick's batch watermark
# (greatest event time of earlier broker seconds minus one minute) and its
# late flag, written as a plain running maximum to test the plans above.
REPLAYED_TICKS_SQL = """
WITH per AS (SELECT date_trunc('second', broker_time) AS batch, max(time) AS mx
             FROM ticks WHERE time IS NOT NULL GROUP BY 1),
w AS (SELECT batch, max(mx) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    - INTERVAL 1 MINUTE AS watermark FROM per)
SELECT t.*, date_trunc('second', t.broker_time) AS batch, w.watermark,
       coalesce(t.time IS NOT NULL AND w.watermark IS NOT NULL AND t.time <= w.watermark, false) AS late
FROM ticks t LEFT JOIN w ON date_trunc('second', t.broker_time) = w.batch
"""

KEPT_TICKS_SQL = "SELECT * FROM replayed WHERE time IS NOT NULL AND NOT late"

CLOSED_BARS_SQL = """SELECT * FROM bars WHERE "end" <= (SELECT max(time) FROM ticks) - INTERVAL 1 MINUTE"""

LATE_QUARANTINE_SQL = """
SELECT "partition", "offset", symbol, time, broker_time, (epoch_us(broker_time) - epoch_us(time)) / 1e6 AS lag_seconds,
       watermark FROM replayed WHERE late
"""

# Over the forwarded payloads decoded as `ticks` (received_at as broker_time, frame id as offset).
PRICE_BOARD_SQL = """
WITH p AS (SELECT *, CAST(time AS DATE) AS day FROM ticks WHERE time IS NOT NULL AND price IS NOT NULL),
d AS (SELECT symbol, day, last(price ORDER BY time, broker_time, "offset") AS last_price, max(time) AS last_time,
             max(price) AS day_high, min(price) AS day_low, CAST(sum(size) AS BIGINT) AS day_size
      FROM p GROUP BY symbol, day),
b AS (SELECT *, (SELECT last(price ORDER BY e.time, e.broker_time, e."partition", e."offset") FROM earlier e
                 WHERE e.symbol = d.symbol AND e.price IS NOT NULL AND CAST(e.time AS DATE) < d.day) AS previous_close
      FROM d WHERE day = (SELECT max(day) FROM d x WHERE x.symbol = d.symbol))
SELECT symbol, last_price, last_time, day, day_high, day_low, day_size, previous_close,
       (last_price - previous_close) / nullif(previous_close, 0) * 100 AS change_pct
FROM b
"""

DEDUPED_KEPT_SQL = """
SELECT "partition", "offset", key, value, broker_time, copies FROM (
  SELECT r.*, k.broker_time, row_number() OVER (PARTITION BY r.value ORDER BY k.broker_time, r."partition", r."offset") AS rn
  FROM (SELECT *, count(*) OVER (PARTITION BY value) AS copies FROM tick_records) r
  JOIN kept k ON k."partition" = r."partition" AND k."offset" = r."offset")
WHERE rn = 1
"""
