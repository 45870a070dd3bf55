"""Tables behind price charts: candlesticks, the market as one line, symbols that
move alike, and bars repaired after the fact."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.bars import encode_bars
from barsmith.operators.candles import candles, merge_candles
from barsmith.operators.corrections import corrected_bars
from barsmith.operators.market import market_line, most_correlated, price_moves
from barsmith.operators.replay import mark_late, with_batch
from barsmith.plans.common import BAR_FIELDS, load_ticks, materialize, output_folder, sub
from barsmith.plans.replay import DELAY, final_bars
from barsmith.schemas import BAR_COLUMNS
from barsmith.sources import write_keyed_records
from barsmith.streaming.sinks import UpsertTable

# Each width is merged from the one before.
CANDLE_WIDTHS = {"1m": "1 minute", "5m": "5 minutes", "1h": "1 hour", "1d": "1 day"}


def candle_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Candlesticks of the raw trade topic by minute, five minutes, hour and
    day, each landed as a table of its own in the folder of its width. Returns
    all of them with their ``width``."""
    out = output_folder(spark, "candle_tables", out_dir)
    ticks, tables = load_ticks(spark, data_dir, ("symbol", "price", "size", "time"), with_arrival=True), []
    for name, width in CANDLE_WIDTHS.items():
        table = merge_candles(tables[-1], width) if tables else candles(ticks, width)
        tables.append(materialize(table, sub(out, name)))
    named = [t.select(F.lit(name).alias("width"), "*") for name, t in zip(CANDLE_WIDTHS, tables, strict=True)]
    return reduce(DataFrame.union, named)


def market_line_1s(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole market as one line by the second: the mean change of all
    symbols since their first trade of the day, with risers and fallers."""
    return market_line(load_ticks(spark, data_dir, ("symbol", "price", "time"), with_arrival=True))


def correlated_symbols(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """For each symbol, the ten others to show beside it: those whose
    five-minute price moves correlate most with its own."""
    out = output_folder(spark, "correlated_symbols", out_dir)
    moves = price_moves(load_ticks(spark, data_dir, ("symbol", "price", "time"), with_arrival=True))
    return most_correlated(materialize(moves, sub(out, "moves")))


def correct_late_bars(spark: SparkSession, data_dir: str, out_dir: str | None = None, *, live_bars: str | None = None) -> DataFrame:
    """Recompute the seconds from which the bar stream dropped late trades,
    publish them as keyed JSON records and put them in place of the stream's.

    ``live_bars`` is the bar table that a stream keeps (see
    ``streaming.jobs.start_live_bars``); without it, the table that the final-bar
    stream leaves is written to ``<out>/bars`` first."""
    out = output_folder(spark, "correct_late_bars", out_dir)
    marked, _ = mark_late(with_batch(load_ticks(spark, data_dir, BAR_FIELDS, with_arrival=True), "broker_time"), DELAY)
    fixed = materialize(corrected_bars(marked), sub(out, "corrected"))
    write_keyed_records(encode_bars(fixed), sub(out, "records"))
    table = UpsertTable(live_bars or sub(out, "bars"), ("symbol", "start"))
    if live_bars is None:
        table.write(final_bars(spark, data_dir), 0)
    table.append(fixed.select(*BAR_COLUMNS))
    return fixed


CANDLES_SQL = """
WITH w(width, us) AS (VALUES ('1m', 60000000), ('5m', 300000000), ('1h', 3600000000), ('1d', 86400000000))
SELECT width, symbol, make_timestamp(epoch_us(time) - epoch_us(time) % us) AS start,
       first(price ORDER BY time, broker_time, "partition", "offset") AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY time, broker_time, "partition", "offset") AS close, CAST(sum(size) AS BIGINT) AS size, count(*) AS trades
FROM ticks, w WHERE time IS NOT NULL AND price IS NOT NULL
GROUP BY ALL
"""

# Over the views of a replayed stream: all ticks with their late mark (`replayed`), and bars of all (`bars`) and kept ticks (`streamed`).
CORRECTED_BARS_SQL = """
SELECT b.*, n.late_ticks, s.vwap_price_per_sec AS streamed_vwap, s.size_per_sec AS streamed_size
FROM bars b
JOIN (SELECT symbol, date_trunc('second', time) AS start, count(*) AS late_ticks FROM replayed WHERE late GROUP BY ALL) n
  ON b.symbol IS NOT DISTINCT FROM n.symbol AND b.start = n.start
LEFT JOIN streamed s ON b.symbol IS NOT DISTINCT FROM s.symbol AND b.start = s.start
"""

MARKET_LINE_SQL = """
WITH t AS (SELECT symbol, price, CAST(time AS DATE) AS day, date_trunc('second', time) AS start,
                  row_number() OVER (ORDER BY time, broker_time, "partition", "offset") AS n
           FROM ticks WHERE symbol IS NOT NULL AND time IS NOT NULL AND price > 0),
opened AS (SELECT symbol, day, arg_min(price, n) AS opening FROM t GROUP BY ALL),
latest AS (SELECT symbol, day, start, arg_max(price, n) AS price FROM t GROUP BY ALL),
seconds AS (SELECT DISTINCT t.day, t.start, o.symbol, opening FROM t JOIN opened o ON t.day = o.day)
SELECT s.start, count(*) AS symbols, 100 * avg(price / opening) AS line,
       count(*) FILTER (price > opening) AS risen, count(*) FILTER (price < opening) AS fallen
FROM seconds s ASOF JOIN latest l ON s.symbol = l.symbol AND s.day = l.day AND s.start >= l.start
GROUP BY s.start
"""

CORRELATED_SYMBOLS_SQL = """
WITH t AS (SELECT symbol, price, CAST(time AS DATE) AS day, epoch_us(time) // 300000000 AS slot,
                  row_number() OVER (ORDER BY time, broker_time, "partition", "offset") AS n
           FROM ticks WHERE symbol IS NOT NULL AND time IS NOT NULL AND price > 0),
latest AS (SELECT symbol, day, slot, arg_max(price, n) AS price FROM t GROUP BY ALL),
slots AS (SELECT day, unnest(range(min(slot), max(slot) + 1)) AS slot FROM t GROUP BY day),
grid AS (SELECT symbol, day, slot FROM slots, (SELECT DISTINCT symbol FROM t)),
prices AS (SELECT g.*, price FROM grid g ASOF JOIN latest l ON g.symbol = l.symbol AND g.day = l.day AND g.slot >= l.slot),
moves AS (SELECT symbol, slot, ln(price) - ln(lag(price) OVER (PARTITION BY symbol, day ORDER BY slot)) AS move FROM prices),
pairs AS (SELECT a.symbol, b.symbol AS peer, round(corr(a.move, b.move), 6) AS correlation, count(*) AS slots
          FROM moves a JOIN moves b ON a.slot = b.slot AND a.symbol <> b.symbol
          WHERE a.move IS NOT NULL AND b.move IS NOT NULL
          GROUP BY ALL HAVING count(*) >= 30 AND min(a.move) < max(a.move) AND min(b.move) < max(b.move))
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, peer) AS INT) AS rank, peer, correlation, slots
FROM pairs QUALIFY rank <= 10
"""
