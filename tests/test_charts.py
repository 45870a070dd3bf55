"""Chart tables and streams: candles, quotes at trades, corrected bars, the
price chart and board, copies dropped live, and backlogs. Trades, books and
subscriptions are made up for these tests."""

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from barsmith.operators.asof import with_value_before
from barsmith.operators.bars import vwap_bars
from barsmith.operators.candles import candles, merge_candles
from barsmith.operators.ticks import parse_ticks
from barsmith.plans import charts, replay
from barsmith.schemas import BAR_COLUMNS, RECORD_SCHEMA
from barsmith.sources import read_frames_stream, read_records_stream, read_table
from barsmith.streaming import jobs
from barsmith.streaming.sinks import UpsertTable
from tests.golden import EPOCH_US, T0, payload, record, write_records

NOW = {"availableNow": True}


def run(*queries):
    for query in queries:
        query.awaitTermination()
        assert query.exception() is None


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


def trades(seed=5, n=600, partitions=3):
    """Records in broker order: mostly on time, some late by seconds or minutes, some sent again."""
    draw, clock, out = random.Random(seed), 0.0, []
    for i in range(n):
        clock += draw.expovariate(3.0)
        lag = draw.choice([0.2] * 8 + [2.0, 65.0, 200.0])
        value = payload(draw.choice(["A", "B", "0099Z"]), int((clock - lag) * 1000), draw.choice([10.0, 10.5, 11.25, None]),
                        draw.choice([0, 1, 5]), i, draw.choice([True, False, None]))
        out.append((clock, value))
        if draw.random() < 0.1:
            out.append((clock + draw.choice([0.01, 2.0, 90.0]), value))
    out.sort()
    at = [0] * partitions
    records = []
    for clock, value in out:
        p = draw.randrange(partitions)
        records.append(record(value, "k", p, at[p], T0 + dt.timedelta(seconds=clock)))
        at[p] += 1
    return records


def arrivals(spark, folder, records, cuts):
    """Write one file after the other, and let the caller run its streams in between."""
    os.makedirs(folder, exist_ok=True)
    edges = [0, *cuts, len(records)]
    for n, (lo, hi) in enumerate(zip(edges, edges[1:], strict=False)):
        write_records(spark, os.path.join(folder, f"part-{n:03d}.parquet"), records[lo:hi], 1_700_000_000 + n)
        yield read_records_stream(spark, folder)


def test_longer_candles_follow_from_shorter_ones(spark):
    records = spark.createDataFrame(trades(), RECORD_SCHEMA)
    ticks = parse_ticks(records, ("symbol", "price", "size", "time"), with_arrival=True)
    assert rows_of(merge_candles(candles(ticks, "1 minute"), "5 minutes")) == rows_of(candles(ticks, "5 minutes"))


def test_candle_of_hand_made_ticks(spark):
    made = [("A", 100, 5.0, 1), ("A", 50, 7.0, None), ("A", 900, 4.0, 2), ("A", 900, 6.0, 3), ("A", 70, None, 9), (None, 60_000, 1.0, None)]
    rows = [record(payload(s, ms, p, z, None, None), None, 0, i, T0) for i, (s, ms, p, z) in enumerate(made)]
    found = candles(parse_ticks(spark.createDataFrame(rows, RECORD_SCHEMA), with_arrival=True)).drop("start")
    assert rows_of(found) == [("A", 7.0, 7.0, 4.0, 6.0, 6, 4), (None, 1.0, 1.0, 1.0, 1.0, None, 1)]


@pytest.mark.parametrize("chunk", ["1 second", "1 hour"])
def test_value_before_equals_a_loop(spark, chunk):
    draw = random.Random(2)
    rows = [(draw.choice("ab"), T0 + dt.timedelta(seconds=draw.choice([draw.random() * 30, 5])), i, draw.choice([None, None, i]))
            for i in range(300)]
    found = with_value_before(spark.createDataFrame(rows, "k string, t timestamp, i int, v int"), F.col("v"), "last", ["k"], "t", "i", chunk)
    want, last = {}, {}
    for k, _, i, v in sorted(rows, key=lambda r: (r[1], r[2])):
        want[i] = last.get(k)
        last[k] = last.get(k) if v is None else v
    assert {r.i: r["last"] for r in found.collect()} == want


def test_corrections_repair_the_live_table(spark, tmp_path, sf001_dir):
    fixed = charts.correct_late_bars(spark, sf001_dir, str(tmp_path))
    assert fixed.count() > 0 and spark.read.parquet(str(tmp_path / "records")).count() == fixed.count()
    table = UpsertTable(str(tmp_path / "bars"), ("symbol", "start")).read(spark).select(*BAR_COLUMNS).drop("current_time")
    closed = replay.stream_final_bars(spark, sf001_dir).agg(F.max("end")).first()[0]
    ticks = parse_ticks(read_table(spark, sf001_dir, "tick_records"), with_arrival=True)
    every = vwap_bars(ticks).where(F.col("end") <= F.lit(closed)).drop("current_time")
    assert rows_of(table.where(F.col("end") <= F.lit(closed))) == rows_of(every)


def test_first_copies_stay_across_stops(spark, tmp_path):
    records = trades(seed=8)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for source in arrivals(spark, str(tmp_path / "in"), records, [3, 200, 201, 450]):
        run(jobs.start_dedupe_ticks(source, out, ck, trigger=NOW))
    seen, want, latest, second, ahead = set(), [], None, None, None
    for _, value, _, p, offset, at, _ in records:
        now, time = at.replace(microsecond=0), json.loads(value)["time"]
        if now != second:  # a new broker second: what came before counts for its watermark
            second, ahead = now, latest
        latest = time if latest is None else max(latest, time)
        if (ahead is None or time > ahead - 60_000_000) and value not in seen:
            seen.add(value)
            want.append((p, offset))
    assert rows_of(spark.read.parquet(os.path.join(out, "kept")), "partition", "offset") == sorted(want, key=repr)
    held = spark.read.parquet(os.path.join(out, "seen")).groupBy("batch_id").count().orderBy("batch_id").collect()
    assert held[-1]["count"] < len(want) / 2  # values behind the watermark are forgotten


def read_unevenly(records, order):
    """Records partition by partition in ``order``."""
    return [r for p in order for r in records if r[3] == p]


def frame(i, second, symbol, price, size, ms, event="data", channel="trades"):
    data = {"symbol": symbol, "price": price, "size": size, "time": EPOCH_US + ms * 1000}
    return i, "gw", T0 + dt.timedelta(seconds=second), json.dumps({"event": event, "channel": channel, "data": data})


def write_frames(spark, folder, n, frames):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"frames-{n}.parquet")
    spark.createDataFrame(frames, "frame_id long, gateway string, received_at timestamp, frame string").toPandas().to_parquet(
        path, index=False, coerce_timestamps="us")
    os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))


def subscriptions(spark):
    rows = [(i, "gw", "subscribe", "trades", s, T0 - dt.timedelta(days=1)) for i, s in enumerate("AB")]
    return spark.createDataFrame(rows, "sub_id long, gateway string, action string, channel string, symbol string, requested_at timestamp")


def test_price_board_goes_on_after_a_stop(spark, tmp_path):
    day = 86_400_000
    closes = spark.createDataFrame([("A", dt.date(2023, 12, 29), 50.0), ("A", dt.date(2023, 12, 28), 1.0), ("A", dt.date(2024, 1, 1), 99.0),
                                    ("B", dt.date(2023, 12, 29), 0.0)], "symbol string, day date, close double")
    src, out, ck = (str(tmp_path / x) for x in ("in", "out", "ck"))
    first = [frame(1, 1, "A", 60.0, 5, 900), frame(2, 2, "A", 40.0, None, 500), frame(3, 3, "B", 7.0, 1, day), frame(4, 3, "C", 7.0, 1, 5)]
    second = [frame(5, 9, "A", 55.0, 2, 900), frame(6, 9, "B", 9.0, 1, day - 1), frame(7, 9, "A", None, 3, 950)]
    for n, frames in enumerate((first, second)):
        write_frames(spark, src, n, frames)
        run(jobs.start_price_board(read_frames_stream(spark, src), subscriptions(spark), closes, out, ck, trigger=NOW))
    assert rows_of(jobs.board_table(spark, out).drop("last_time")) == [
        ("A", 55.0, dt.date(2024, 1, 1), 60.0, 40.0, 7, 50.0, 10.0), ("B", 7.0, dt.date(2024, 1, 2), 7.0, 7.0, 1, 0.0, None)]


class Topic:
    """Stands in for a Kafka topic."""

    def __init__(self):
        self.sent = []

    def write(self, df, batch_id):
        self.sent += [(r.key.decode(), json.loads(r.value)) for r in df.select("key", "value").collect()]


def test_service_publishes_trades_and_points(spark, tmp_path):
    src, raw, points = str(tmp_path / "in"), Topic(), Topic()
    write_frames(spark, src, 0, [frame(1, 1, "A", 10.0, 5, 100), frame(2, 2, "B", 4.0, 1, 200), frame(3, 2, "A", 20.0, 5, 1200),
                                 frame(4, 2, "A", 1.0, 1, 1300, event="pong"), frame(5, 2, "C", 1.0, 1, 1300)])
    run(*jobs.start_feed_service(jobs.start_price_chart, spark, read_frames_stream(spark, src), subscriptions(spark), str(tmp_path / "out"),
                                 str(tmp_path / "ck"), symbols=("A",), trigger=NOW, raw_topic=raw, publish_to=points))
    assert sorted((k, v["symbol"], v["price"]) for k, v in raw.sent) == [("A", "A", 10.0), ("A", "A", 20.0)]
    assert sorted((k, v["vwap_price_per_sec"], v["ma_price"]) for k, v in points.sent) == [("A", 10.0, 10.0), ("A", 20.0, 15.0)]
