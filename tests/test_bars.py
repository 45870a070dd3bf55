import datetime as dt

import pytest
from pyspark.sql import functions as F

from barsmith.operators.averages import trailing_mean
from barsmith.operators.bars import decode_bars, encode_bars, vwap_bars
from barsmith.operators.ticks import parse_ticks
from barsmith.schemas import RECORD_SCHEMA
from tests.golden import EXPECTED, GOLDEN, T0, bar_tuple, golden_records, payload, record


def _bars(spark, ticks, width="1 second"):
    t = parse_ticks(golden_records(spark, ticks), with_arrival=True)
    return vwap_bars(t, width)


def test_golden_bars_match_hand_computed(spark):
    rows = sorted(bar_tuple(r.asDict()) for r in _bars(spark, [t for t in GOLDEN if t[1] <= 10]).collect())
    assert rows == sorted(e[:7] for e in EXPECTED)


def test_batch_over_all_rows_takes_the_late_tick(spark):
    rows = {(b[0], b[1]): b for b in (bar_tuple(r.asDict()) for r in _bars(spark, GOLDEN).collect())}
    assert rows[("2330", 0)][2:6] == (96.0, 100, 60, 300)
    assert ("ZZZZ", 600) in rows


def test_moving_average_uses_a_time_range(spark):
    bars = _bars(spark, [t for t in GOLDEN if t[1] <= 10])
    ma = trailing_mean(bars, "5 seconds", "1 second", chunk="1 minute").collect()
    got = sorted((r.symbol, int((r.start.replace(tzinfo=dt.timezone.utc) - T0).total_seconds()), r.ma_price,
                  r.ma_points) for r in ma)
    assert got == sorted((e[0], e[1], e[7], e[8]) for e in EXPECTED)


@pytest.mark.parametrize("chunk", ["10 seconds", "1 minute", "1 hour"])
def test_moving_average_does_not_depend_on_chunking(spark, chunk):
    bars = _bars(spark, [t for t in GOLDEN if t[1] <= 10])
    base = sorted((tuple(r) for r in trailing_mean(bars, "5 seconds", "1 second", chunk="1 day").collect()), key=repr)
    got = sorted((tuple(r) for r in trailing_mean(bars, "5 seconds", "1 second", chunk=chunk).collect()), key=repr)
    assert got == base


def test_bars_do_not_depend_on_partitioning(spark):
    ticks = parse_ticks(golden_records(spark), with_arrival=True)
    a = sorted((tuple(r)[:-1] for r in vwap_bars(ticks, "1 second").collect()), key=repr)
    b = sorted((tuple(r)[:-1] for r in vwap_bars(ticks.repartition(7), "1 second").collect()), key=repr)
    assert a == b


def test_edge_inputs(spark):
    # Made-up payloads covering the decoder's corner cases.
    values = [
        '{"symbol":"A","price":100.0,"size":10,"time":1704067200000001}',
        '{"symbol":"A","price":null,"size":10,"time":"1704067200000002"}',
        '{"symbol":"B","price":1.0,"size":"5","time":1704067200000000,"extra":{"x":1}}',
        '{"symbol":"B","price":1.0,"size":1.5,"time":"x"}',
        '{"symbol":"C","price":1.0,"size":1,"time":9223372036854775807}',
        '{"symbol":"D","price":2.0,"size":2,"volume":3000000000,"time":1704067200500000}',
        '{"price":3.0,"size":3,"time":1704067200000000}',
        '{bad',
    ]
    recs = spark.createDataFrame([record(v, None, 0, i, T0 + dt.timedelta(seconds=i)) for i, v in enumerate(values)],
                                 golden_records(spark).schema)
    ticks = parse_ticks(recs, with_arrival=True, with_status=True)
    t = {r.offset: r for r in ticks.collect()}
    assert t[0].time == dt.datetime(2024, 1, 1, 0, 0, 0, 1) and t[1].time == dt.datetime(2024, 1, 1, 0, 0, 0, 2)
    assert t[2].size is None and t[2].price == 1.0 and t[3].size is None and t[3].time is None
    assert t[4].time is None and t[5].volume == 3_000_000_000
    assert t[7].is_object is False and t[7].symbol is None and t[0].is_object is True
    bars = {r.symbol: r for r in vwap_bars(ticks, "1 second").collect()}
    assert bars["A"].vwap_price_per_sec == 50.0 and bars["A"].size_per_sec == 20
    assert bars["D"].volume_till_now == 3_000_000_000
    assert None in bars and bars[None].size_per_sec == 3
    assert "C" not in bars


def test_encode_then_decode_gives_the_bar_back(spark):
    bars = _bars(spark, GOLDEN).withColumn("current_time", F.lit(dt.datetime(2025, 9, 12)).cast("timestamp"))
    enc = encode_bars(bars).select("key", "value", F.lit("bars_out").alias("topic"), F.lit(0).alias("partition"),
                                   F.monotonically_increasing_id().alias("offset"),
                                   F.current_timestamp().alias("timestamp"), F.lit(1).alias("timestampType"))
    back = decode_bars(enc)
    cols = ["symbol", "vwap_price_per_sec", "volume_till_now", "size_per_sec", "isContinuous", "start", "end",
            "current_time"]
    assert sorted((tuple(r) for r in back.select(*cols).collect()), key=repr) == \
        sorted((tuple(r) for r in bars.select(*cols).collect()), key=repr)
    ms = F.timestamp_millis(F.floor(F.unix_micros("last_data_time") / 1000))
    assert sorted(r[0] for r in back.select("last_data_time").collect()) == \
        sorted(r[0] for r in bars.select(ms).collect())
    zero = [r.value.decode() for r in encode_bars(bars).collect() if b'"size_per_sec":0' in r.value]
    assert zero and all("vwap_price_per_sec" not in v for v in zero)
    assert all(v.count('"start":"2024-01-01T') == 1 for v in (r.value.decode() for r in encode_bars(bars).collect()))


def test_payload_helper_matches_wire_format():
    assert payload("X", 1, 1.0, 2, None, True) == '{"symbol":"X","price":1.0,"size":2,"isContinuous":true,"time":1704067200001000}'


def test_dirty_values_touch_only_their_own_tick(spark):
    # Corrupt on purpose: text after the object, and a price no market has.
    rows = [(b'{"symbol":"A","price":10,"size":2,"time":1757300000000000}', 0),
            (b'{"symbol":"A","price":1e15,"size":1,"time":1757300000000000}', 1),
            (b'{"symbol":"A","price":10,"size":2,"time":1757300000000000}x', 2)]
    records = spark.createDataFrame([(v, 0, o, T0) for v, o in rows],
                                    "value binary, partition int, offset bigint, timestamp timestamp")
    ticks = parse_ticks(records, with_arrival=True, with_status=True)
    assert [r.is_object for r in ticks.orderBy("offset").collect()] == [True, True, False]
    bar = vwap_bars(ticks.where("symbol IS NOT NULL"), "1 second").collect()
    assert len(bar) == 1 and bar[0].size_per_sec == 3


def test_only_one_complete_object_counts(spark):
    texts = ['{"symbol":"A"}', ' {"symbol":"A"}\n', '{"symbol":"A"} junk}', '{"symbol":"A"}{"symbol":"B"}', '{"symbol":"A"}}',
             '{"symbol":"A"},{"symbol":"B"}', "{'symbol':'A'}", '{"symbol":"A",}', "[{}]", "5", "", '{"symbol":"A"']
    ticks = parse_ticks(spark.createDataFrame([record(t, None, 0, i, T0) for i, t in enumerate(texts)], RECORD_SCHEMA), with_status=True)
    assert {r.offset for r in ticks.where("is_object").collect()} == {r.offset for r in ticks.where("symbol = 'A'").collect()} == {0, 1}


def test_small_and_huge_amounts_count(spark):
    trades = {"small": [(0.00004, 10), (0.00006, 10)], "huge": [(1e15, 2), (1.0, 2)], "fine": [(1e-12, 4)], "size": [(2.0, 9 * 10**18), (4.0, 10**17)],
              "over": [(2.0, 9 * 10**18), (2.0, 9 * 10**18)], "none": [(None, 5)]}
    rows = [record(payload(s, 1, p, n, None, None), None, 0, i, T0) for i, (s, p, n) in enumerate((s, p, n) for s, t in trades.items() for p, n in t)]
    bars = vwap_bars(parse_ticks(spark.createDataFrame(rows, RECORD_SCHEMA), with_arrival=True))
    got = {r.symbol: (r.vwap_price_per_sec, r.size_per_sec) for r in bars.collect()}
    assert got["small"] == (0.00005, 20) and got["fine"] == (1e-12, 4) and got["none"] == (None, 5) and got["over"] == (None, None)
    assert got["huge"] == (5e14 + 0.5, 4) and got["size"][1] == 9 * 10**18 + 10**17 and 2 < got["size"][0] < 2.1
