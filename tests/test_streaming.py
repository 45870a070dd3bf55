import os

from barsmith.operators.bars import decode_bars
from barsmith.sources import read_records_stream
from barsmith.streaming import jobs
from tests.golden import EXPECTED, GOLDEN, bar_tuple, write_batches

ONE_FILE_PER_BATCH = {"availableNow": True}


def _source(spark, folder):
    return read_records_stream(spark, folder, max_files_per_trigger=1)


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def _bars(spark, out):
    return sorted(bar_tuple(r.asDict()) for r in spark.read.parquet(os.path.join(out, "bars")).collect())


def test_final_bars_stream_publishes_each_final_bar_once(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    write_batches(spark, src)
    _run(jobs.start_final_bars(_source(spark, src), out, ck, trigger=ONE_FILE_PER_BATCH))
    assert _bars(spark, out) == sorted(e[:7] for e in EXPECTED)
    published = spark.read.parquet(os.path.join(out, "published"))
    assert published.count() == len(EXPECTED)
    rec = published.selectExpr("key", "value", "'bars_out' topic", "0 partition", "0L offset",
                               "current_timestamp() timestamp", "1 timestampType")
    assert sorted(r.symbol for r in decode_bars(rec).collect()) == sorted(e[0] for e in EXPECTED)


def test_final_bars_stream_resumes_from_its_checkpoint(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    write_batches(spark, src, files={0, 1})
    _run(jobs.start_final_bars(_source(spark, src), out, ck, trigger=ONE_FILE_PER_BATCH))
    assert not os.path.exists(os.path.join(out, "bars"))  # nothing is final yet, nothing written
    write_batches(spark, src, files={2, 3, 4, 5})
    _run(jobs.start_final_bars(_source(spark, src), out, ck, trigger=ONE_FILE_PER_BATCH))
    assert _bars(spark, out) == sorted(e[:7] for e in EXPECTED)


def test_partial_bars_stream_reduces_each_batch_alone(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    write_batches(spark, src)
    _run(jobs.start_partial_bars(_source(spark, src), out, ck, trigger=ONE_FILE_PER_BATCH))
    rows = _bars(spark, out)
    second0 = sorted((r[2:6] for r in rows if r[0] == "2330" and r[1] == 0), key=repr)
    assert second0 == sorted([(101.5, 40, 40, 600), (104.0, 10, None, 900), (90.0, 50, 60, 300)], key=repr)
    assert sum(r[3] for r in rows) == sum(t[5] for t in GOLDEN)


def test_live_bars_stream_upserts_revised_bars(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    write_batches(spark, src)
    _run(jobs.start_live_bars(_source(spark, src), out, ck, trigger=ONE_FILE_PER_BATCH))
    table = {(b[0], b[1]): b for b in (bar_tuple(r.asDict()) for r in jobs.live_bars_table(spark, out).collect())}
    assert table[("2330", 0)][2:6] == (102.0, 50, 40, 900)
    assert ("ZZZZ", 600) in table  # still open, but present in update mode
    assert len(table) == len(EXPECTED) + 1
    latest = {r.symbol: r.start for r in jobs.latest_bar_table(spark, out).collect()}
    assert set(latest) == {"0050", "2330", "ZZZZ"}


def test_moving_average_stream_chains_after_final_bars(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    write_batches(spark, src)
    _run(jobs.start_moving_average(_source(spark, src), out, ck, trigger=ONE_FILE_PER_BATCH))
    import datetime as dt
    from tests.golden import T0
    rows = spark.read.parquet(os.path.join(out, "averages")).collect()
    got = sorted((r.symbol, int((r.start.replace(tzinfo=dt.timezone.utc) - T0).total_seconds()), r.ma_price, r.ma_points)
                 for r in rows)
    assert got == sorted((e[0], e[1], e[7], e[8]) for e in EXPECTED)


def test_lander_resumes_without_loss_or_repeat(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    write_batches(spark, src, files={0, 1, 2})
    _run(jobs.start_land_ticks(_source(spark, src), out, ck, ONE_FILE_PER_BATCH))
    write_batches(spark, src, files={3, 4, 5})
    _run(jobs.start_land_ticks(_source(spark, src), out, ck, ONE_FILE_PER_BATCH))
    offsets = sorted(r.offset for r in jobs.landed_ticks(spark, out).collect())
    assert offsets == sorted(t[1] for t in GOLDEN)


def test_feed_to_bars_service_chains_its_checkpointed_streams(spark, tmp_path, sf001_dir):
    from pyspark.sql import functions as F
    from barsmith.plans import replay
    from barsmith.sources import read_frames_stream, read_table
    frames = read_frames_stream(spark, os.path.join(sf001_dir, "feed_frames*.parquet"))
    subs = read_table(spark, sf001_dir, "subscriptions")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for query in jobs.start_feed_service(jobs.start_final_bars, spark, frames, subs, out, ck, trigger=ONE_FILE_PER_BATCH):
        _run(query)
    raw = spark.read.parquet(os.path.join(out, "raw"))
    assert raw.groupBy("key").agg(F.countDistinct("partition").alias("n")).where("n > 1").count() == 0
    cols = ["symbol", "start", "vwap_price_per_sec", "size_per_sec", "volume_till_now", "last_data_time"]
    live, want = (sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)
                  for df in (spark.read.parquet(os.path.join(out, "bars")), replay.stream_feed_to_bars(spark, sf001_dir)))
    assert live == want and want


def test_dedupe_stream_drops_a_resend_within_the_watermark(spark, tmp_path):
    import datetime as dt
    from tests.golden import T0, payload, record, write_records
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    write_batches(spark, src, files={0, 1})
    # A made-up re-send: tick 5's exact bytes again, one broker second later, in a new file.
    again = [record(payload("2330", 1000, 103.0, 20, 70, True), "2330", 0, 99, T0 + dt.timedelta(seconds=2))]
    write_records(spark, os.path.join(src, "batch-002.parquet"), again, 1_700_000_002)
    _run(jobs.start_dedupe_ticks(_source(spark, src), out, ck, trigger=ONE_FILE_PER_BATCH))
    offsets = sorted(r.offset for r in spark.read.parquet(os.path.join(out, "kept")).collect())
    assert offsets == [1, 2, 3, 4, 5, 6, 7, 8]


def test_late_quarantine_stream_keeps_the_late_tick(spark, tmp_path):
    import datetime as dt
    from tests.golden import T0
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    write_batches(spark, src)
    _run(jobs.start_late_split(_source(spark, src), out, ck, trigger=ONE_FILE_PER_BATCH))
    rows = jobs.late_ticks(spark, out).collect()
    assert [(r.offset, r.watermark) for r in rows] == [(11, (T0 + dt.timedelta(seconds=61)).replace(tzinfo=None))]


def test_late_quarantine_does_not_depend_on_micro_batch_cuts(spark, tmp_path, sf001_dir):
    from barsmith.plans import replay
    from barsmith.sources import read_table
    from tests.golden import write_records
    want = sorted((r.partition, r.offset, r.watermark) for r in replay.stream_late_tick_quarantine(spark, sf001_dir).collect())
    rec = read_table(spark, sf001_dir, "tick_records").orderBy("timestamp", "partition", "offset").collect()
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    os.makedirs(src)
    step = max(1, len(rec) // 7)  # seven uneven cuts, straight through broker seconds
    for n, lo in enumerate(range(0, len(rec), step)):
        write_records(spark, os.path.join(src, f"cut-{n:03d}.parquet"), [tuple(r) for r in rec[lo:lo + step]],
                      1_700_000_000 + n)
    _run(jobs.start_late_split(_source(spark, src), out, ck, trigger=ONE_FILE_PER_BATCH))
    got = sorted((r.partition, r.offset, r.watermark) for r in jobs.late_ticks(spark, out).collect())
    assert got == want and len(want) > 0


def test_bars_behind_the_late_split_match_the_replay_across_stops(spark, tmp_path, sf001_dir):
    """Five arrivals, with a stop after each: every bar once, the same ticks
    late, and a checkpoint that went on counting."""
    from barsmith.plans import replay
    from barsmith.sources import read_table
    from tests.golden import write_records
    cols = ["symbol", "start", "vwap_price_per_sec", "size_per_sec", "volume_till_now", "last_data_time", "isContinuous"]
    rec = read_table(spark, sf001_dir, "tick_records").orderBy("timestamp", "partition", "offset").collect()
    src, final, live, ck = (str(tmp_path / name) for name in ("in", "final", "live", "ck"))
    os.makedirs(src)
    step = len(rec) // 5 + 1
    for n, lo in enumerate(range(0, len(rec), step)):
        write_records(spark, os.path.join(src, f"cut-{n:03d}.parquet"), [tuple(r) for r in rec[lo:lo + step]],
                      1_700_000_000 + n)
        for job, out in ((jobs.start_final_bars, final), (jobs.start_live_bars, live)):
            for query in jobs.start_behind_split(job, _source(spark, src), out, os.path.join(ck, job.__name__),
                                                 trigger={"availableNow": True}):
                _run(query)
    assert len(os.listdir(os.path.join(final, "watermarks"))) == 5
    key = lambda df: sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)
    assert key(spark.read.parquet(os.path.join(final, "bars"))) == key(replay.stream_final_bars(spark, sf001_dir))
    assert key(jobs.live_bars_table(spark, live)) == key(replay.stream_live_bars_upsert(spark, sf001_dir))
    assert key(jobs.latest_bar_table(spark, live)) == key(replay.stream_latest_bar_per_symbol(spark, sf001_dir))


def test_bars_behind_the_late_split_do_not_decode_again(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    write_batches(spark, src)
    _run(jobs.start_late_split(_source(spark, src), out, ck, trigger=ONE_FILE_PER_BATCH))
    plans = [jobs.stream_bars(r)._jdf.queryExecution().analyzed().toString() for r in (_source(spark, src), jobs.kept_records(spark, out))]
    assert ["from_json" in p for p in plans] == [True, False]


def test_a_lost_watermark_log_stops_the_stream(spark, tmp_path):
    import pytest
    from pyspark.errors import PySparkException
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    write_batches(spark, src, files={0, 1})
    _run(jobs.start_late_split(_source(spark, src), out, ck, trigger=ONE_FILE_PER_BATCH))
    os.rename(os.path.join(out, "watermarks"), os.path.join(out, "elsewhere"))
    write_batches(spark, src, files={2})
    with pytest.raises(PySparkException):
        _run(jobs.start_late_split(_source(spark, src), out, ck, trigger=ONE_FILE_PER_BATCH))
