"""Streaming jobs run to completion over a folder of tables.

Each function starts the live job of ``barsmith.streaming.jobs`` on the
table as a file stream (``availableNow``: everything present, then stop),
with its checkpoint and output under the shared folder, and returns the
resulting table. It does not depend on how records are cut into
micro-batches: the bar jobs run behind ``start_late_split``, the others drop
nothing as late."""

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barsmith.operators.bars import daily_closes
from barsmith.plans.common import load_ticks, materialize, output_folder, sub
from barsmith.schemas import BAR_COLUMNS
from barsmith.sources import read_frames_stream, read_records_stream, read_table
from barsmith.streaming import jobs

UNTIL_CAUGHT_UP = {"availableNow": True}
BAR_SCHEMA = ("symbol string, vwap_price_per_sec double, volume_till_now bigint, size_per_sec bigint, "
              "last_data_time timestamp, isContinuous boolean, start timestamp, end timestamp, current_time timestamp")


def _source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_records_stream(spark, os.path.join(data_dir, f"{table}*.parquet"))


def _frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_frames_stream(spark, os.path.join(data_dir, "feed_frames*.parquet"))


def _read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """What a stream wrote to ``path``; an empty table if it wrote nothing.
    Any other read error surfaces."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def run(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_land_typed_ticks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed ticks landed by the streaming lander (quarantine beside them)."""
    out = output_folder(spark, "stream_land_typed_ticks", out_dir)
    run(jobs.start_land_ticks(_source(spark, data_dir, "tick_records"), sub(out, "table"), sub(out, "checkpoint"),
                              UNTIL_CAUGHT_UP))
    return jobs.landed_ticks(spark, sub(out, "table"))


def stream_read_published_bars(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Published bar records decoded by the streaming reader."""
    out = output_folder(spark, "stream_read_published_bars", out_dir)
    run(jobs.start_read_published(_source(spark, data_dir, "bar_records"), sub(out, "table"),
                                  sub(out, "checkpoint"), UNTIL_CAUGHT_UP))
    return spark.read.parquet(sub(out, "table")).drop("batch_id")


def stream_ingest_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keyed trade records forwarded by the streaming feed ingest."""
    out = output_folder(spark, "stream_ingest_feed", out_dir)
    subs = read_table(spark, data_dir, "subscriptions")
    run(jobs.start_ingest_feed(_frames(spark, data_dir), subs, sub(out, "table"), sub(out, "checkpoint"),
                               UNTIL_CAUGHT_UP))
    return spark.read.parquet(sub(out, "table")).select("frame_id", "key", "value", "received_at")


def stream_frame_event_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The monitoring table of per-minute frame counts, after the stream."""
    out = output_folder(spark, "stream_frame_event_counts", out_dir)
    run(jobs.start_frame_counts(_frames(spark, data_dir), sub(out, "table"), sub(out, "checkpoint"), UNTIL_CAUGHT_UP))
    table = jobs.UpsertTable(sub(out, "table"), ("gateway", "minute", "parsed", "event", "channel"))
    return table.read(spark)


def stream_ingest_lag_monitor(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The per-minute delivery delay table per partition, after the stream."""
    out = output_folder(spark, "stream_ingest_lag_monitor", out_dir)
    run(jobs.start_lag_monitor(_source(spark, data_dir, "tick_records"), sub(out, "table"), sub(out, "checkpoint"),
                               UNTIL_CAUGHT_UP))
    return jobs.UpsertTable(sub(out, "table"), ("partition", "minute")).read(spark)


def stream_consolidate_published_bars(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The consolidated bar table kept by the live merge of partial bars."""
    out = output_folder(spark, "stream_consolidate_published_bars", out_dir)
    run(jobs.start_consolidate(_source(spark, data_dir, "bar_records"), sub(out, "table"), sub(out, "checkpoint"),
                               UNTIL_CAUGHT_UP))
    return jobs.consolidated_table(spark, sub(out, "table"))


def stream_late_tick_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Late ticks set aside in front of the final-bar stream, with the
    watermark of their broker second."""
    return jobs.late_ticks(spark, _behind_split(spark, data_dir, "stream_late_tick_quarantine", jobs.start_final_bars, out_dir))


def _behind_split(spark: SparkSession, data_dir: str, name: str, job, out_dir: str | None, **options) -> str:
    out = output_folder(spark, name, out_dir)
    for query in jobs.start_behind_split(job, _source(spark, data_dir, "tick_records"), sub(out, "table"),
                                         sub(out, "checkpoint"), trigger=UNTIL_CAUGHT_UP, **options):
        run(query)
    return sub(out, "table")


def final_bar_table(spark: SparkSession, table: str) -> DataFrame:
    """The bars a bar stream landed under ``table``."""
    return _read_written(spark, sub(table, "bars"), BAR_SCHEMA).select(*BAR_COLUMNS)


def stream_final_bars(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Final one-second bars published by the watermarked bar stream."""
    return final_bar_table(spark, _behind_split(spark, data_dir, "stream_final_bars", jobs.start_final_bars, out_dir))


def stream_vwap_bars_1m(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Final one-minute bars published by the watermarked bar stream."""
    return final_bar_table(spark, _behind_split(spark, data_dir, "stream_vwap_bars_1m", jobs.start_final_bars, out_dir,
                                                width="1 minute"))


def stream_live_bars_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The bars table the stream keeps fresh by upserting revised bars."""
    return jobs.live_bars_table(spark, _behind_split(spark, data_dir, "stream_live_bars_upsert", jobs.start_live_bars, out_dir))


def stream_latest_bar_per_symbol(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The table of each symbol's latest bar that the stream upserts."""
    return jobs.latest_bar_table(spark, _behind_split(spark, data_dir, "stream_latest_bar_per_symbol", jobs.start_live_bars,
                                                      out_dir))


def stream_moving_average(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five-second moving average chained after the stream's final one-second bars."""
    table = _behind_split(spark, data_dir, "stream_moving_average", jobs.start_moving_average, out_dir)
    return _read_written(spark, sub(table, "averages"), "symbol string, start timestamp, vwap_price_per_sec double, "
                         "ma_price double, ma_points bigint").drop("batch_id")


def stream_feed_to_bars(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The service as it runs: frames through the subscription filter onto the
    raw topic and on into final one-second bars."""
    out = output_folder(spark, "stream_feed_to_bars", out_dir)
    _run_service(jobs.start_final_bars, spark, data_dir, out)
    return final_bar_table(spark, sub(out, "table"))


def _run_service(job, spark: SparkSession, data_dir: str, out: str) -> None:
    for query in jobs.start_feed_service(job, spark, _frames(spark, data_dir), read_table(spark, data_dir, "subscriptions"),
                                         sub(out, "table"), sub(out, "checkpoint"), trigger=UNTIL_CAUGHT_UP):
        run(query)


def stream_price_chart(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every point of the live price chart: the one-second price of each symbol
    and its five-second mean, as last revised."""
    out = output_folder(spark, "stream_price_chart", out_dir)
    _run_service(jobs.start_price_chart, spark, data_dir, out)
    return jobs.chart_table(spark, sub(out, "table"))


def stream_price_board(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The live price board: each symbol's latest price, its change since the
    close before that day, and the day's high, low and traded size."""
    out = output_folder(spark, "stream_price_board", out_dir)
    closes = materialize(daily_closes(load_ticks(spark, data_dir, ("symbol", "price", "time"), with_arrival=True)), sub(out, "closes"))
    run(jobs.start_price_board(_frames(spark, data_dir), read_table(spark, data_dir, "subscriptions"), closes, sub(out, "table"),
                               sub(out, "checkpoint"), trigger=UNTIL_CAUGHT_UP))
    return jobs.board_table(spark, sub(out, "table"))


def stream_dedupe_ticks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The records that the stream keeps when it drops re-sent ones, each with
    the number of its copies in the whole topic."""
    out = output_folder(spark, "stream_dedupe_ticks", out_dir)
    run(jobs.start_dedupe_ticks(_source(spark, data_dir, "tick_records"), sub(out, "table"), sub(out, "checkpoint"),
                                trigger=UNTIL_CAUGHT_UP))
    copies = read_table(spark, data_dir, "tick_records").groupBy("value").agg(F.count("*").alias("copies"))
    kept = spark.read.parquet(sub(out, "table/kept")).select("partition", "offset", "key", "value", "broker_time")
    return kept.join(copies, "value").select("partition", "offset", "key", "value", "broker_time", "copies")


def stream_partial_bars(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Partial bars of the per-batch job, one reduction per second of broker
    time, as the job publishes them with one-second micro-batches."""
    out = output_folder(spark, "stream_partial_bars", out_dir)
    run(jobs.start_partial_bars(_source(spark, data_dir, "tick_records"), sub(out, "table"), sub(out, "checkpoint"),
                                trigger=UNTIL_CAUGHT_UP, per_broker_second=True))
    return final_bar_table(spark, sub(out, "table"))
