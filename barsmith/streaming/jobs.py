"""The streaming jobs. Each ``start_*`` function takes a streaming source
DataFrame (from ``sources.read_records_stream`` or a Kafka reader), output
and checkpoint folders, and returns the running ``StreamingQuery``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barsmith.functions import arrival_key, duration_micros, seconds_between, utc_day
from barsmith.operators.bars import (
    bar_aggregates, bar_columns, decode_bars, latest_bars, ratio, total_size, traded_value, vwap_bars,
)
from barsmith.operators.dedupe import first_copies
from barsmith.operators.feed import classify_frames, decode_frames, forwarded_records
from barsmith.operators.published import consolidate, publications
from barsmith.operators.replay import watermarks_from_maxima, with_batch
from barsmith.operators.ticks import parse_ticks, with_payload, with_record_arrival
from barsmith.schemas import BAR_COLUMNS, RECORD_SCHEMA, TICK_COLUMNS
from barsmith.sources import read_records_stream
from barsmith.streaming.sinks import BATCH, BatchFolder, UpsertTable, publish_bar_batch

BAR_FIELDS = ("symbol", "price", "size", "volume", "isContinuous", "time")
EVERY_SECOND = {"processingTime": "1 second"}
KEPT_FIELDS = "symbol string, price double, size bigint, volume bigint, isContinuous boolean, time timestamp"
LATE_SCHEMA = ("partition int, offset bigint, symbol string, time timestamp, timestamp timestamp, "
               "watermark timestamp, late boolean")


def _start(df: DataFrame, sink, checkpoint: str, trigger: dict | None, mode: str = "append",
           name: str | None = None) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    w = w.trigger(**(trigger or EVERY_SECOND))
    if name:
        w = w.queryName(name)
    return w.start()


def _ticks(records: DataFrame, fields: tuple, *, with_arrival: bool = False) -> DataFrame:
    """The timed ticks of a record stream. ``kept_records`` has their fields
    already, so those aren't decoded again."""
    if set(BAR_FIELDS) <= set(records.columns):
        ticks = with_record_arrival(records).select(*fields, *(("arrival",) if with_arrival else ()))
    else:
        ticks = parse_ticks(records, fields, with_arrival=with_arrival)
    return ticks.where(F.col("time").isNotNull())


def stream_bars(records: DataFrame, width="1 second", delay="1 minute") -> DataFrame:
    """Watermarked bars of a record stream, keeping Spark's ``window``
    struct (needed by chained aggregations)."""
    ticks = _ticks(records, BAR_FIELDS, with_arrival=True).withWatermark("time", delay)
    agg = ticks.groupBy(F.window("time", f"{duration_micros(width)} microseconds").alias("window"), "symbol") \
        .agg(*bar_aggregates(F.col("arrival")))
    return agg.select("window", *bar_columns(F.col("window.start"), F.col("window.end")))


def start_final_bars(records: DataFrame, out: str, checkpoint: str, *, width="1 second", delay="1 minute",
                     trigger: dict | None = None, publish_to=None) -> StreamingQuery:
    """Final bars in append mode: a bar is published once, when the
    watermark passes its end. Lands ``<out>/bars`` and publishes keyed JSON
    records to ``<out>/published``, or to ``publish_to`` (e.g. a
    ``KafkaTopic``)."""
    bars = stream_bars(records, width, delay).drop("window")
    table = BatchFolder(os.path.join(out, "bars"))
    published = publish_to or BatchFolder(os.path.join(out, "published"), "key")
    return _start(bars, lambda df, i: publish_bar_batch(df, i, table, published), checkpoint, trigger, "append")


def start_live_bars(records: DataFrame, out: str, checkpoint: str, *, width="1 second", delay="1 minute",
                    trigger: dict | None = None) -> StreamingQuery:
    """Bars in update mode: every micro-batch emits the bars it changed and
    upserts them by (symbol, start) into ``<out>/bars`` and the latest of each
    symbol into ``<out>/latest``."""
    bars = stream_bars(records, width, delay).drop("window")

    def sink(df, i):
        df = df.persist()
        try:
            if not df.isEmpty():
                _live_bars(out).write(df, i)
                _latest_bars(out).write(latest_bars(df), i)
        finally:
            df.unpersist()
    return _start(bars, sink, checkpoint, trigger, "update")


def _live_bars(out: str) -> UpsertTable:
    return UpsertTable(os.path.join(out, "bars"), ("symbol", "start"))


def _latest_bars(out: str) -> UpsertTable:
    # A batch may revise an older bar only, so the start decides before the batch.
    return UpsertTable(os.path.join(out, "latest"), ("symbol",), newest=("start",))


def live_bars_table(spark: SparkSession, out: str) -> DataFrame:
    return _live_bars(out).read(spark).select(*BAR_COLUMNS)


def compact_live_bars(spark: SparkSession, out: str) -> None:
    """Fold the small files of ``start_live_bars`` into few, between two runs of
    the stream. It goes on with the same checkpoint."""
    _live_bars(out).compact(spark)
    _latest_bars(out).compact(spark)


def latest_bar_table(spark: SparkSession, out: str) -> DataFrame:
    """Each symbol's latest bar, open ones included."""
    return _latest_bars(out).read(spark).select(*BAR_COLUMNS)


def start_partial_bars(records: DataFrame, out: str, checkpoint: str, *, width="1 second",
                       trigger: dict | None = None, publish_to=None,
                       per_broker_second: bool = False) -> StreamingQuery:
    """The per-batch job: each micro-batch is reduced to bars on its own and
    published; nothing is kept across batches, so a second that spans
    batches yields one partial bar per batch.

    With ``per_broker_second`` each second of broker time inside a
    micro-batch is reduced on its own, as one-second micro-batches would
    be, so the output does not depend on how the stream is cut."""
    table = BatchFolder(os.path.join(out, "bars"))
    published = publish_to or BatchFolder(os.path.join(out, "published"), "key")

    def sink(df, i):
        ticks = parse_ticks(df, BAR_FIELDS, with_arrival=True)
        if per_broker_second:
            bars = vwap_bars(with_batch(ticks, "broker_time"), width, group_by=("batch",)).drop("batch")
        else:
            bars = vwap_bars(ticks, width)
        publish_bar_batch(bars, i, table, published)
    return _start(records, sink, checkpoint, trigger, "append")


def start_moving_average(records: DataFrame, out: str, checkpoint: str, *, span="5 seconds", width="1 second",
                         delay="1 minute", trigger: dict | None = None, publish_to=None) -> StreamingQuery:
    """Moving average chained after the final bars: a sliding window of
    ``span`` over bar times, kept when its last slot holds a bar, which is
    then the bar the average belongs to."""
    w = duration_micros(width)
    bars = stream_bars(records, width, delay).withColumn("bar_time", F.window_time("window"))
    slide = F.window("bar_time", f"{duration_micros(span)} microseconds", f"{w} microseconds").alias("frame")
    agg = bars.groupBy(slide, "symbol").agg(
        F.round(F.avg("vwap_price_per_sec"), 6).alias("ma_price"),
        F.count("vwap_price_per_sec").alias("ma_points"),
        F.max("bar_time").alias("_last"),
        F.max_by("vwap_price_per_sec", "bar_time").alias("vwap_price_per_sec"))
    start = F.timestamp_micros(F.unix_micros("frame.end") - F.lit(w))
    ma = agg.where(F.unix_micros("_last") >= F.unix_micros("frame.end") - F.lit(w)).select(
        "symbol", start.alias("start"), "vwap_price_per_sec", "ma_price", "ma_points")
    table = BatchFolder(os.path.join(out, "averages"))
    published = publish_to or BatchFolder(os.path.join(out, "published"), "key")

    def sink(df, i):
        df = df.persist()
        try:
            if not df.isEmpty():
                table.write(df, i)
                published.write(df.select(F.col("symbol").cast("binary").alias("key"),
                                          F.to_json(F.struct(*df.columns)).cast("binary").alias("value")), i)
        finally:
            df.unpersist()
    return _start(ma, sink, checkpoint, trigger, "append")


def _append(transform, out: str, partition_key: str | None = None):
    folder = BatchFolder(out, partition_key)

    def sink(df, i):
        rows = transform(df)
        if not rows.isEmpty():
            folder.write(rows, i)
    return sink


def start_land_ticks(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land typed ticks and quarantine unusable records, per micro-batch,
    in one write partitioned by outcome."""
    def transform(df):
        t = parse_ticks(df, with_status=True, keep_value=True)
        reason = F.when(~F.col("is_object"), "malformed").when(F.col("time").isNull(), "no_time")
        return t.select(*TICK_COLUMNS, F.when(reason.isNotNull(), F.col("value_text")).alias("value"),
                        reason.alias("reason"),
                        F.when(reason.isNull(), "typed").otherwise("quarantine").alias("outcome"))
    def sink(df, i):
        rows = transform(df)
        if not rows.isEmpty():
            rows.write.mode("overwrite").partitionBy("outcome").parquet(os.path.join(out, f"batch_id={i}"))
    return _start(records, sink, checkpoint, trigger)


def landed_ticks(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).where("outcome = 'typed'").select(*TICK_COLUMNS)


def start_read_published(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Decode published bar records into a typed bar table."""
    return _start(records, _append(decode_bars, out), checkpoint, trigger)


def start_ingest_feed(frames: DataFrame, subscriptions: DataFrame, out: str, checkpoint: str,
                      trigger: dict | None = None, publish_to=None) -> StreamingQuery:
    """Forward subscribed trade frames as keyed records (partitioned by key) to
    the folder ``out`` and, if given, to the topic ``publish_to``; the
    subscription log is a static table joined to each batch."""
    folder = BatchFolder(out, "key")
    return _start(frames, lambda df, i: _publish(forwarded_records(classify_frames(df, subscriptions)), i, folder, publish_to),
                  checkpoint, trigger)


def start_frame_counts(frames: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per-minute frame counts per gateway and event, update mode, upserted
    into ``out``; watermark of one minute on receipt time."""
    d = decode_frames(frames).withWatermark("received_at", "1 minute")
    agg = d.groupBy("gateway", F.window("received_at", "1 minute").alias("w"), "parsed", "event", "channel") \
        .agg(F.count(F.lit(1)).alias("frames"))
    rows = agg.select("gateway", F.col("w.start").alias("minute"), "parsed", "event", "channel", "frames")
    table = UpsertTable(out, ("gateway", "minute", "parsed", "event", "channel"))
    return _start(rows, lambda df, i: None if df.isEmpty() else table.write(df, i), checkpoint, trigger, "update")


def start_lag_monitor(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per-minute delivery delay per partition, update mode, upserted into
    ``out``; watermark of one minute on broker time."""
    t = parse_ticks(records, ("time",)).withWatermark("broker_time", "1 minute")
    t = t.withColumn("lag", seconds_between(F.col("broker_time"), F.col("time")))
    agg = t.groupBy("partition", F.window("broker_time", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("records"), F.count("time").alias("timed"), F.avg("lag").alias("avg_lag_s"),
        F.max("lag").alias("max_lag_s"), F.count(F.when(F.col("lag") > 60, 1)).alias("over_1m"))
    rows = agg.select("partition", F.col("w.start").alias("minute"), "records", "timed", "avg_lag_s",
                      "max_lag_s", "over_1m")
    table = UpsertTable(out, ("partition", "minute"))
    return _start(rows, lambda df, i: None if df.isEmpty() else table.write(df, i), checkpoint, trigger, "update")


def start_consolidate(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge partial published bars live. Each micro-batch lands its decoded
    records (partitioned by day of the bar), then recomputes only the
    (symbol, start) seconds it touched from every record of those seconds
    and upserts them into ``<out>/bars``. Only the days it touched are read
    from the history."""
    landed = os.path.join(out, "records")
    table = UpsertTable(os.path.join(out, "bars"), ("symbol", "start"))

    def sink(df, i):
        d = decode_bars(df).withColumn("day", utc_day(F.col("start")))
        if d.isEmpty():
            return
        folder = os.path.join(landed, f"batch_id={i}")
        d.write.mode("overwrite").partitionBy("day").parquet(folder)
        # Read back, so that records aren't decoded again and Spark knows how many keys there are: a large batch's don't fit a broadcast.
        new = df.sparkSession.read.parquet(folder).where(F.col("start").isNotNull())
        days = [r.day for r in new.select("day").distinct().collect()]  # a row per day
        keys = new.select(F.col("symbol").alias("_s"), F.col("start").alias("_t")).distinct()
        hit = F.col("symbol").eqNullSafe(F.col("_s")) & (F.col("start") == F.col("_t"))
        hist = df.sparkSession.read.parquet(landed).where(F.col("day").isin(days)).join(keys, hit, "left_semi").withColumn(
            "arrival", arrival_key(F.col("broker_time"), F.col("partition"), F.col("offset")))
        table.write(consolidate(publications(hist)), i)
    return _start(records, sink, checkpoint, trigger)


def consolidated_table(spark: SparkSession, out: str) -> DataFrame:
    return UpsertTable(os.path.join(out, "bars"), ("symbol", "start")).read(spark)


def feed_records(forwarded: DataFrame, partitions: int) -> DataFrame:
    """Forwarded frames in the raw topic's record layout: a symbol keeps one
    partition (hash of the key), the frame id is the position and the
    receipt time the append time."""
    part = F.pmod(F.hash(F.col("key")), F.lit(partitions)).cast("int")
    return forwarded.select("key", "value", F.lit("trades_raw").alias("topic"), part.alias("partition"),
                            F.col("frame_id").alias("offset"), F.col("received_at").alias("timestamp"),
                            F.lit(1).alias("timestampType"))


def start_feed_service(job, spark: SparkSession, frames: DataFrame, subscriptions: DataFrame, out: str, checkpoint: str, *,
                       symbols: tuple = (), partitions: int = 5, delay="1 minute", trigger: dict | None = None,
                       raw_topic=None, raw_records: DataFrame | None = None, **options) -> tuple[StreamingQuery, ...]:
    """The whole service as chained streams, each with its own checkpoint under
    ``checkpoint``: frames -> subscription filter -> keyed raw records in
    ``<out>/raw`` (partitioned by key) -> late ticks set aside -> ``job``
    (``start_final_bars``, ``start_live_bars``, ``start_price_chart``), which gets
    ``options`` such as ``width`` and the topic ``publish_to``.

    ``symbols`` narrows the service to some symbols. To run from topic to topic,
    pass the raw topic as a sink (``raw_topic``, e.g. a ``KafkaTopic``) and as
    the stream that reads it back (``raw_records``)."""
    raw = BatchFolder(os.path.join(out, "raw"), "key")

    def sink(df, i):
        forwarded = forwarded_records(classify_frames(df, subscriptions))
        if symbols:
            forwarded = forwarded.where(F.col("key").cast("string").isin(*symbols))
        _publish(feed_records(forwarded, partitions), i, raw, raw_topic)
    ingest = _start(frames, sink, os.path.join(checkpoint, "ingest"), trigger)
    if (trigger or {}).get("availableNow"):
        ingest.awaitTermination()
    if raw_records is None:
        raw_records = read_records_stream(spark, os.path.join(out, "raw", "*", "*"))  # one folder per batch and key bucket
    return ingest, *start_behind_split(job, raw_records, out, os.path.join(checkpoint, "bars"), delay=delay,
                                       trigger=trigger, **options)


def _publish(records: DataFrame, i: int, folder: BatchFolder, topic) -> None:
    """Land keyed records and hand them to ``topic``, if there is one. Empty
    batches write nothing."""
    records = records.persist()
    try:
        if not records.isEmpty():
            folder.write(records, i)
            if topic is not None:
                topic.write(records, i)
    finally:
        records.unpersist()


def stream_chart_points(records: DataFrame, span="5 seconds", width="1 second", delay="1 minute") -> DataFrame:
    """Prices of each ``width`` and their mean over the trailing ``span``, revised
    by every tick (use update mode): ``symbol``, ``start``,
    ``vwap_price_per_sec``, ``ma_price``, ``ma_points``.

    A tick counts in its own second and, by age, in the next ones that its price
    is averaged into. So one aggregation holds all that a point needs, and a
    revised second revises the points after it."""
    w = duration_micros(width)
    ages = range(duration_micros(span) // w)
    ticks = _ticks(records, ("symbol", "price", "size", "time"))
    aged = ticks.withColumn("age", F.explode(F.array(*map(F.lit, ages))))
    aged = aged.withColumn("at", F.timestamp_micros(F.unix_micros("time") + F.col("age") * F.lit(w)))
    # The oldest copy of a tick runs ahead of it, and so does this watermark.
    aged = aged.withWatermark("at", f"{duration_micros(delay) + ages[-1] * w} microseconds")

    def size(age: int) -> Column:
        return F.when(F.col("age") == age, F.col("size"))

    agg = aged.groupBy(F.window("at", f"{w} microseconds").alias("window"), "symbol").agg(
        F.count_if(F.col("age") == 0).alias("_ticks"),
        *[ratio(traded_value(F.col("price"), size(a)), total_size(size(a))).alias(f"_price{a}") for a in ages])
    prices = F.filter(F.array(*[f"_price{a}" for a in reversed(ages)]), lambda p: p.isNotNull())
    mean = F.try_divide(F.aggregate(prices, F.lit(0.0), lambda a, b: a + b), F.size(prices))
    return agg.where("_ticks > 0").select(
        "symbol", F.col("window.start").alias("start"), F.col("_price0").alias("vwap_price_per_sec"),
        F.round(mean, 6).alias("ma_price"), F.size(prices).cast("bigint").alias("ma_points"))


def start_price_chart(records: DataFrame, out: str, checkpoint: str, *, span="5 seconds", width="1 second", delay="1 minute",
                      trigger: dict | None = None, publish_to=None) -> StreamingQuery:
    """Keep the points of a price chart up to date in ``<out>/chart``, and publish
    new and revised ones as keyed JSON records to ``<out>/published`` or
    ``publish_to``. See ``chart_table``."""
    published = publish_to or BatchFolder(os.path.join(out, "published"), "key")

    def sink(df, i):
        df = df.persist()
        try:
            if not df.isEmpty():
                _chart(out).write(df, i)
                published.write(df.select(F.col("symbol").cast("binary").alias("key"),
                                          F.to_json(F.struct(*df.columns)).cast("binary").alias("value")), i)
        finally:
            df.unpersist()
    return _start(stream_chart_points(records, span, width, delay), sink, checkpoint, trigger, "update")


def _chart(out: str) -> UpsertTable:
    return UpsertTable(os.path.join(out, "chart"), ("symbol", "start"))


def chart_table(spark: SparkSession, out: str) -> DataFrame:
    """Every point of the chart as last revised."""
    return _chart(out).read(spark)


def start_price_board(frames: DataFrame, subscriptions: DataFrame, closes: DataFrame, out: str, checkpoint: str, *,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep one row per symbol in ``<out>/board``: its latest price, the day's
    high, low and traded size, and the change since the last close before that
    day. ``closes`` has one row per ``symbol`` and ``day`` (see
    ``operators.bars.daily_closes``). No trade is dropped as late; state grows by
    one row per symbol and day. See ``board_table``."""
    forwarded = forwarded_records(classify_frames(frames, subscriptions))
    ticks = with_payload(forwarded, F.col("value").cast("string"), ("symbol", "price", "size", "time"), keep=("frame_id", "received_at"))
    priced = ticks.where(F.col("time").isNotNull() & F.col("price").isNotNull())
    days = priced.groupBy("symbol", utc_day(F.col("time")).alias("day")).agg(
        F.max(F.struct("time", "received_at", "frame_id", "price")).alias("last"), F.max("price").alias("day_high"),
        F.min("price").alias("day_low"), total_size(F.col("size")).alias("day_size"))
    known = closes.select(F.col("symbol").alias("_symbol"), F.col("day").alias("_day"), "close")

    def sink(df, i):
        rows = df.join(known, (F.col("symbol") == F.col("_symbol")) & (F.col("_day") < F.col("day")), "left")
        rows = rows.groupBy(*df.columns).agg(F.max_by("close", "_day").alias("previous_close"))
        if not rows.isEmpty():
            _board(out).write(rows.select("symbol", F.col("last.price").alias("last_price"), F.col("last.time").alias("last_time"), "day",
                                          "day_high", "day_low", "day_size", "previous_close"), i)
    return _start(days, sink, checkpoint, trigger, "update")


def _board(out: str) -> UpsertTable:
    # A batch may change an earlier day only, so the day decides before the batch.
    return UpsertTable(os.path.join(out, "board"), ("symbol",), newest=("day",))


def board_table(spark: SparkSession, out: str) -> DataFrame:
    change = F.try_divide(F.col("last_price") - F.col("previous_close"), F.col("previous_close")) * 100
    return _board(out).read(spark).withColumn("change_pct", change)


class BrokerSecondWatermark:
    """The watermark rule "late when the event time is at or before the
    greatest event time of all earlier broker seconds minus the delay",
    applied to a stream however it is cut into micro-batches.

    Each micro-batch writes one row per broker second it holds to ``folder``.
    The next one carries on from the last of them, so a batch reads only its
    predecessor's rows; if those are lost, it fails. Records are assumed to
    arrive in broker-time order, as one topic partition delivers them."""

    def __init__(self, folder: str, delay="1 minute"):
        self.folder, self.delay = folder, delay

    def _path(self, i: int) -> str:
        return os.path.join(self.folder, f"{BATCH}={i}")

    def latest(self, spark: SparkSession, i: int) -> DataFrame:
        """One row: the watermark ``wm_us`` of the last broker second so far."""
        return spark.read.parquet(self._path(i)).agg(F.max_by("wm_us", "batch").alias("wm_us"))

    def mark(self, ticks: DataFrame, i: int) -> DataFrame:
        """``ticks`` (timed, with their broker second ``batch``) with
        ``watermark`` and ``late``."""
        spark = ticks.sparkSession
        seconds = ticks.groupBy("batch").agg(F.max(F.unix_micros("time")).alias("mx"))
        if i > 0:
            last = spark.read.parquet(self._path(i - 1)).agg(F.max(F.struct("batch", "mx", "wm_us")).alias("last"))
            before = F.struct((F.col("last.batch") - F.expr("INTERVAL 1 SECOND")).alias("batch"),
                              (F.col("last.wm_us") + F.lit(duration_micros(self.delay))).alias("mx"))
            carried = last.select(F.inline(F.array(before, F.struct("last.batch", "last.mx")))).where("mx IS NOT NULL")
            seconds = seconds.unionByName(carried).groupBy("batch").agg(F.max("mx").alias("mx"))
        watermarks_from_maxima(seconds, self.delay).write.mode("overwrite").parquet(self._path(i))
        known = spark.read.parquet(self._path(i)).select("batch", "watermark", "wm_us")
        late = F.coalesce(F.unix_micros("time") <= F.col("wm_us"), F.lit(False))
        return ticks.join(known, "batch", "left").withColumn("late", late).drop("wm_us")


def start_late_split(records: DataFrame, out: str, checkpoint: str, *, delay="1 minute",
                     trigger: dict | None = None) -> StreamingQuery:
    """Set late ticks aside before the bar jobs see them. Spark drops late rows
    without a trace and judges them one micro-batch behind; here each record
    is judged by its broker second and lands in ``<out>/split``, in a folder
    of its micro-batch for kept or for late ones. Records without an event
    time are dropped. See ``kept_records`` and ``late_ticks``.

    Records are decoded once: the fields of the newest micro-batch wait in
    ``<out>/decoded`` for its watermarks, and land beside the kept records."""
    clock, decoded = BrokerSecondWatermark(os.path.join(out, "watermarks"), delay), os.path.join(out, "decoded")

    def sink(df, i):
        ticks = with_payload(df, F.col("value").cast("string"), BAR_FIELDS).where(F.col("time").isNotNull())
        ticks.write.mode("overwrite").parquet(decoded)
        ticks = df.sparkSession.read.schema(ticks.schema).parquet(decoded)
        marked = clock.mark(with_batch(ticks, "timestamp"), i).drop("batch")
        marked.write.mode("overwrite").partitionBy("late").parquet(os.path.join(out, "split", f"{BATCH}={i}"))
    return _start(records, sink, checkpoint, trigger)


def start_dedupe_ticks(records: DataFrame, out: str, checkpoint: str, *, delay="1 minute",
                       trigger: dict | None = None) -> StreamingQuery:
    """Append the first copy of every record by arrival to ``<out>/kept``
    (partitioned by key). Records without an event time and late ones (see
    ``BrokerSecondWatermark``) are dropped.

    Copies have the same event time, so a value is remembered until the watermark
    passes it: from then on, copies are late. Each micro-batch writes the values
    to remember to ``<out>/seen``, which the next one reads."""
    clock = BrokerSecondWatermark(os.path.join(out, "watermarks"), delay)
    seen, kept = BatchFolder(os.path.join(out, "seen")), BatchFolder(os.path.join(out, "kept"), "key")

    def sink(df, i):
        timed = with_payload(with_record_arrival(df), F.col("value").cast("string"), ("time",)).where(F.col("time").isNotNull())
        marked = clock.mark(with_batch(timed, "timestamp"), i)
        first = first_copies(marked.where("NOT late"), by=("value", "time")).withColumn("digest", F.sha2("value", 256))
        known = None
        if i > 0:
            known = df.sparkSession.read.parquet(seen.path_of(i - 1))
            first = first.join(known, "digest", "left_anti")
        kept.write(first.select("partition", "offset", "key", "value", F.col("timestamp").alias("broker_time"), "digest", "time"), i)
        new = df.sparkSession.read.schema("digest string, time timestamp").parquet(kept.path_of(i)).select("digest", "time")
        held = new if known is None else new.union(known.select("digest", "time"))
        seen.write(held.join(clock.latest(df.sparkSession, i)).where("wm_us IS NULL OR unix_micros(time) > wm_us").drop("wm_us"), i)
    return _start(records, sink, checkpoint, trigger)


def kept_records(spark: SparkSession, out: str) -> DataFrame:
    """The records that ``start_late_split`` kept, as a stream in the topic's
    layout with the decoded ``BAR_FIELDS`` beside it."""
    schema = StructType([*RECORD_SCHEMA, *StructType.fromDDL(KEPT_FIELDS)])
    return spark.readStream.schema(schema).parquet(os.path.join(out, "split", "*", "late=false"))


def late_ticks(spark: SparkSession, out: str) -> DataFrame:
    """The quarantine table of ``start_late_split``: late ticks with the
    watermark of their broker second."""
    split = spark.read.schema(LATE_SCHEMA).parquet(os.path.join(out, "split")).where("late")
    return split.select("partition", "offset", "symbol", "time", F.col("timestamp").alias("broker_time"),
                        seconds_between(F.col("timestamp"), F.col("time")).alias("lag_seconds"), "watermark")


def start_behind_split(job, records: DataFrame, out: str, checkpoint: str, *, delay="1 minute",
                       trigger: dict | None = None, **options) -> tuple[StreamingQuery, StreamingQuery]:
    """Chain ``job`` (``start_final_bars``, ``start_live_bars``,
    ``start_moving_average``) behind ``start_late_split``: two streams, each
    with its own checkpoint. Bars stay open in Spark's state.

    A kept tick is newer than the watermark at the start of its micro-batch,
    so the second stream never drops it as long as it reads a landed
    micro-batch at once. With ``availableNow`` the second stream starts when
    the first is done."""
    split = start_late_split(records, out, os.path.join(checkpoint, "split"), delay=delay, trigger=trigger)
    if (trigger or {}).get("availableNow"):
        split.awaitTermination()
    return split, job(kept_records(records.sparkSession, out), out, os.path.join(checkpoint, "job"), delay=delay,
                      trigger=trigger, **options)
