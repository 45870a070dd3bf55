"""Ticks to volume-weighted price bars, and bars to keyed JSON records.

A bar groups ticks by symbol and an epoch-aligned event-time bucket. It is
one hash aggregation: Spark runs a partial aggregate before the shuffle, so
a hot symbol sends one partial row per bucket and map partition, not its
ticks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions import duration_micros, floor_time, last_by, last_non_null, parse_objects, utc_day
from barsmith.schemas import BAR_COLUMNS, BAR_PAYLOAD_SCHEMA

# Prices and sizes within these types are summed exactly, so bars don't depend on the order of rows.
PRICE_DECIMAL, SIZE_DECIMAL = "decimal(17,8)", "decimal(12,0)"
# Text form of a bar timestamp on the wire: UTC, cut to milliseconds.
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def _values(price: Column, size: Column) -> tuple[Column, Column]:
    """Price times size in one of two columns: ordinary amounts as exact decimals,
    very large ones and those with prices of more than eight decimals as doubles."""
    p, s = price.try_cast(PRICE_DECIMAL), size.try_cast(SIZE_DECIMAL)
    fits = F.coalesce((p.cast("double") == price) & s.isNotNull(), F.lit(False))
    return F.when(fits, p * s), F.when(~fits, price * size.cast("double"))


def _value(exact: Column, rest: Column) -> Column:
    exact = exact.cast("double")
    return F.coalesce(exact + rest, exact, rest)


def traded_value(price: Column, size: Column) -> Column:
    """Aggregate: sum of price times size as double, null when no row has both."""
    return _value(*map(F.sum, _values(price, size)))


def total_size(size: Column) -> Column:
    """Aggregate: sum of sizes, null when it exceeds a bigint."""
    return F.try_sum(size)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, null when ``den`` is 0 or null."""
    return F.try_divide(num.cast("double"), den)


def add_micros(ts: Column, micros: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(micros))


def bar_aggregates(order: Column) -> list[Column]:
    """Aggregate columns of a bar; ``order`` is the arrival-order column."""
    return [
        traded_value(F.col("price"), F.col("size")).alias("_notional"),
        total_size(F.col("size")).alias("size_per_sec"),
        last_non_null(F.col("volume"), order).alias("volume_till_now"),
        last_by(F.col("time"), order).alias("last_data_time"),
        last_non_null(F.col("isContinuous"), order).alias("isContinuous"),
    ]


_LATEST = ("volume", "time", "isContinuous")


def tick_part(order: Column) -> list[Column]:
    """A tick as a part of its bar. ``merged_parts`` and ``final_bar`` make the
    whole bar from such parts."""
    exact, rest = _values(F.col("price"), F.col("size"))
    return [exact.cast("decimal(38,8)").alias("exact"), rest.alias("rest"), F.col("size").alias("size_per_sec"),
            *[F.when(F.col(c).isNotNull(), F.struct(order.alias("order"), F.col(c).alias("value"))).alias(c) for c in _LATEST]]


def merged_parts() -> list[Column]:
    """Aggregates that join parts of a bar to one."""
    return [F.sum("exact").cast("decimal(38,8)").alias("exact"), F.sum("rest").alias("rest"),
            total_size(F.col("size_per_sec")).alias("size_per_sec"), *[F.max(c).alias(c) for c in _LATEST]]


def final_bar(start: Column, end: Column) -> list[Column]:
    """The published bar columns from those of ``merged_parts``."""
    return [F.col("symbol"), ratio(_value(F.col("exact"), F.col("rest")), F.col("size_per_sec")).alias("vwap_price_per_sec"),
            F.col("volume.value").alias("volume_till_now"), F.col("size_per_sec"), F.col("time.value").alias("last_data_time"),
            F.col("isContinuous.value").alias("isContinuous"), start.alias("start"), end.alias("end"),
            F.current_timestamp().alias("current_time")]


def bar_columns(start: Column, end: Column, as_of: Column | None = None) -> list[Column]:
    """Project aggregated bar rows to the published bar columns."""
    return [
        F.col("symbol"),
        ratio(F.col("_notional"), F.col("size_per_sec")).alias("vwap_price_per_sec"),
        F.col("volume_till_now"), F.col("size_per_sec"), F.col("last_data_time"), F.col("isContinuous"),
        start.alias("start"), end.alias("end"),
        (as_of if as_of is not None else F.current_timestamp()).alias("current_time"),
    ]


def vwap_bars(ticks: DataFrame, width="1 second", order: str = "arrival", *,
              group_by: tuple = (), as_of: Column | None = None) -> DataFrame:
    """One bar per symbol (null symbol is its own group) and ``width`` bucket.

    ``ticks`` needs ``symbol, price, size, volume, isContinuous, time`` and an
    arrival-order column ``order``. Ticks with null time are skipped.

    - ``size_per_sec``: sum of size;
    - ``vwap_price_per_sec``: sum of price x size over that size, null
      when the size is 0 or null (a null-price tick adds only its size);
    - ``volume_till_now``, ``isContinuous``: latest non-null value;
    - ``last_data_time``: event time of the latest tick;
    - ``current_time``: processing time, or ``as_of`` when given.

    ``group_by`` adds grouping columns ahead of the bar (e.g. a micro-batch
    id for per-batch partial bars)."""
    w = duration_micros(width)
    keyed = ticks.where(F.col("time").isNotNull()).withColumn("start", floor_time(F.col("time"), w))
    agg = keyed.groupBy(*group_by, "symbol", "start").agg(*bar_aggregates(F.col(order)))
    return agg.select(*group_by, *bar_columns(F.col("start"), add_micros(F.col("start"), w), as_of))


def window_totals(ticks: DataFrame, width="1 hour") -> DataFrame:
    """Traded value and size per symbol and ``width`` bucket."""
    w = duration_micros(width)
    keyed = ticks.where(F.col("time").isNotNull()).withColumn("start", floor_time(F.col("time"), w))
    agg = keyed.groupBy("symbol", "start").agg(
        traded_value(F.col("price"), F.col("size")).alias("_notional"),
        total_size(F.col("size")).alias("size_total"),
    )
    return agg.select("symbol", "start", add_micros(F.col("start"), w).alias("end"),
                      F.col("_notional").cast("double").alias("notional"), "size_total")


def latest_bars(bars: DataFrame) -> DataFrame:
    """Per non-null symbol, every column of its bar with the greatest start.
    One hash aggregate (one max_by per column), no window over a symbol."""
    cols = [c for c in BAR_COLUMNS if c != "symbol"]
    agg = (bars.where(F.col("symbol").isNotNull()).groupBy("symbol")
           .agg(*[F.max_by(c, F.unix_micros("start")).alias(c) for c in cols]))
    return agg.select(*BAR_COLUMNS)


def daily_closes(ticks: DataFrame, order: str = "arrival") -> DataFrame:
    """``close`` of each ``symbol`` and UTC ``day``: the price of its last tick by
    event time, then arrival."""
    priced = ticks.where(F.col("time").isNotNull() & F.col("price").isNotNull() & F.col("symbol").isNotNull())
    return priced.groupBy("symbol", utc_day(F.col("time")).alias("day")).agg(
        F.max_by("price", F.struct("time", order)).alias("close"))


def bar_json(columns=BAR_COLUMNS) -> Column:
    """Bar columns as the wire JSON text: fields in order, nulls left out,
    times as UTC text cut to milliseconds."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]),
                     {"timestampFormat": WIRE_TIME_FORMAT, "timeZone": "UTC"})


def encode_bars(bars: DataFrame, keep=("symbol", "start")) -> DataFrame:
    """Bars to keyed records: key = symbol as UTF-8 (null stays null),
    value = the bar JSON as UTF-8."""
    return bars.select(*keep, F.col("symbol").cast("binary").alias("key"),
                       bar_json().cast("binary").alias("value"))


def _iso_time(text: Column) -> Column:
    return F.try_to_timestamp(text)


def decode_bars(records: DataFrame) -> DataFrame:
    """Published bar records to typed bars, one row per record.

    Missing fields are null, unknown ones ignored; text that is not a JSON
    object gives null bar fields. Times are parsed from ISO-8601 text with
    zone."""
    base = records.select("partition", "offset", F.col("timestamp").alias("broker_time"),
                          F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("_text"))
    parsed = parse_objects(base, F.col("_text"), BAR_PAYLOAD_SCHEMA, ["partition", "offset", "broker_time", "key"])
    cols = []
    for name in BAR_COLUMNS:
        c = F.col("_object")[name]
        cols.append((_iso_time(c) if name in ("last_data_time", "start", "end", "current_time") else c).alias(name))
    return parsed.select("partition", "offset", "broker_time", "key", *cols)
