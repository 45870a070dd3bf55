"""Decoding raw trade records into typed ticks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barsmith.functions import arrival_key, event_time_from_micros, parse_objects
from barsmith.functions.time import MICROS_PER_SECOND
from barsmith.schemas import TICK_FIELDS, TICK_PAYLOAD_SCHEMA

ARRIVAL = "arrival"


def with_payload(df: DataFrame, text: Column, fields=TICK_FIELDS, keep=None, *, with_status: bool = False) -> DataFrame:
    """``keep`` columns (default: all) plus typed payload fields parsed from
    tick JSON ``text``, and with ``with_status`` also ``is_object`` (the text is
    one complete JSON object).

    The text is parsed exactly once per record. A field of the wrong JSON kind (a
    quoted or fractional number for a bigint, a quoted number for a double)
    becomes null on its own; text that is not a JSON object nulls every
    field. ``time`` becomes a timestamp."""
    keep = list(df.columns if keep is None else keep)
    schema = StructType([TICK_PAYLOAD_SCHEMA[name] for name in fields])
    parsed = parse_objects(df.select(*keep, text.alias("_raw")), F.col("_raw"), schema, [*keep, "_raw"])
    cols = [F.col("_object").isNotNull().alias("is_object")] if with_status else []
    for name in fields:
        value = F.col("_object")[name]
        if name == "time":
            value = event_time_from_micros(value)
        elif name in TEXT_FIELDS:
            value = _digits_as_written(value, F.col("_raw"), name)
        cols.append(value.alias(name))
    return parsed.select(*keep, *cols)


# Payload fields read as text; a bare JSON number there keeps its digits.
TEXT_FIELDS = ("symbol", "type", "exchange", "market", "serial", "id", "channel")

# One piece of JSON text: a run without quotes and brackets, a string, or a
# list or object (with up to four more inside each other).
_PIECE = r'[^"{}\[\]]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"'
for _ in range(5):
    _PIECE = r'[^"{}\[\]]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|[\[{](?:' + _PIECE + r')*+[\]}]'


def _digits_as_written(value: Column, raw: Column, name: str) -> Column:
    """The JSON reader re-prints a bare non-integer number in a text field
    (``10000000.0`` becomes ``1.0E7``). In that rare case take the number's
    digits from the raw text instead, from the object's own field and not from
    one inside another value; every other value passes through."""
    reprinted = value.rlike(r"^-?[0-9]++(?:\.[0-9]+(?:[eE][-+]?[0-9]+)?|[eE][-+]?[0-9]+)$")
    token = F.regexp_extract(raw, r'^\s*\{(?:' + _PIECE + r')*?"' + name + r'"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    return F.when(reprinted & (token != ""), token).otherwise(value)


def parse_ticks(records: DataFrame, fields=TICK_FIELDS, *, with_arrival: bool = False,
                with_status: bool = False, keep_value: bool = False) -> DataFrame:
    """Decode topic records (``key, value, partition, offset, timestamp``)
    into one typed tick per record, repeats kept.

    ``with_arrival`` adds the arrival-order key (broker timestamp, partition,
    offset); ``with_status`` adds ``is_object`` (value is one complete JSON
    object); ``keep_value`` keeps the raw value text."""
    base = records.select(F.col("value").cast("string").alias("_text"), "partition", "offset",
                          F.col("timestamp").alias("broker_time"))
    t = with_payload(base, F.col("_text"), fields, with_status=with_status)
    extra = []
    if with_arrival:
        extra.append(arrival_key(F.col("broker_time"), F.col("partition"), F.col("offset")).alias(ARRIVAL))
    if with_status:
        extra.append(F.col("is_object"))
    if keep_value:
        extra.append(F.col("_text").alias("value_text"))
    return t.select(*fields, "partition", "offset", "broker_time", *extra)


def shift_records(records: DataFrame, days: int) -> DataFrame:
    """Raw topic records to send again ``days`` days later: ``partition``,
    ``offset``, ``key``, ``value`` with the trade's own ``time`` moved as well,
    and ``send_at``. All other bytes of the value stay.

    A value without a usable time stays as it is. So does one whose field name
    is written with escapes or comes after lists or objects more than five deep."""
    moved = with_payload(records.select("partition", "offset", "key", "value", "timestamp"), F.col("value").cast("string"), ("time",))
    micros = days * 86_400 * MICROS_PER_SECOND
    # One character per byte, so that text that isn't valid UTF-8 comes back unchanged.
    text = F.decode("value", "ISO-8859-1")
    own_time = r'^(?<head>\s*+\{(?:' + _PIECE + r')*"time"\s*+:\s*+"?)-?[0-9]++'
    later = F.regexp_replace(text, F.lit(own_time), F.concat(F.lit("${head}"), F.unix_micros("time") + micros))
    return moved.select("partition", "offset", "key",
                        F.when(F.col("time").isNull(), F.col("value")).otherwise(F.encode(later, "ISO-8859-1")).alias("value"),
                        F.timestamp_micros(F.unix_micros("timestamp") + micros).alias("send_at"))


def with_record_arrival(records: DataFrame) -> DataFrame:
    """Add the arrival-order key to raw topic records."""
    return records.withColumn(ARRIVAL, arrival_key(F.col("timestamp"), F.col("partition"), F.col("offset")))
