"""A small hand-made trade set (made up for the tests) and helpers that
turn ticks into topic records.

Each tick is (file, seq, symbol, ms, price, size, volume, isContinuous):
``ms`` is the event time in milliseconds after 2024-01-01 00:00:00 UTC and
``file`` the micro-batch the tick arrives in."""

import datetime as dt
import json
import os

from pyspark.sql import SparkSession

from barsmith.schemas import RECORD_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
EPOCH_US = 1_704_067_200_000_000

GOLDEN = [
    (0, 1, "2330", 100, 100.0, 10, 10, True),
    (0, 2, "2330", 600, 102.0, 30, 40, None),
    (0, 3, "0050", 200, 50.0, 5, 5, True),
    (1, 4, "2330", 900, 104.0, 10, None, False),
    (1, 5, "2330", 1000, 103.0, 20, 70, True),
    (1, 6, "2330", 2500, 105.0, 0, 70, True),
    (1, 7, "2330", 4000, 106.0, 10, 80, True),
    (1, 8, "2330", 5000, 108.0, 10, 90, True),
    (2, 9, "2330", 120000, 110.0, 10, 100, True),
    (3, 10, "2330", 121000, 111.0, 10, 110, True),
    (4, 11, "2330", 300, 90.0, 50, 60, True),
    (5, 12, "ZZZZ", 600000, 1.0, 1, 1, True),
]

# Expected bars of ticks 1-10 (and of the watermarked stream over all
# files): symbol, second, vwap, size, volume, last_ms, isContinuous,
# ma_price, ma_points.
EXPECTED = [
    ("0050", 0, 50.0, 5, 5, 200, True, 50.0, 1),
    ("2330", 0, 102.0, 50, 40, 900, False, 102.0, 1),
    ("2330", 1, 103.0, 20, 70, 1000, True, 102.5, 2),
    ("2330", 2, None, 0, 70, 2500, True, 102.5, 2),
    ("2330", 4, 106.0, 10, 80, 4000, True, 103.666667, 3),
    ("2330", 5, 108.0, 10, 90, 5000, True, 105.666667, 3),
    ("2330", 120, 110.0, 10, 100, 120000, True, 110.0, 1),
    ("2330", 121, 111.0, 10, 110, 121000, True, 110.5, 2),
]


def payload(symbol, ms, price, size, volume, flag) -> str:
    body = {"symbol": symbol, "price": price, "size": size, "volume": volume,
            "isContinuous": flag, "time": EPOCH_US + ms * 1000}
    return json.dumps({k: v for k, v in body.items() if v is not None}, separators=(",", ":"))


def record(value: str, key, partition: int, offset: int, broker: dt.datetime):
    return (None if key is None else key.encode(), value.encode(), "trades_raw", partition, offset, broker, 1)


def golden_records(spark: SparkSession, ticks=GOLDEN):
    """Ticks as topic records in one partition; the broker stamps tick
    ``seq`` at second ``file`` (one broker second per file), in seq order."""
    rows = [record(payload(s, ms, p, z, v, f), s, 0, seq, T0 + dt.timedelta(seconds=file, microseconds=seq))
            for file, seq, s, ms, p, z, v, f in ticks]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def write_batches(spark: SparkSession, folder: str, ticks=GOLDEN, files=None) -> None:
    """Write each file's records as one Parquet file, with rising
    modification times, so a file stream reads them in order."""
    os.makedirs(folder, exist_ok=True)
    for file in sorted({t[0] for t in ticks}):
        if files is not None and file not in files:
            continue
        df = golden_records(spark, [t for t in ticks if t[0] == file]).toPandas()
        path = os.path.join(folder, f"batch-{file:03d}.parquet")
        df.to_parquet(path, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
        os.utime(path, (1_700_000_000 + file, 1_700_000_000 + file))


def bar_tuple(r):
    """(symbol, second, vwap, size, volume, last_ms, isContinuous) of a bar row."""
    sec = int((r["start"].replace(tzinfo=dt.timezone.utc) - T0).total_seconds())
    last = r["last_data_time"].replace(tzinfo=dt.timezone.utc)
    last_ms = round((last - T0).total_seconds() * 1000)
    return (r["symbol"], sec, r["vwap_price_per_sec"], r["size_per_sec"], r["volume_till_now"], last_ms,
            r["isContinuous"])



def write_records(spark: SparkSession, path: str, rows, mtime: int) -> None:
    """Write topic record tuples as one Parquet file with a given
    modification time (the order a file stream reads it in)."""
    df = spark.createDataFrame(rows, RECORD_SCHEMA).toPandas()
    df.to_parquet(path, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
    os.utime(path, (mtime, mtime))
