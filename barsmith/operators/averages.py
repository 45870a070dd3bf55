"""Trailing moving averages over a time range.

A bar series has no bar for a quiet second, so the frame is a time range,
not a row count. A window partitioned only by symbol would put a hot
symbol's whole history into one task, so the series is cut into fixed time
chunks: each bar belongs to its chunk and is also copied into the next
chunk when that chunk's early bars need it (the lookback reaches back
across the boundary). The window then runs per (symbol, chunk), which
bounds every task by one chunk of one symbol."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions import duration_micros


def trailing_mean(bars: DataFrame, span="5 seconds", width="1 second", *, chunk="1 hour",
                  keys=("symbol",), time_col="start", value_col="vwap_price_per_sec",
                  digits: int = 6) -> DataFrame:
    """Mean of the non-null ``value_col`` of a key's rows whose ``time_col``
    lies in ``[t - (span - width), t]``, one output row per input row.

    Output: ``keys``, ``time_col``, ``value_col``, ``ma_price`` (rounded to
    ``digits``; null when no value is non-null) and ``ma_points`` (count of
    non-null values)."""
    lookback = duration_micros(span) - duration_micros(width)
    c = duration_micros(chunk)
    if lookback < 0 or lookback >= c:
        raise ValueError("the lookback must be shorter than a chunk")
    t = F.unix_micros(F.col(time_col))
    own = F.floor(t / F.lit(c))
    reach = F.floor((t + F.lit(lookback)) / F.lit(c))
    # Each row goes to its own chunk and, near a chunk's end, to the next one.
    copies = F.when(reach != own, F.array(
        F.struct(own.alias("_chunk"), F.lit(True).alias("_own")),
        F.struct(reach.alias("_chunk"), F.lit(False).alias("_own")),
    )).otherwise(F.array(F.struct(own.alias("_chunk"), F.lit(True).alias("_own"))))
    placed = bars.select(*keys, time_col, value_col, t.alias("_t"), F.inline(copies))
    w = (Window.partitionBy(*keys, "_chunk").orderBy("_t").rangeBetween(-lookback, 0))
    out = placed.select(
        *keys, time_col, value_col, "_own",
        F.round(F.avg(value_col).over(w), digits).alias("ma_price"),
        F.count(value_col).over(w).alias("ma_points"),
    )
    return out.where("_own").drop("_own")
