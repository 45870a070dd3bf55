"""Bars that a stream published without their late ticks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions import duration_micros, floor_time
from barsmith.operators.bars import add_micros, bar_aggregates, bar_columns, ratio, total_size, traded_value


def corrected_bars(marked: DataFrame, width="1 second", order: str = "arrival") -> DataFrame:
    """The bar of every symbol and ``width`` bucket that has a late tick, over
    all its ticks, with ``late_ticks`` (their number) and ``streamed_vwap`` and
    ``streamed_size`` (the bar without them; null when nothing else is there).

    ``marked`` holds ticks with a boolean ``late``. Only the buckets of late
    ticks are aggregated."""
    timed = marked.where(F.col("time").isNotNull()).withColumn("start", floor_time(F.col("time"), width))
    touched = timed.where("late").select(F.col("symbol").alias("_symbol"), F.col("start").alias("_start")).distinct()
    same = F.col("symbol").eqNullSafe(F.col("_symbol")) & (F.col("start") == F.col("_start"))
    size = F.when(~F.col("late"), F.col("size"))
    agg = timed.join(touched, same, "left_semi").groupBy("symbol", "start").agg(
        *bar_aggregates(F.col(order)), F.count_if("late").alias("late_ticks"),
        traded_value(F.col("price"), size).alias("_streamed"), total_size(size).alias("streamed_size"))
    end = add_micros(F.col("start"), duration_micros(width))
    return agg.select(*bar_columns(F.col("start"), end), "late_ticks",
                      ratio(F.col("_streamed"), F.col("streamed_size")).alias("streamed_vwap"), "streamed_size")
