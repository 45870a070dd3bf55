"""Running totals over groups that may hold a large share of all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, value: Column, keys: Sequence[str], order: Sequence[Column], slice_of: Column,
                  name: str) -> DataFrame:
    """Add ``name``: the total of ``value`` over the rows of the same ``keys``
    up to and including this one, by (``slice_of``, ``order``).

    A group is cut into slices. Slice totals are summed first (one row per
    group and slice), so each task orders one slice and adds the total of the
    slices before it; no task sees a whole group. ``keys`` must hold no nulls;
    null values count as 0."""
    keys = list(keys)
    rows = df.withColumns({"_slice": slice_of, "_value": F.coalesce(value, F.lit(0))})
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*keys, "_slice").agg(F.sum("_value").alias("_sum"))
              .select(*keys, "_slice", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")))
    within = (Window.partitionBy(*keys, "_slice").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.join(starts, [*keys, "_slice"])
            .withColumn(name, F.col("_start") + F.sum("_value").over(within))
            .drop("_slice", "_value", "_start"))
