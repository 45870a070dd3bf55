"""As-of lookups: the value in force just before each row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions import duration_micros


def with_value_before(rows: DataFrame, value: Column, name: str, keys: Sequence[str], time_col: str, tiebreak: str,
                      chunk="10 minutes") -> DataFrame:
    """Add ``name``: the last non-null ``value`` of the rows with the same
    ``keys`` that come before this one by (``time_col``, ``tiebreak``), however
    old; null when there is none.

    Each key's timeline is cut into chunks. A chunk finds the values within it,
    and one row per chunk carries the last value on to later ones, so a busy key
    is spread over tasks. ``keys`` must not be null."""
    keys = list(keys)
    cut = rows.withColumns({name: value, "_chunk": F.floor(F.unix_micros(time_col) / F.lit(duration_micros(chunk)))})
    earlier = Window.partitionBy(*keys, "_chunk").orderBy(time_col, tiebreak).rowsBetween(Window.unboundedPreceding, -1)
    chunks = cut.groupBy(*keys, "_chunk").agg(
        F.max_by(name, F.when(F.col(name).isNotNull(), F.struct(time_col, tiebreak))).alias("_last"))
    past = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select(*keys, "_chunk", F.last("_last", ignorenulls=True).over(past).alias("_carried"))
    found = cut.withColumn("_within", F.last(name, ignorenulls=True).over(earlier)).join(carried, [*keys, "_chunk"])
    return found.withColumn(name, F.coalesce("_within", "_carried")).select(*rows.columns, name)
