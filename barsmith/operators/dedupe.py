"""Producer re-sends: records whose value bytes repeat.

One value may be sent very many times, so copies are folded by one
aggregation, not by a window over the value: the map side collapses each
task's copies to one row before the only shuffle. The first copy's broker
time, partition and offset come back out of its packed arrival key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.order import split_arrival


def first_copies(records: DataFrame, by="value", order="arrival", *, only=None) -> DataFrame:
    """One row per distinct ``by`` value (a column or several): ``by``, ``copies`` (all records
    with the value), the first record's ``key``, ``partition``, ``offset``,
    ``timestamp`` and ``order`` key, and ``last_timestamp`` (latest broker
    time among the copies).

    With ``only`` (a boolean column), the first copy is chosen among the
    records where it holds; values with none are left out, while ``copies``
    still counts every record."""
    by = [by] if isinstance(by, str) else by
    eligible = F.col(order).isNotNull() if only is None else F.col(order).isNotNull() & only
    agg = records.groupBy(*by).agg(
        F.count(F.lit(1)).alias("copies"), F.max("timestamp").alias("last_timestamp"),
        F.min(F.when(eligible, F.struct(order, "key"))).alias("_first"),
    ).select(*by, "copies", "last_timestamp", "_first.*")
    ts, part, offset = split_arrival(F.col(order))
    return agg.where(F.col(order).isNotNull()).select(
        *by, "key", part.alias("partition"), offset.alias("offset"), ts.alias("timestamp"), order, "copies",
        "last_timestamp")
