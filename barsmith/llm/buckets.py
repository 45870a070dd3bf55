"""Compare the rows of hash buckets in bounded memory, however full a bucket is."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_buckets(placed: DataFrame, keys: Sequence[str], bucket_rows: int) -> DataFrame:
    """Bring the rows of each bucket together, side by side in one partition.

    ``placed`` has one row per member ``id`` and bucket ``keys``; buckets of
    one row are left out. A bucket of over ``bucket_rows`` rows is cut into
    parts, and each pair of parts (``i``, ``j``) becomes a bucket of its own
    with at most about ``bucket_rows`` rows, so every two members still meet.
    ``part`` tells the two sides apart where ``i <> j``; only pairs between
    them count there."""
    counts = placed.groupBy(*keys).count().where("count > 1").withColumn(
        "parts", F.ceil(F.col("count") / F.lit(bucket_rows // 2)).cast("int")).drop("count")
    whole = F.col("parts") <= 2
    partners = F.when(whole, F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                    lambda other: F.struct(F.least("part", other).alias("i"), F.greatest("part", other).alias("j"))))
    group = [*keys, "i", "j"]
    return (placed.join(counts, list(keys))
            .withColumn("part", F.when(whole, 0).otherwise(F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")))
            .withColumn("pair", F.explode(partners)).withColumns({"i": F.col("pair.i"), "j": F.col("pair.j")})
            .drop("pair", "parts").repartition(*group).sortWithinPartitions(*group))


def each_bucket(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """The buckets of a partition that ``deal_buckets`` made, one by one."""
    rest = None
    for batch in batches:
        have = pa.Table.from_batches([batch])
        have = have if rest is None else pa.concat_tables([rest, have]).combine_chunks()
        change = np.zeros(len(have), bool)
        change[:1] = True
        for name in (*keys, "i", "j"):
            values = have.column(name).to_numpy()
            change[1:] |= values[1:] != values[:-1]
        cut = np.flatnonzero(change).tolist()
        for lo, hi in zip(cut, cut[1:], strict=False):
            if hi - lo > 1:
                yield have[lo:hi]
        rest = have[cut[-1]:] if cut else None  # may go on in the next batch
    if rest is not None and len(rest) > 1:
        yield rest
