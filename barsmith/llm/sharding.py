"""Assign rows to shards with a weighted hash tree."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.prefix import running_total


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree: its number, its place and its weight."""

    number: int
    region: int
    rack: int
    weight: float = 1.0


def topology(shards: int, per_rack: int = 4, racks_per_region: int = 2,
             weights: Sequence[float] | None = None) -> list[Shard]:
    """Place ``shards`` numbered shards rack by rack and region by region, so
    that a further shard is added at the end and moves no earlier one."""
    weights = weights or [1.0] * shards
    return [Shard(i, i // (per_rack * racks_per_region), i // per_rack, w) for i, w in enumerate(weights)]


def _draw(key: Column, shard: Shard) -> Column:
    """Exponential draw of ``key`` at a leaf with the leaf's weight as rate."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard.number)), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
    return -F.log(uniform) / F.lit(float(shard.weight))


def tree_shard(key: Column, shards: Sequence[Shard]) -> Column:
    """The shard with the smallest draw for ``key``: the smallest of its rack,
    of its region and of all.

    A node's draw is the smallest draw below it, which is distributed as one
    exponential draw with the summed weight of its subtree. So subtrees get
    keys in proportion to their weights, and when a shard is added or gains
    weight, only its own draw changes: keys move into that shard and nowhere
    else. With draws of their own, regions and racks that grow would also take
    keys into their old shards. The result therefore equals flat weighted
    rendezvous hashing over all shards; places do not influence it. Shards of
    weight 0 or less get nothing."""
    regions: dict[int, dict[int, list[Column]]] = {}
    for s in shards:
        if s.weight > 0 and math.isfinite(s.weight):
            leaf = F.struct(_draw(key, s).alias("draw"), F.lit(s.number).alias("shard"))
            regions.setdefault(s.region, {}).setdefault(s.rack, []).append(leaf)
    if not regions:
        raise ValueError("no shard has a positive weight")

    def smallest(children: list[Column]) -> Column:
        return F.array_min(F.array(*children))

    return smallest([smallest([smallest(leaves) for leaves in racks.values()]) for racks in regions.values()])["shard"]


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                  slices: int = 1024) -> DataFrame:
    """One row per row of ``docs``: the id, ``size`` (UTF-8 bytes of the text
    plus 16), ``text_crc32``, ``shard``, ``slot`` (place in the shard, gapless
    from 0) and ``grown_shard`` (the shard once one more is added).

    The id and the shard count alone decide the shard; rows with the same id
    (or a null id) share one. A null text counts as empty. Slots follow the
    id within each of ``slices`` hash slices of a shard; identical rows take
    neighbouring slots. Other columns of ``docs`` are ignored. An empty table
    gives an empty result."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col), (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        tree_shard(F.col(id_col), topology(shards)).alias("shard"),
        tree_shard(F.col(id_col), topology(shards + 1)).alias("grown_shard"))
    counted = running_total(rows, F.lit(1), ["shard"], [F.col(id_col), F.col("text_crc32"), F.col("size")],
                            F.pmod(F.xxhash64(F.lit("slot"), F.col(id_col)), F.lit(slices)), "slot")
    return counted.withColumn("slot", F.col("slot").cast("long") - 1)
