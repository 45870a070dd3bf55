"""Connected components of a graph that no machine could hold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.sources.tables import shared_folder


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node that links reach) of every
    node of ``links`` (columns ``a``, ``b``) other than the smallest of each
    component. Links may repeat, run either way or join a node to itself.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Trees
    flatten to stars in about log(n) rounds. Each round is written to the
    shared folder, so a lost executor costs one round at most."""
    shared_folder(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, seen = edges.checkpoint(), None
    while True:
        mark = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))"), F.sum(F.col("v").cast("decimal(38,0)"))).first()
        if mark == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = mark
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = small.union(least).distinct().checkpoint()
