"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (columns ``a`` and ``b``), named by the smallest id in reach.

    Rounds alternate two steps that re-hang every node on the smallest node it can see: first for
    the larger neighbours of each node, then for the smaller ones. They end when only stars are
    left, after a number of rounds that grows with the logarithm of the longest chain. Each
    round is checkpointed, so its lineage stays short.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        hung = both.filter("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = hung.groupBy("u").agg(F.min("v").alias("m"))
        moved = hung.join(smallest, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = moved.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
