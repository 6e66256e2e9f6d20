"""Connected components of a link table, by alternating star contractions.

Each pass hangs every node's neighbours on the smallest node seen around it.
The link table stays in Spark; the driver sees one count and one checksum per
pass. A node with a huge number of links is handled by map-side minima and by
joins that adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateledger.session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _hang(links: DataFrame, smaller: bool) -> DataFrame:
    """Link neighbours to the smallest node around them: the smaller ones, or the larger ones."""
    if smaller:
        around = links
    else:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    near = around.join(lowest, "a")
    if smaller:
        moved = near.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b")))
    else:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Links may repeat, run either way or join a node to itself; nulls are ignored.
    Nodes without a link to another node are not returned.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current, before = saved(pairs.distinct()), None
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            break
        before = mark
        current = saved(_hang(_hang(current, smaller=False), smaller=True))
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
