"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurework.session import written


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns ``a``, ``b``); the root is the smallest node.

    Alternates two steps until nothing changes: every node passes its smallest neighbour to its
    larger neighbours, then to its smaller ones.  The number of edges never grows, a node with very
    many neighbours is reduced by partial aggregation first, and the rounds grow with the logarithm
    of the longest path.  Each round is written to the shared folder.
    """
    links = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .unionByName(least.where("a != root").select("a", F.col("root").alias("b"))).distinct())
        root = large.groupBy("a").agg(F.min("b").alias("root"))
        small = (large.join(root, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .unionByName(root.select("a", F.col("root").alias("b"))).distinct())
        links = written(small, "links")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
