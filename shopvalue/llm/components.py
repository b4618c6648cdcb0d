"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a``, ``b``); the root is the least node reachable.

    Alternates two rewritings of the links until they no longer change.  The large star
    links every greater neighbour of a node to the node's least neighbour, the small star
    does so for the lesser ones; both keep what is connected, and together they end with
    every node linked to its root in a number of rounds that grows with the logarithm of
    the longest path.  A node's links are reduced to their minimum before they are
    shuffled and are never gathered in one place.  Each round is written to the checkpoint
    folder, so a lost executor costs at most one round.
    """
    star = checkpointed(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = star.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return star.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                star.select("b", "b").distinct())
        before = state
        both = star.union(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
        star = checkpointed(small.filter("a <> b").distinct())
