"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that has a link.

    ``links`` has two bigint columns a and b. Each round links the larger
    neighbours of every node to its smallest one, then does the same with the
    smaller neighbours, until every component is a star around its smallest
    node; the number of rounds grows with the logarithm of a component's
    size. Links stay on the executors, and each round is written to the
    checkpoint folder. Returns node and root, the roots themselves included.
    """
    stars = _downwards(links.select("a", "b")).checkpoint()
    state = None
    while (now := stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != state:
        state = now
        both = stars.union(stars.select("b", "a").toDF("a", "b"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = _downwards(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        moved = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = _downwards(moved.union(least.select("a", "least"))).checkpoint()
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _downwards(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    return (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
