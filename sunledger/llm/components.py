"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sunledger.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, from links (a, b) of longs.

    Every round hangs the greater neighbours of each node, then the smaller
    ones, on the smallest node that it sees.  The links thereby turn into one
    star for each component within a number of rounds that grows with the
    logarithm of its size.  Links of a node to itself or to null are ignored.

    Returns ``node`` and ``root`` for every node but the roots themselves.
    """
    stars = links.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    before = None
    while True:
        stars = stored(_hung_lower(stars), "components")
        after = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if after == before:
            return stars
        before = after


def _hung_lower(stars: DataFrame) -> DataFrame:
    seen = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
    lowest = seen.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
    greater = (seen.filter("root > node").join(lowest, "node")
               .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
    lowest = greater.groupBy("node").agg(F.min("root").alias("low"))
    hung = greater.join(lowest, "node")
    return (hung.select(F.explode(F.array("node", "root")).alias("node"), F.col("low").alias("root"))
            .filter("node != root").distinct())
