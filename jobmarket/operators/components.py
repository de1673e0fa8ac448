"""Connected components of a link table, in rounds of joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` for every node that ``links`` (``a``, ``b``) joins to another: the smallest node reachable.

    Every round hangs each node's larger neighbours on its smallest one, then does the same with
    its smaller neighbours. The table never grows, chains shorten by half and it ends as one star
    per component. Each round is written out, so a lost executor does not set it back. So is every
    aggregate that is joined back to its rows: Spark then shuffles both sides for the join and can
    split the many rows of a large component's centre.
    """
    edges = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root")), "least-neighbours")
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        # The node itself joins its smallest neighbour; every larger neighbour hangs there already.
        large = stored(large.unionByName(least.filter("root < a").select("a", F.col("root").alias("b"))).distinct(), "larger-neighbours")
        small = stored(large.groupBy("a").agg(F.min("b").alias("root")), "smaller-neighbours")
        edges = stored(large.join(small, "a").select(F.when(F.col("b") == F.col("root"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                                     F.col("root").alias("b")).distinct(), "links")
        seen = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == mark:
            stars = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return stars.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        mark = seen
