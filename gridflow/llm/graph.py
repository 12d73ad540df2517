"""Connected components of a graph of links, in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Tie the neighbours of every node to the least node among it and them:
    the larger ones (which keeps components whole) or those up to the node."""
    if larger:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    tied = links.join(least, "a")
    return tied.select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("a", F.col("low").alias("b"))).where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node that links lead to, for every
    node with a link to another.  ``links`` has two columns of long ids.

    Each round hangs larger neighbours, then smaller ones, on the least node
    around, until every component is a star: each node hangs on one other, and
    none of those hangs on a third.  Minima are formed before rows move, and every
    round is checkpointed."""
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b")
    while True:
        links = _star(_star(links, True), False).checkpoint()
        ends = links.select(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).union(links.select("b", F.lit(0), F.lit(1)))
        if ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds")).where("hangs + holds > 1").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
