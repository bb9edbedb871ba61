"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.session import stage


def components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (a, b): node and root, the smallest node.

    Alternates two steps until nothing changes: every node passes its larger
    neighbours, then its smaller ones, on to the smallest node it knows.  Links
    only ever get replaced, so their number does not grow, and each round is
    stored, so a lost executor costs no more than the round at hand.
    """
    links = stage(links.select("a", "b").where("a != b").distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = larger.distinct()
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        smaller = down.join(least, "a").select(F.explode(F.array(F.struct("b", "m"), F.struct(F.col("a").alias("b"), "m"))).alias("x"))
        count = [F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")]
        links, now = stage(smaller.select(F.col("x.b").alias("a"), F.col("x.m").alias("b")).where("a != b").distinct(), "links", count)
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
