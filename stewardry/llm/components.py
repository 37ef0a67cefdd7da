"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.llm.rows import checkpoint


def _with_least(links: DataFrame, least: Column, total: int) -> DataFrame:
    """``links(u, v)`` with ``m``, the least node that ``u`` has.

    Nodes with very many links are less than 2,000, so every task gets their least nodes instead of one task all
    their links.
    """
    of = links.groupBy("u").agg(least.alias("m"), F.count(F.lit(1)).alias("n"))
    most = max(1000, total // 1000)
    hubs = F.broadcast(of.where(F.col("n") > most).drop("n"))
    others = links.join(hubs, "u", "left_anti").join(of.where(F.col("n") <= most).drop("n"), "u")
    return links.join(hubs, "u").unionByName(others)


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """One row ``(node, root)`` for each linked node except roots; the root is the least node of its component.

    ``links(u, v)`` may hold either or both directions, repeats and self-links. Each round hangs the larger
    neighbours of every node under its least neighbour, then the smaller ones, so paths shrink to stars in a
    logarithmic number of rounds and the number of links never grows. Rounds are written to the checkpoint
    folder; only a count and a checksum of the links reach the driver.
    """
    ordered = F.col("u") != F.col("v")
    stars = checkpoint(spark, links.where(ordered).select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    seen = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen or not state[0]:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = state
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        hung = (_with_least(both, F.least(F.first("u"), F.min("v")), state[0]).where(F.col("v") > F.col("u"))
                .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = hung.groupBy("u").agg(F.min("v").alias("m"))
        lower = _with_least(hung, F.min("v"), state[0]).select(F.col("v").alias("u"), F.col("m").alias("v")).where(ordered)
        stars = checkpoint(spark, lower.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
