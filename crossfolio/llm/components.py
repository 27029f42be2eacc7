"""Connected components of a link table, in rounds of joins.

Each round links every node's larger neighbours, then its smaller ones, to the
smallest node seen around it. Stars around the smallest node of each component
remain, after a number of rounds that grows with the logarithm of the longest
chain. Links never leave the executors.

The centre of a large component is one join key with very many rows. Adaptive
execution splits these over tasks, but only if both sides of a join come straight
from a shuffle, so the smallest neighbours are rebalanced after their aggregation.
The joins are merge joins: stars compress so well in files that Spark would take a
large table for a small one, and broadcast it through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import materialize


def connected(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node that links reach from it.

    Only nodes with a link to another node have a row. Null ends, self-links
    and repeated links are ignored.
    """
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    links = materialize(links.where("high != low").distinct())
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        both = links.union(links.select(F.col("low"), F.col("high"))).toDF("node", "other")
        # A node's larger neighbours go to the smallest around it.
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least")).hint("rebalance")
        larger = links.select(F.col("low").alias("node"), F.col("high").alias("other"))
        links = _linked(larger.join(least.hint("merge"), "node").select("other", "least"))
        # Then its smaller neighbours, and itself, do.
        least = links.groupBy("high").agg(F.min("low").alias("least")).hint("rebalance")
        smaller = links.join(least.hint("merge"), "high")
        links = materialize(_linked(smaller.select("low", "least").union(least.select("high", "least"))))
        if links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first() == state:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _linked(pairs: DataFrame) -> DataFrame:
    return pairs.toDF("high", "low").where("high != low").distinct()
